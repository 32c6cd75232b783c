"""Record lateness against a brute-force running maximum, across offset chunks."""

import datetime as dt
import random

from tests.helpers import T0, topic_frame
from txnwatch.operators.lateness import lateness_profile, record_lateness


def test_lateness_matches_running_max(spark):
    rng = random.Random(3)
    times = [T0 + dt.timedelta(minutes=i * 10 - rng.choice([0, 0, 0, 90, 3000])) for i in range(40)]
    payloads = ["{}"] * 40
    a = topic_frame(spark, payloads, partition=0, times=times)
    b = topic_frame(spark, payloads[:7], partition=1, start_offset=5, times=times[:7][::-1])
    records = a.unionByName(b).unionByName(a.limit(3))
    got = {(r.partition, r.offset): r.lateness_micros for r in record_lateness(records, chunk_offsets=4).collect()}
    expected = {}
    for partition, start, ts in ((0, 0, times), (1, 5, times[:7][::-1])):
        high = None
        for i, t in enumerate(ts):
            high = t if high is None or t > high else high
            expected[(partition, start + i)] = int((high - t).total_seconds() * 1_000_000)
    assert got == expected
    profile = lateness_profile(record_lateness(records, chunk_offsets=4)).collect()[0]
    assert profile.records == 47
    assert profile.late_records == sum(1 for v in expected.values() if v > 0)
