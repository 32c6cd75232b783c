"""Building small topic tables for tests."""

from __future__ import annotations

import datetime as dt

from txnwatch.schemas import TOPIC_RECORD

T0 = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


def topic_frame(spark, payloads, topic="card-payments", partition=0, start_offset=0, times=None):
    """One record per payload (bytes, str or None) at consecutive offsets."""
    rows = []
    for i, payload in enumerate(payloads):
        value = payload.encode("utf-8") if isinstance(payload, str) else payload
        when = times[i] if times else T0 + dt.timedelta(minutes=i)
        rows.append((topic, partition, start_offset + i, when, 0, None, bytearray(value) if value is not None else None))
    return spark.createDataFrame(rows, TOPIC_RECORD)


def write_topic_file(spark, df, folder, name):
    """Write records as one Parquet file named ``name`` inside ``folder``."""
    import os
    import shutil
    import tempfile

    tmp = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    shutil.copy(os.path.join(tmp, part), os.path.join(folder, name))
