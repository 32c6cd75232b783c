"""Retried payments and exact percentiles against plain Python."""

import datetime as dt
import math
import random

import pytest

from tests.helpers import T0, topic_frame
from txnwatch.operators.percentiles import lower_percentiles
from txnwatch.operators.records import message_field_kinds
from txnwatch.operators.retries import retried_payments, retried_records


@pytest.mark.parametrize("chunk", [1, 2, 3, 1_000_000])
def test_retried_records_equal_a_plain_search(spark, chunk):
    """Payloads made up for the test; one of them fills most of the topic."""
    rng = random.Random(chunk)
    payloads = [rng.choice(["a", "a", "a", "b", "c", None]) for _ in range(60)]
    seconds = [i + rng.choice([0, 0, 3, -9]) for i in range(60)]
    topic = topic_frame(spark, payloads, times=[T0 + dt.timedelta(seconds=s) for s in seconds])
    want = set()
    for i, payload in enumerate(payloads):
        earlier = [j for j in range(i) if payloads[j] == payload and payload is not None]
        if earlier and 0 <= seconds[i] - seconds[earlier[-1]] <= 2:
            want.add((i, earlier[-1]))
    found = retried_records(topic.union(topic), seconds=2, chunk=chunk)
    assert sorted(map(tuple, found.select("offset", "previous_offset").collect())) == sorted(want)


def shuffled_rows(plan):
    """The rows that all shuffles of an executed plan wrote."""
    inner = [plan.children().apply(i) for i in range(plan.children().size())]
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        inner = [plan.executedPlan()]
    elif kind.endswith("QueryStageExec"):
        inner = [plan.plan()]
    own = plan.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
    return own + sum(map(shuffled_rows, inner))


def test_records_are_shuffled_once_to_find_retries(spark):
    """Beside the records, only their counts by share of payloads are shuffled."""
    found = retried_records(topic_frame(spark, [f"payload {i // 2}" for i in range(400)]), seconds=60)
    assert len(found.collect()) == 200
    assert 400 <= shuffled_rows(found._jdf.queryExecution().executedPlan()) <= 800


def test_retried_payments_are_decoded_by_their_topic(spark):
    """Messages made up for the test: a chain of three, a retry without an amount, and a legacy one."""
    paid, unpaid = '{"user":"u","amount":7,"source":"web"}', '{"user":"u","source":"web"}'
    times = [T0 + dt.timedelta(seconds=s) for s in (0, 5, 10, 11, 12, 18)]
    new = topic_frame(spark, [paid, paid, paid, unpaid, unpaid, paid], times=times)
    old = topic_frame(spark, ['{"User":"v","Amount":"35.00"}'] * 2, topic="card-payments-legacy", times=times[:2])
    rows = retried_payments(new.union(old)).orderBy("txn_id").collect()
    assert [(r.txn_id, r.user, r.amount, r.previous_txn_id) for r in rows] == [
        ("card-payments-legacy:0:000000000001", "v", 35, "card-payments-legacy:0:000000000000"),
        ("card-payments:0:000000000001", "u", 7, "card-payments:0:000000000000"),
        ("card-payments:0:000000000002", "u", 7, "card-payments:0:000000000001"),
    ]


@pytest.mark.parametrize("width", [1, 7, 10_000])
def test_percentiles_equal_a_sorted_list(spark, width):
    rng = random.Random(width)
    values = {key: [rng.randint(-50, 50) for _ in range(n)] for key, n in (("a", 1), ("b", 2), ("c", 40), ("d", 101))}
    rows = [(key, value) for key, own in values.items() for value in own] + [("e", None), (None, 3)]
    found = lower_percentiles(spark.createDataFrame(rows, "k string, v long"), "k", "v", [50, 95], width)
    want = {
        key: tuple(sorted(own)[math.ceil(p * len(own) / 100) - 1] for p in (50, 95)) for key, own in values.items()
    }
    assert {row.k: (row.p50, row.p95) for row in found.collect()} == want


def test_long_numbers_keep_their_kind(spark):
    """Numbers made up for the test, too long for the parser's integer types."""
    numbers = ["9" * 41, "9" * 25, "1234567890123456789.0", "1e30", "1e3", "12", "-" + "8" * 50]
    topic = topic_frame(spark, [f'{{"amount":{number}}}' for number in numbers])
    kinds = [row.amount_kind for row in message_field_kinds(topic).orderBy("txn_id").collect()]
    assert kinds == ["integer", "integer", "fraction", "fraction", "fraction", "integer", "integer"]
