"""The trailing-window running spend against a brute-force computation."""

import datetime as dt
import random

from txnwatch.operators.spend import rolling_spend
from txnwatch.schemas import TRANSACTION

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 10, 1, tzinfo=UTC)


def brute_force(rows, hours):
    span = dt.timedelta(hours=hours)
    out = {}
    for tid, t, user, amount, _ in rows:
        window = [a for _, t2, u2, a, _ in rows if u2 == user and t - span < t2 <= t]
        known = [a for a in window if a is not None]
        out[tid] = sum(known) if known else None
    return out


def test_matches_brute_force_with_ties_bounds_and_nulls(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        user = rng.choice(["a", "b", None, "A"])
        t = BASE + dt.timedelta(minutes=rng.randrange(0, 4 * 24 * 60, 15))
        amount = rng.choice([None, -3, 10, 250, 999])
        rows.append((f"t{i:04d}", t, user, amount, "web"))
    # A transaction exactly one window after another, and one with only null amounts around it.
    rows.append(("edge1", BASE + dt.timedelta(days=10), "e", 5, "web"))
    rows.append(("edge2", BASE + dt.timedelta(days=11), "e", 7, "web"))
    rows.append(("lonely", BASE + dt.timedelta(days=20), "n", None, "web"))
    df = spark.createDataFrame(rows, TRANSACTION)
    for chunk in (1, 0.25, 48):
        got = {r.txn_id: r.rolling_24h_spend for r in rolling_spend(df, 24, chunk_hours=chunk).collect()}
        assert got == brute_force(rows, 24)
    assert got["edge2"] == 7 and got["lonely"] is None


def test_other_columns_are_copied(spark):
    rows = [("x", BASE, "u", 3, " ATM ")]
    r = rolling_spend(spark.createDataFrame(rows, TRANSACTION)).collect()[0]
    assert (r.txn_id, r.event_time, r.user, r.amount, r.source, r.rolling_24h_spend) == (
        "x", BASE.replace(tzinfo=None), "u", 3, " ATM ", 3
    )
