"""Percent and money text against exact decimal arithmetic."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from txnwatch.functions.formats import money_text, percent_text


def expected_percent(n, d):
    if n == 0:
        return "0%"
    if d == 0:
        return None
    value = (Decimal(n) * 100 / Decimal(d)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
    return f"{value}%"


def expected_money(x, grouped):
    digits = f"{abs(x):,}" if grouped else str(abs(x))
    return ("-" if x < 0 else "") + "$" + digits


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(0, 10**9)), min_size=50, max_size=50),
       st.lists(st.integers(-(10**15), 10**15), min_size=50, max_size=50))
def test_formats_match_exact_arithmetic(spark, pairs, amounts):
    pairs = pairs + [(1, 16), (3, 48), (0, 0), (5, 0), (250, 100), (1, 3), (2, 3)]
    rows = spark.createDataFrame(pairs, "n long, d long").select(
        "n", "d", percent_text(F.col("n"), F.col("d")).alias("t")
    ).collect()
    assert [(r.n, r.d, r.t) for r in rows] == [(n, d, expected_percent(n, d)) for n, d in pairs]
    money = spark.createDataFrame([(a,) for a in amounts + [0, -1, 999, 1000]], "x long").select(
        "x", money_text(F.col("x")).alias("g"), money_text(F.col("x"), grouped=False).alias("p")
    ).collect()
    assert all(r.g == expected_money(r.x, True) and r.p == expected_money(r.x, False) for r in money)
