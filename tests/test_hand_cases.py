"""Small hand-built cases for spend, rates, documents and the report round trip."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from txnwatch.operators import posts as P
from txnwatch.operators import serving, spend, summaries
from txnwatch.schemas import ALERT_POST, TRANSACTION, VELOCITY_REPORT
from txnwatch.sinks.files import write_report
from txnwatch.sources.tables import read_report

UTC = dt.timezone.utc
T = dt.datetime(2026, 11, 1, 12, tzinfo=UTC)


def txns(spark, rows):
    """rows: (txn_id, event_time, user, amount)."""
    return spark.createDataFrame([(i, t, u, a, "web") for i, t, u, a in rows], TRANSACTION)


def totals(df):
    return {r.user: r.total_daily_spend for r in df.collect()}


def test_velocity_limit_is_strict(spark):
    five = [(f"t{i}", T, "u", 1000) for i in range(5)]
    assert totals(spend.over_limit(spend.user_spend(txns(spark, five)))) == {}
    assert totals(spend.over_limit(spend.user_spend(txns(spark, five + [("t9", T, "u", 1)])))) == {"u": 5001}


def test_many_small_amounts_and_null_users_are_reported(spark):
    rows = [(f"a{i}", T, "u", 500) for i in range(11)] + [(f"b{i}", T, None, 1000) for i in range(6)]
    rows += [("c1", T, "v", None), ("c2", T, "v", None)]
    result = spend.user_spend(txns(spark, rows))
    assert totals(result) == {"u": 5500, None: 6000, "v": None}
    assert totals(spend.over_limit(result)) == {"u": 5500, None: 6000}


def test_spend_across_midnight_counts_on_two_days(spark):
    late = dt.datetime(2026, 11, 1, 23, 59, tzinfo=UTC)
    early = dt.datetime(2026, 11, 2, 0, 1, tzinfo=UTC)
    df = txns(spark, [("a", late, "u", 3000), ("b", early, "u", 3000)])
    assert spend.over_limit(spend.daily_spend(df)).count() == 0
    assert totals(spend.trailing_spend(df, early, 24)) == {"u": 6000}


def test_trailing_window_bounds(spark):
    as_of = dt.datetime(2026, 11, 2, 12, tzinfo=UTC)
    df = txns(spark, [("a", as_of - dt.timedelta(hours=24), "u", 7), ("b", as_of, "u", 5)])
    assert totals(spend.trailing_spend(df, as_of, 24)) == {"u": 5}
    assert totals(spend.trailing_spend(df, "2026-11-02T12:00:00Z", 24)) == {"u": 5}


def test_daily_dates_are_utc_whatever_the_session_zone(spark):
    df = txns(spark, [("a", dt.datetime(2026, 11, 1, 23, 30, tzinfo=UTC), "u", 1)])
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert spend.daily_spend(df).collect()[0].event_date == dt.date(2026, 11, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_fraud_rate_text(spark):
    rows = [(f"t{i}", T, "u", 600 if i < 250 else 10) for i in range(500)]
    df = txns(spark, rows)
    r = summaries.fraud_rate(df).collect()[0]
    assert (r.fraud_count, r.fraud_rate, r.fraud_rate_text) == (250, 0.5, "50.0%")
    assert summaries.fraud_rate(df, denominator=100).collect()[0].fraud_rate_text == "250.0%"
    sixteenth = [(f"s{i}", T, "u", 600 if i < 1 else 10) for i in range(16)]
    assert summaries.fraud_rate(txns(spark, sixteenth)).collect()[0].fraud_rate_text == "6.3%"
    none = summaries.fraud_rate(txns(spark, [("a", T, "u", 1)])).collect()[0]
    assert none.fraud_rate_text == "0%"


def test_empty_stats_document(spark):
    doc = serving.stats_document(spark.createDataFrame([], TRANSACTION)).collect()[0]
    assert (doc.summary.total_volume, doc.summary.fraud_rate, doc.summary.fraud_count) == (0, "0%", 0)
    assert doc.recent_fraud == []


def test_recent_alerts_break_ties_by_larger_id(spark):
    rows = [(f"t{i:02d}", T + dt.timedelta(minutes=i % 7), "u", 900) for i in range(12)]
    alerts = serving.recent_alerts(serving.fraud_alerts(txns(spark, rows)), 10).collect()
    assert [a.rank for a in alerts] == list(range(1, 11))
    keys = [(a.event_time, a.txn_id) for a in alerts]
    assert keys == sorted(keys, reverse=True)
    assert alerts[0].txn_id == "t06"


def test_missing_report_is_empty_and_empty_overwrites(spark, scratch):
    path = f"{scratch}/report"
    assert read_report(spark, path).count() == 0
    assert serving.report_document(read_report(spark, path)).collect()[0].alerts == []
    write_report(spark.createDataFrame([("u", 6000)], VELOCITY_REPORT), path)
    assert read_report(spark, path).count() == 1
    write_report(spark.createDataFrame([], VELOCITY_REPORT), path)
    assert read_report(spark, path).count() == 0


def test_other_report_errors_propagate(spark, scratch):
    path = f"{scratch}/not-parquet"
    with open(path, "w") as handle:
        handle.write("this file is made up for the test and is not Parquet")
    with pytest.raises(Exception):
        read_report(spark, path).collect()


def test_posted_amounts_count_as_numbers_or_zero(spark):
    bodies = ['{"user":"a","amount":600,"type":"FRAUD_ALERT"}', '{"user":"b","amount":null,"type":"FRAUD_ALERT"}',
              '{"user":"c","type":"FRAUD_ALERT"}', '{"user":"d","amount":"9","type":"FRAUD_ALERT"}', "[1]"]
    posts = spark.createDataFrame(
        [(i, T + dt.timedelta(seconds=i), b) for i, b in enumerate(bodies)], ALERT_POST
    )
    r = P.alert_totals(P.parse_posts(posts)).collect()[0]
    assert (r.total_volume, r.fraud_count) == (600.0, 4)
    state = P.posted_state(P.parse_posts(posts)).collect()[0]
    assert state.fraud_rate == "4.0%"
    assert [e.user for e in state.recent_fraud] == ["d", "c", "b", "a"]


def test_dashboard_money_text(spark):
    doc = spark.createDataFrame(
        [((1234567, "1.0%", 3), [("t", T, "u", 1234, "FRAUD_ALERT")])],
        "summary struct<total_volume:bigint,fraud_rate:string,fraud_count:bigint>, "
        "recent_fraud array<struct<txn_id:string,event_time:timestamp,user:string,amount:bigint,type:string>>",
    )
    report = serving.report_document(spark.createDataFrame([("u", -5000), (None, 12345)], VELOCITY_REPORT))
    view = serving.dashboard_view(doc, report).collect()[0]
    assert view.total_volume_text == "$1,234,567"
    assert view.recent_fraud[0].amount_text == "$1234"
    assert [(a.user, a.total_text) for a in view.velocity_alerts] == [(None, "$12,345"), ("u", "-$5,000")]


def test_unified_spend_keeps_null_sides(spark):
    batch = txns(spark, [("a", T, "u", 5), ("b", T, "v", None)])
    live = txns(spark, [("c", T, "u", 7), ("d", T, "w", 3)])
    rows = {r.user: (r.batch_spend, r.live_spend, r.total_spend) for r in spend.unified_spend(batch, live).collect()}
    assert rows == {"u": (5, 7, 12), "v": (None, None, None), "w": (None, 3, 3)}


def test_channel_rates_add_up(spark):
    df = txns(spark, [("a", T, "u", 600), ("b", T, "u", 10)]).withColumn(
        "source", F.when(F.col("txn_id") == "a", "ATM").otherwise("atm")
    )
    rows = {r.source: (r.transactions, r.fraud_count, r.fraud_volume) for r in summaries.channel_volume_rate(df).collect()}
    assert rows == {"ATM": (1, 1, 600), "atm": (1, 0, 0)}


def test_repeated_merge_changes_nothing(spark, scratch):
    from txnwatch.sinks.master import current_version, upsert_by_txn

    master = txns(spark, [("a", T, "u", 1), ("b", T, "v", 2), (None, T, "w", 3), (None, T, "w", 3)])
    updates = txns(spark, [("b", T, "v", 20), ("c", T, "x", 30)])
    upsert_by_txn(spark, f"{scratch}/m", updates, initial=master)
    first = sorted(map(tuple, current_version(spark, f"{scratch}/m").collect()), key=str)
    upsert_by_txn(spark, f"{scratch}/m", updates)
    second = sorted(map(tuple, current_version(spark, f"{scratch}/m").collect()), key=str)
    assert first == second
    assert sorted((r[0], r[3]) for r in first if r[0]) == [("a", 1), ("b", 20), ("c", 30)]
    assert sum(1 for r in first if r[0] is None) == 2
