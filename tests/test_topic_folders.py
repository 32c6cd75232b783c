"""Streams over topics stored as folders, republished messages and message edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from txnwatch.functions.formats import percent_text
from txnwatch.operators.records import classify_messages, decode_legacy_messages, decode_messages
from txnwatch.schemas import TOPIC_RECORD
from txnwatch.sinks.master import rewrite_by_date
from txnwatch.sinks.topic import publish_files
from txnwatch.sources.tables import read_master
from txnwatch.sources.topic import read_topic


def test_published_messages_keep_apart_when_read_back(spark, scratch):
    message = '{"user":"u","amount":7,"source":"web"}'
    time = dt.datetime(2026, 12, 1, 12, tzinfo=dt.timezone.utc)
    messages = spark.createDataFrame([(i, time, message) for i in range(50)], "id int, event_time timestamp, value string")
    for _ in range(2):
        assert publish_files(messages.repartition(3), f"{scratch}/topic").count() == 50
    decoded = decode_messages(read_topic(spark, f"{scratch}/topic"))
    assert decoded.count() == 100
    assert decoded.agg(F.sum("amount"), F.countDistinct("event_time")).first() == (700, 1)


def test_a_publish_goes_on_after_offset_zero(spark, scratch):
    message = spark.createDataFrame([("{}",)], "value string").coalesce(1)
    for offset in range(3):
        assert [row.offset for row in publish_files(message, f"{scratch}/topic").collect()] == [offset]


def _topic(spark, payloads):
    rows = [("t", 0, i, dt.datetime(2026, 12, 1), 0, None, p.encode()) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, TOPIC_RECORD)


def test_message_edge_cases(spark):
    """Payloads made up for the test: trailing text, repeated keys, and numbers that parsing would rewrite."""
    payloads = [
        '{"user":"a","amount":900,"source":"w"},0] junk',
        '{"user":"a","amount":900,"source":"w","meta":{"x":1,"x":2}}',
        '{"user":7.50,"amount":1e3,"source":"[w]"}',
    ]
    judged = classify_messages(_topic(spark, payloads), with_line=True).orderBy("txn_id").collect()
    assert [row.verdict for row in judged] == ["SKIPPED", "FRAUD", "FRAUD"]
    assert judged[2].line == "[FRAUD] User=7.50 Amount=1e3 Source=[w]"
    assert decode_messages(_topic(spark, payloads[2:])).first().user == "7.50"


def test_percentages_just_below_a_step_round_down(spark):
    cases = [(5_000, 10_000_001, "0.0%"), (5_001, 10_000_001, "0.1%"), (1, 16, "6.3%"), (0, 5, "0%"), (1, 0, None)]
    rows = spark.createDataFrame([case[:2] for case in cases], "n long, d long")
    assert [row[0] for row in rows.select(percent_text(F.col("n"), F.col("d"))).collect()] == [case[2] for case in cases]


def test_legacy_messages(spark):
    """Payloads made up for the test, with every way to write an amount."""
    amounts = ['"35.00"', '"-7"', "12", '"35.50"', '" 35"', '""', "35.0", '"99999999999999999999"', "null", '"5\\n"']
    payloads = [f'{{"User":"a","Amount":{amount},"Source":"web","amount":1}}' for amount in amounts] + ["[1]", "", '{"User":7}']
    rows = decode_legacy_messages(_topic(spark, payloads), "t").orderBy("txn_id").collect()
    assert [row.amount for row in rows] == [35, -7, 12] + [None] * 10
    assert [row.malformed for row in rows] == [False] * 3 + [True] * 5 + [False, True, True, False, False]
    assert (rows[0].user, rows[0].source, rows[12].user) == ("a", "web", "7")
    assert decode_legacy_messages(_topic(spark, payloads), "other").count() == 0


def test_rewriting_by_date_changes_no_row(spark, odd, scratch):
    before = read_master(spark, f"{odd}/txn_archive.parquet")
    once = rewrite_by_date(before.repartition(40), f"{scratch}/table")
    again = rewrite_by_date(once, f"{scratch}/table")
    for after in (once, again):
        assert after.count() == before.count()
        assert after.drop("event_date").exceptAll(before).count() == 0
    files = again.select("event_date", F.input_file_name().alias("file")).distinct().groupBy("event_date").count()
    assert files.agg(F.max("count")).first()[0] <= 2
