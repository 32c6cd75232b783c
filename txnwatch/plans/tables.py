"""Locating and loading the input tables of the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnwatch.operators.records import decode_messages, decoded_transactions
from txnwatch.operators.transactions import distinct_transactions
from txnwatch.sources.tables import read_alert_posts, read_feed_records, read_master
from txnwatch.sources.topic import read_topic


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic(spark, table_path(tables_dir, "payment_messages"))


def decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded topic records, one per distinct record, with ``malformed``."""
    return decode_messages(topic_records(spark, tables_dir))


def live_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded topic records as canonical transactions."""
    return decoded_transactions(topic_records(spark, tables_dir))


def archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The master table as written, every row (with ``event_date`` when the table is partitioned by it)."""
    return read_master(spark, table_path(tables_dir, "txn_archive"), with_partitions=True)


def archive_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The master table with repeated transaction ids counted once."""
    return distinct_transactions(read_master(spark, table_path(tables_dir, "txn_archive")))


def alert_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_alert_posts(spark, table_path(tables_dir, "alert_posts"))


def feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed_records(spark, table_path(tables_dir, "feed_records"))
