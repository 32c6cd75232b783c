"""Batch readers with fixed schemas for the tables the jobs share."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from txnwatch.schemas import ALERT_POST, FEED_RECORD, TRANSACTION, VELOCITY_REPORT


def read_master(spark: SparkSession, path: str, schema=TRANSACTION, with_partitions: bool = False) -> DataFrame:
    """The master table of transactions.

    The schema is given rather than inferred: inference scans file footers and
    fails on an empty folder, and a fixed schema lets filters and column
    pruning reach the Parquet scan. A table partitioned by ``event_date``
    keeps that column when ``with_partitions`` is set, so date filters prune
    whole folders; otherwise only the schema's columns are returned.
    """
    df = spark.read.schema(schema).parquet(path)
    if with_partitions:
        return df
    return df.select(*schema.fieldNames())


def read_alert_posts(spark: SparkSession, path: str) -> DataFrame:
    """Bodies received by the live-event endpoint."""
    return spark.read.schema(ALERT_POST).parquet(path)


def read_feed_records(spark: SparkSession, path: str) -> DataFrame:
    """Records the payment channels hand over for publishing."""
    return spark.read.schema(FEED_RECORD).parquet(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """The written velocity report; no rows when no report exists yet.

    Only a missing folder means "no report"; any other read error propagates,
    so a broken report is never mistaken for an empty one.
    """
    try:
        df = spark.read.schema(VELOCITY_REPORT).parquet(path)
        df.schema  # resolves the path
        return df
    except AnalysisException as err:
        if getattr(err, "getCondition", lambda: None)() == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], VELOCITY_REPORT)
        raise
