"""Upserting into the master table by transaction id.

Parquet files cannot be updated in place, so the table is a folder of
versions (``batch=N``); an upsert writes version ``N+1`` from version ``N``
and the updates, and readers take the newest committed version. Re-applying
the same updates yields identical content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from txnwatch.operators.spend import utc_date
from txnwatch.operators.transactions import distinct_transactions
from txnwatch.schemas import TRANSACTION
from txnwatch.streaming.common import complete_snapshots, snapshot_path

_COLUMNS = TRANSACTION.fieldNames()


def merge_by_txn(master: DataFrame, updates: DataFrame) -> DataFrame:
    """Updates win over master rows with the same ``txn_id``.

    The result holds every update, each master ``txn_id`` not among them once,
    and every master row with a null ``txn_id`` as it is. Only the master's
    ids are shuffled against the updates; when the updates are small, adaptive
    execution turns the anti join into a broadcast after measuring them.
    """
    # Rows without an id stay out of the join, which would send them all to one task.
    # The anti join runs first: its output is already partitioned by txn_id,
    # which the de-duplication then reuses instead of shuffling the master again.
    master = master.select(*_COLUMNS)
    named = master.where("txn_id is not null").join(updates.select("txn_id"), on="txn_id", how="left_anti")
    kept = distinct_transactions(named).select(*_COLUMNS)
    return updates.select(*_COLUMNS).unionByName(kept).unionByName(master.where("txn_id is null"))


def rewrite_by_date(master: DataFrame, table_root: str) -> DataFrame:
    """Write all rows as a new version partitioned by UTC event date, and return it.

    Rows of a date are brought together in few files of even size: adaptive execution
    splits a large date and merges small ones. Rows without a time stay in the table
    under a null date. Readers take the newest committed version, never a part of one.
    """
    spark = master.sparkSession
    path = snapshot_path(table_root, max(complete_snapshots(spark, table_root), default=0) + 1)
    dated = master.select(*_COLUMNS).withColumn("event_date", utc_date(F.col("event_time")))
    dated.hint("rebalance", "event_date").write.mode("overwrite").partitionBy("event_date").parquet(path)
    schema = StructType([*TRANSACTION.fields, StructField("event_date", DateType())])
    return spark.read.schema(schema).parquet(path)


def current_version(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The newest committed version of a versioned master table, or None."""
    versions = complete_snapshots(spark, table_root)
    if not versions:
        return None
    return spark.read.schema(TRANSACTION).parquet(snapshot_path(table_root, versions[-1]))


def upsert_by_txn(spark: SparkSession, table_root: str, updates: DataFrame,
                  initial: DataFrame | None = None) -> str:
    """Write the next version of the table with ``updates`` merged in; return its path.

    ``initial`` is the content to start from when the table has no version yet.
    """
    versions = complete_snapshots(spark, table_root)
    if versions:
        base = spark.read.schema(TRANSACTION).parquet(snapshot_path(table_root, versions[-1]))
        next_id = versions[-1] + 1
    else:
        base = initial if initial is not None else spark.createDataFrame([], TRANSACTION)
        next_id = 1
    path = snapshot_path(table_root, next_id)
    merge_by_txn(base, updates).write.mode("overwrite").parquet(path)
    return path
