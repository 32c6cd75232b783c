"""Written intermediate tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.session import fresh_dir


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Hand Python tasks so many rows at a time in the jobs run meanwhile; rows with long texts or lists fill memory."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def kept(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared folder and read it back.

    That cuts its lineage: a lost executor costs only the tasks it was running.
    """
    path = fresh_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def small_enough(ids: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """A written table of ids, marked for broadcast if a count shows that it is short.

    A longer one is left to a shuffled join.
    """
    return F.broadcast(ids) if ids.count() <= max_rows else ids


def join_shared(rows: DataFrame, lookup: DataFrame, keys: list[str], weight: str, total: int, parts: int = 10_000) -> DataFrame:
    """Inner join of ``rows`` with a table that has each key once, also where few keys hold most rows.

    ``weight`` names the column of ``lookup`` with the number of rows of a key, out of
    ``total``. Keys with at least one in ``parts`` of all rows, of which there can't be
    more than ``parts``, are broadcast; a shuffle brings the others together. ``rows``
    is read twice.
    """
    large = F.broadcast(lookup.where(F.col(weight) * F.lit(parts) >= F.lit(total)))
    others = rows.join(large.select(*keys), keys, "left_anti").join(lookup, keys)
    return rows.join(large, keys).unionByName(others)
