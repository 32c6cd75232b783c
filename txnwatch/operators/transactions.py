"""The master table as a set of transactions.

The archive can hold a micro-batch appended twice, so rows that repeat a
non-null ``txn_id`` are one transaction. Rows written before transaction ids
existed have a null ``txn_id``; nothing identifies their repeats, so each
counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.schemas import require_columns


def distinct_transactions(archive: DataFrame) -> DataFrame:
    """One row per non-null ``txn_id`` plus every row with a null ``txn_id``.

    When rows sharing an id differ, the one that sorts first by
    ``(event_time, user, amount, source)``, nulls first, is kept, so the
    choice does not depend on file order or partitioning.

    A single scan and a single shuffle on ``txn_id``: ``min`` over a struct is
    a hash aggregate with map-side partial results, and rows without an id get
    a per-row tag (partition index and position, stable for a given input) so
    that they never collapse. The shuffle key is nearly unique, so even a
    customer with a third of all rows spreads across every task.
    """
    require_columns(archive, ["txn_id"], "master table")
    cols = archive.columns
    preferred = [c for c in ("event_time", "user", "amount", "source") if c in cols]
    rest = preferred + [c for c in cols if c not in preferred and c != "txn_id"]
    tagged = archive.withColumn(
        "_row", F.when(F.col("txn_id").isNull(), F.monotonically_increasing_id())
    )
    kept = tagged.groupBy("txn_id", "_row").agg(F.min(F.struct(*[F.col(c) for c in rest])).alias("_t"))
    return kept.select(*[F.col("txn_id") if c == "txn_id" else F.col("_t")[c].alias(c) for c in cols])
