"""Payment channels: tag and merge their records, and encode them as topic messages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.functions.formats import transaction_json
from txnwatch.schemas import require_columns


def merge_channels(feeds: dict[str, DataFrame]) -> DataFrame:
    """Tag each channel's records with ``source`` and merge them, keeping duplicates.

    A union of the inputs: no shuffle, and each channel keeps its own
    partitioning.
    """
    tagged = [df.withColumn("source", F.lit(name)) for name, df in feeds.items()]
    return reduce(lambda a, b: a.unionByName(b), tagged)


def tag_feed_records(records: DataFrame) -> DataFrame:
    """Channel hand-over records as transactions, ``source`` being the feed that handed them over.

    When all channels land in one table, the feed column already names each
    record's channel, so tagging is a projection over one scan.
    """
    require_columns(records, ["record_id", "feed", "created_at", "user", "amount"], "feed records")
    return records.select("record_id", "created_at", F.col("user"), "amount", F.col("feed").alias("source"))


def encode_transactions(df: DataFrame, id_column: str) -> DataFrame:
    """``(id, value)`` and the event time if there is one; value is the compact JSON transaction message."""
    require_columns(df, [id_column, "user", "amount", "source"])
    times = [c for c in ("event_time",) if c in df.columns]
    return df.select(
        id_column, *times, transaction_json(F.col("user"), F.col("amount"), F.col("source")).alias("value")
    )
