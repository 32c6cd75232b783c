"""Payments that a producer's retry put on the topic again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnwatch.operators.records import RECORD_KEY, decode_legacy_messages, decode_messages, txn_id
from txnwatch.schemas import require_columns


def retried_records(raw: DataFrame, seconds: int = 5, chunk: int = 1_000_000) -> DataFrame:
    """Distinct topic records that repeat their predecessor's payload at most ``seconds`` later.

    A record's predecessor is the nearest earlier one of its partition with the same
    bytes. ``previous_offset`` names it. One shuffle brings equal payloads together.
    Payloads are counted in shares first: where a share has over ``chunk`` records, they
    are compared within chunks of offsets, and the first one of a chunk with the last one
    of the chunks before it, so a payload that fills a third of the topic spreads over
    many tasks.
    """
    require_columns(raw, RECORD_KEY + ["timestamp", "value"], "topic records")
    same, place = ["_share", "topic", "partition", "value"], F.struct("offset", "timestamp")
    records = (
        raw.select(*RECORD_KEY, "timestamp", "value")
        .where("value is not null")
        .withColumn("_share", F.pmod(F.xxhash64("topic", "partition", "value"), F.lit(65536)).cast("int"))
    )
    counts = records.groupBy("_share").agg(F.count(F.lit(1)).alias("_records"))
    large = F.broadcast(counts.where(F.col("_records") > chunk).select("_share", F.lit(chunk).alias("_width")))
    offset_chunk = F.floor(F.col("offset") / F.col("_width")).alias("_chunk")

    in_chunk = Window.partitionBy(*same, "_chunk").orderBy("offset")
    near = records.join(large, "_share", "left").select(*same, "offset", "timestamp", offset_chunk)
    near = near.withColumn("_before", F.lag(place).over(in_chunk))
    ends = (
        records.join(large, "_share")
        .groupBy(*same, offset_chunk)
        .agg(F.min(place).alias("_first"), F.max(place).alias("_last"))
        .withColumn("_before", F.lag("_last").over(Window.partitionBy(*same).orderBy("_chunk")))
        .select(*same, "_first.*", "_chunk", "_before")
    )
    # A copy of a record follows it, so its predecessor has the same offset.
    return (
        near.unionByName(ends)
        .where(F.col("_before.offset") < F.col("offset"))
        .where(F.unix_micros("timestamp") - F.unix_micros("_before.timestamp") <= seconds * 1_000_000)
        .where(F.col("_before.timestamp") <= F.col("timestamp"))
        .select("topic", "partition", "offset", "timestamp", "value", F.col("_before.offset").alias("previous_offset"))
    )


def retried_payments(raw: DataFrame, seconds: int = 5, legacy_topic: str = "card-payments-legacy") -> DataFrame:
    """The payments among ``retried_records``, decoded, with the id of the one that each repeats.

    Records without a readable amount are no payments. The few retried records are
    written to the checkpoint folder before they are decoded.
    """
    retried = retried_records(raw, seconds).checkpoint()
    named = retried.select(
        txn_id(F.col("topic"), F.col("partition"), F.col("offset")).alias("txn_id"),
        txn_id(F.col("topic"), F.col("partition"), F.col("previous_offset")).alias("previous_txn_id"),
    )
    current = decode_messages(retried.where(F.col("topic") != legacy_topic))
    decoded = current.unionByName(decode_legacy_messages(retried, legacy_topic)).where("amount is not null")
    return decoded.join(named, "txn_id").select("txn_id", "event_time", "user", "amount", "previous_txn_id")
