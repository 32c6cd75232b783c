"""How late records arrive: producer time against each topic partition's high-water time.

A record is late by how far its time falls behind the newest time seen at or
before its offset in the same topic partition. The profile tells how large a
lateness allowance (watermark delay) a streaming job needs before it would
drop records.

The running maximum per topic partition is computed like a prefix sum: a
window inside each (partition, offset chunk) plus the maxima of earlier
chunks, so a topic partition holding a third of all records is still spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnwatch.operators.records import RECORD_KEY, distinct_records

_HOUR = 3_600_000_000


def record_lateness(records: DataFrame, chunk_offsets: int = 100_000) -> DataFrame:
    """``(topic, partition, offset, timestamp, lateness_micros)`` for each distinct record."""
    base = distinct_records(records.select(*RECORD_KEY, "timestamp")).select(
        *RECORD_KEY,
        "timestamp",
        F.unix_micros("timestamp").alias("_t"),
        (F.col("offset") - F.pmod(F.col("offset"), F.lit(chunk_offsets))).alias("_chunk"),
    )
    keys = ["topic", "partition", "_chunk"]
    inside = Window.partitionBy(*keys).orderBy("offset").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = base.withColumn("_local", F.max("_t").over(inside))
    earlier = Window.partitionBy("topic", "partition").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prior = (
        base.groupBy(*keys)
        .agg(F.max("_t").alias("_cmax"))
        .select(*keys, F.max("_cmax").over(earlier).alias("_prior"))
    )
    joined = local.join(prior, on=keys, how="inner")
    high_water = F.greatest(F.coalesce(F.col("_prior"), F.col("_local")), F.col("_local"))
    return joined.select(*RECORD_KEY, "timestamp", (high_water - F.col("_t")).alias("lateness_micros"))


def lateness_profile(lateness: DataFrame) -> DataFrame:
    """Per topic: records, how many are over an hour and over a day late, and the largest lateness in hours."""
    return lateness.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("lateness_micros") > 0).alias("late_records"),
        F.count_if(F.col("lateness_micros") > _HOUR).alias("late_over_hour"),
        F.count_if(F.col("lateness_micros") > 24 * _HOUR).alias("late_over_day"),
        (F.max("lateness_micros") / F.lit(_HOUR)).alias("max_lateness_hours"),
    )
