"""Exact percentiles per group that no single task has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lower_percentiles(rows: DataFrame, key: str, value: str, percents: list[int], width: int) -> DataFrame:
    """Per ``key``, the columns ``p<percent>``: the smallest value that so many percent of its values don't exceed.

    ``value`` is an integer column; rows in which it or the key is null don't count.
    Equal values are counted first. Their counts per range of ``width`` values show in
    which range a percentile lies, and only that range is searched, so a key with a
    third of all rows costs no task more than its ranges or the values of one range.
    """
    counts = rows.where(F.col(key).isNotNull() & F.col(value).isNotNull()).groupBy(key, value).agg(F.count("*").alias("_n"))
    counts = counts.withColumn("_range", F.floor(F.col(value) / width))
    ranges = counts.groupBy(key, "_range").agg(F.sum("_n").alias("_in_range"))
    upto = Window.partitionBy(key).orderBy("_range")
    wanted = (
        ranges.withColumn("_upto", F.sum("_in_range").over(upto))
        .withColumn("_all", F.sum("_in_range").over(Window.partitionBy(key)))
        .withColumn("_before", F.col("_upto") - F.col("_in_range"))
        .withColumn("_percent", F.explode(F.lit(percents)))
        .where("100 * _before < _percent * _all and 100 * _upto >= _percent * _all")
        .select(key, "_range", "_before", "_all", "_percent")
    )
    inside = Window.partitionBy(key, "_range", "_percent").orderBy(value)
    reached = (
        counts.join(wanted, [key, "_range"])
        .withColumn("_rank", F.col("_before") + F.sum("_n").over(inside))
        .where("100 * _rank >= _percent * _all")
    )
    return reached.groupBy(key).agg(
        *[F.min(F.when(F.col("_percent") == percent, F.col(value))).alias(f"p{percent}") for percent in percents]
    )
