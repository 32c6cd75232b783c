"""Fraud rates and volumes over transactions, overall and per channel, day or customer.

Each summary is a single hash aggregate with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.functions.formats import percent_text
from txnwatch.operators.spend import utc_date
from txnwatch.schemas import FRAUD_THRESHOLD, require_columns


def _flagged(threshold):
    return F.col("amount") > F.lit(threshold)


def fraud_rate(txns: DataFrame, threshold=FRAUD_THRESHOLD, denominator=None) -> DataFrame:
    """How many transactions are flagged, out of how many, as a ratio and as dashboard text.

    The rate divides by the number of transactions, or by ``denominator`` when
    given (100 reproduces the original dashboard's formula). Null when the
    divisor is 0; the text is exactly ``0%`` when nothing is flagged.
    """
    require_columns(txns, ["amount"])
    counts = txns.agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(_flagged(threshold)).alias("fraud_count"),
    )
    divisor = F.col("transactions") if denominator is None else F.lit(denominator)
    return counts.select(
        "transactions",
        "fraud_count",
        F.try_divide(F.col("fraud_count").cast("double"), divisor.cast("double")).alias("fraud_rate"),
        percent_text(F.col("fraud_count"), divisor).alias("fraud_rate_text"),
    )


def _fraud_measures(threshold):
    flagged = _flagged(threshold)
    return [
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(flagged).alias("fraud_count"),
        F.coalesce(F.sum(F.when(flagged, F.col("amount"))), F.lit(0)).cast("long").alias("fraud_volume"),
    ]


def channel_volume_rate(txns: DataFrame, threshold=FRAUD_THRESHOLD) -> DataFrame:
    """Per channel exactly as written (``atm`` and ``ATM`` differ): transactions, flagged count and volume, rate."""
    require_columns(txns, ["source", "amount"])
    return (
        txns.groupBy("source")
        .agg(*_fraud_measures(threshold))
        .withColumn("fraud_rate", F.col("fraud_count") / F.col("transactions"))
    )


def channel_daily_volume(txns: DataFrame, threshold=FRAUD_THRESHOLD) -> DataFrame:
    """Per channel and UTC day: transactions, volume, flagged count and volume, and fraud rate.

    Watches each channel's traffic for sudden changes; records without a time
    are left out.
    """
    require_columns(txns, ["source", "event_time", "amount"])
    return (
        txns.where(F.col("event_time").isNotNull())
        .groupBy("source", utc_date(F.col("event_time")).alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("total_volume"),
            *_fraud_measures(threshold)[1:],
        )
        .withColumn("fraud_rate", F.col("fraud_count") / F.col("transactions"))
    )


def user_fraud_counts(txns: DataFrame, threshold=FRAUD_THRESHOLD) -> DataFrame:
    """Per customer: transactions, flagged count and flagged volume."""
    require_columns(txns, ["user", "amount"])
    return txns.groupBy(F.col("user")).agg(*_fraud_measures(threshold))


def daily_fraud_summary(txns: DataFrame, threshold=FRAUD_THRESHOLD) -> DataFrame:
    """Per UTC calendar day: transactions, volume, flagged count and volume, and fraud rate."""
    require_columns(txns, ["event_time", "amount"])
    return (
        txns.where(F.col("event_time").isNotNull())
        .groupBy(utc_date(F.col("event_time")).alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("total_volume"),
            *_fraud_measures(threshold)[1:],
        )
        .withColumn("fraud_rate", F.col("fraud_count") / F.col("transactions"))
    )


def live_totals(txns: DataFrame, threshold=FRAUD_THRESHOLD) -> DataFrame:
    """One row: all transactions, flagged count, flagged volume (0 if none) and the fraud rate.

    Also valid on a stream, where Spark keeps the four running sums in state.
    """
    flagged = _flagged(threshold)
    return txns.agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(flagged).alias("fraud_count"),
        F.coalesce(F.sum(F.when(flagged, F.col("amount"))), F.lit(0)).cast("long").alias("total_volume"),
    ).withColumn(
        "fraud_rate", F.try_divide(F.col("fraud_count").cast("double"), F.col("transactions").cast("double"))
    )
