"""The fraud rule and the alerts it produces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.schemas import ALERT_TYPE, FRAUD_THRESHOLD, require_columns


def flag_fraud(df: DataFrame, threshold=FRAUD_THRESHOLD) -> DataFrame:
    """Add ``is_fraud``: amount strictly over the threshold, null when the amount is null."""
    require_columns(df, ["amount"])
    return df.withColumn("is_fraud", F.col("amount") > F.lit(threshold))


def fraud_only(flagged: DataFrame) -> DataFrame:
    """Rows whose flag is true; false and null flags are dropped."""
    return flagged.where(F.col("is_fraud"))


def fraud_transactions(df: DataFrame, threshold=FRAUD_THRESHOLD) -> DataFrame:
    """Flag, then keep only the flagged rows, as the fraud table holds them.

    The comparison is a plain column predicate, so on a Parquet table it is
    pushed to the scan and skips row groups whose amounts are all at or below
    the threshold.
    """
    return fraud_only(flag_fraud(df, threshold))


def to_alerts(df: DataFrame) -> DataFrame:
    """Alert shape ``(txn_id, event_time, user, amount, type)``; applies no filter."""
    require_columns(df, ["txn_id", "event_time", "user", "amount"])
    return df.select(
        "txn_id", "event_time", F.col("user"), "amount", F.lit(ALERT_TYPE).alias("type")
    )


def fraud_alerts(df: DataFrame, threshold=FRAUD_THRESHOLD) -> DataFrame:
    """Alerts for transactions over the threshold; null amounts never alert."""
    return to_alerts(df.where(F.col("amount") > F.lit(threshold)))
