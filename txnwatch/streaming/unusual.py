"""Alerts for payments far above what their customer usually spends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.operators.percentiles import lower_percentiles
from txnwatch.operators.records import decode_messages
from txnwatch.streaming.common import REDELIVERY_WINDOW, with_trigger


def usual_amounts(transactions: DataFrame) -> DataFrame:
    """``(user, usual_amount)``: the lower median of each customer's positive amounts."""
    found = lower_percentiles(transactions.where("amount > 0"), "user", "amount", [50], width=1000)
    return found.withColumnRenamed("p50", "usual_amount")


def start_unusual_alerts(records: DataFrame, usual: DataFrame, out_path: str, checkpoint: str, factor: int = 10,
                         trigger: dict | None = None, redelivery_window: str | None = REDELIVERY_WINDOW, salts: int = 16):
    """Stream every payment of more than ``factor`` times its customer's usual amount to ``out_path``.

    ``usual`` is a written table, which the stream never changes. Each customer stands in
    it ``salts`` times for the join, so a very active one spreads over as many tasks.
    Payments too small for any customer's bound leave the stream before the join.
    """
    payments = decode_messages(records, redelivery_window).where(F.col("amount") > factor)
    payments = payments.withColumn("_salt", F.pmod(F.xxhash64("txn_id"), F.lit(salts)))
    salted = usual.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
    above = F.col("amount").cast("decimal(38,0)") > F.col("usual_amount").cast("decimal(20,0)") * factor
    alerts = payments.join(salted, ["user", "_salt"]).where(above)
    writer = (
        alerts.select("txn_id", "event_time", "user", "amount", "usual_amount")
        .writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return with_trigger(writer, trigger).start()
