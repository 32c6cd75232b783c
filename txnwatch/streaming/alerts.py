"""The speed layer: stream alerts to an outside receiver, at least once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.functions.formats import alert_json
from txnwatch.operators.records import decode_records, finish_decoded
from txnwatch.operators.rules import fraud_alerts, to_alerts
from txnwatch.schemas import FRAUD_THRESHOLD
from txnwatch.sinks.delivery import Sender, deliver
from txnwatch.streaming.common import with_trigger


def alert_bodies(alerts: DataFrame) -> DataFrame:
    """``(txn_id, body)``: the compact JSON object sent for each alert."""
    return alerts.select(
        "txn_id",
        alert_json(F.col("txn_id"), F.col("event_time"), F.col("user"), F.col("amount"), F.col("type")).alias("body"),
    )


def start_alert_delivery(records: DataFrame, sender: Sender, checkpoint: str, threshold=FRAUD_THRESHOLD,
                         trigger: dict | None = None):
    """Send an alert for every decoded record over ``threshold`` (every record when it is None).

    Each micro-batch is sent from the executors. A send that still fails after
    the sender's retries fails the batch; the checkpoint then replays it on
    restart, so no alert is missed, and repeats carry the same ``txn_id``.
    The stream keeps no de-duplication state: receivers are idempotent by
    ``txn_id``.
    """
    decoded = finish_decoded(decode_records(records))
    alerts = to_alerts(decoded) if threshold is None else fraud_alerts(decoded, threshold)
    bodies = alert_bodies(alerts)

    def send(batch: DataFrame, batch_id: int) -> None:
        deliver(batch, sender, batch_id)

    writer = bodies.writeStream.option("checkpointLocation", checkpoint).foreachBatch(send)
    return with_trigger(writer, trigger).start()
