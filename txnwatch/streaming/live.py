"""Live views kept current by streams: totals, the newest alerts and running spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.operators.records import decode_messages, decode_records, finish_decoded, unique_records
from txnwatch.operators.rules import fraud_alerts
from txnwatch.operators.serving import ALERT_FIELDS, recent_alerts
from txnwatch.operators.spend import utc_date
from txnwatch.operators.summaries import live_totals
from txnwatch.schemas import FRAUD_THRESHOLD, RECENT_ALERTS, VELOCITY_LIMIT
from txnwatch.streaming.common import (
    REDELIVERY_WINDOW,
    complete_snapshots,
    latest_snapshot,
    remove_snapshot,
    snapshot_path,
    with_trigger,
)

LIVE_TOTALS = "transactions bigint, fraud_count bigint, total_volume bigint, fraud_rate double"
RANKED_ALERT = "rank int, txn_id string, event_time timestamp, user string, amount bigint, type string"


def start_live_stats(records: DataFrame, out_path: str, checkpoint: str, threshold=FRAUD_THRESHOLD,
                     trigger: dict | None = None, redelivery_window: str | None = REDELIVERY_WINDOW):
    """Keep one row of totals current: all records, flagged count and volume, rate.

    A global streaming aggregate in complete mode: its state is four numbers,
    kept in the checkpoint across restarts. Each micro-batch writes a snapshot
    of its own below ``out_path``, so readers always find a whole one and a
    replayed batch replaces only its own.
    """
    totals = live_totals(decode_messages(records, redelivery_window), threshold)
    written: list[int] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(snapshot_path(out_path, batch_id))
        written.append(batch_id)
        for old in [i for i in written if i < batch_id - 1]:
            remove_snapshot(batch.sparkSession, out_path, old)
            written.remove(old)

    writer = totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return with_trigger(writer, trigger).start()


def read_live_stats(spark: SparkSession, out_path: str) -> DataFrame:
    """The newest totals; zeros and a null rate before the first record."""
    newest = latest_snapshot(spark, out_path, LIVE_TOTALS)
    return newest.groupBy().agg(
        *[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in ("transactions", "fraud_count", "total_volume")],
        F.max("fraud_rate").alias("fraud_rate"),
    )


def start_recent_alerts(records: DataFrame, snapshot_root: str, checkpoint: str, k: int = RECENT_ALERTS,
                        threshold=FRAUD_THRESHOLD, trigger: dict | None = None):
    """Keep the k newest fraud alerts current, writing a snapshot after every micro-batch.

    Spark cannot sort an unaggregated stream, and collecting every alert would
    grow without bound, so each batch merges its own top k with the previous
    snapshot and writes snapshot ``n``. The merge reads snapshot ``n-1`` at
    most, so replaying batch ``n`` writes the same snapshot again. Arrival
    order does not matter: a late record with an old event time never
    displaces a newer one. Snapshots this run wrote before the previous one
    are removed as it goes.
    """
    alerts = fraud_alerts(finish_decoded(decode_records(records)), threshold)
    written: list[int] = []

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = latest_snapshot(spark, snapshot_root, RANKED_ALERT, before=batch_id).select(*ALERT_FIELDS)
        # Copies of a record give identical alerts, so distinct rows are distinct
        # records; distinct() is a hash aggregate where a key-only de-duplication sorts.
        fresh = batch.select(*ALERT_FIELDS).distinct()
        fresh_top = recent_alerts(fresh, k).select(*ALERT_FIELDS)
        merged = fresh_top.unionByName(previous).distinct()
        recent_alerts(merged, k).coalesce(1).write.mode("overwrite").parquet(snapshot_path(snapshot_root, batch_id))
        # Keep this snapshot and the one before it (a replay of this batch
        # reads it); older ones written by this run are no longer needed.
        written.append(batch_id)
        for old in [i for i in written if i < batch_id - 1]:
            remove_snapshot(spark, snapshot_root, old)
            written.remove(old)

    writer = alerts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return with_trigger(writer, trigger).start()


def read_recent_alerts(spark: SparkSession, snapshot_root: str) -> DataFrame:
    """The newest complete snapshot of the recent-alerts list."""
    return latest_snapshot(spark, snapshot_root, RANKED_ALERT)


def start_running_spend(records: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None,
                        redelivery_window: str | None = REDELIVERY_WINDOW, compact_every: int = 100):
    """Keep each customer's running spend from the topic; redelivered copies count once.

    Update mode emits only the customers whose total changed in a micro-batch;
    each batch writes those rows to its own folder under ``updates/``
    (overwritten on replay). The streaming aggregate sums partially before its
    shuffle, so a hot customer adds one row per task to the state update.

    Every ``compact_every`` batches the latest total per customer is written
    under ``compacted/``, so readers read one compacted table plus the few
    updates after it. Folders this run wrote that the previous compaction
    already covers are then removed; the previous compaction itself stays, so
    a replayed batch can rebuild its own.
    """
    spend = decode_messages(records, redelivery_window).groupBy("user").agg(F.sum("amount").alias("total_spend"))
    updates_root, bases_root = f"{out_root}/updates", f"{out_root}/compacted"
    written_updates: list[int] = []
    written_bases: list[int] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(snapshot_path(updates_root, batch_id))
        written_updates.append(batch_id)
        if not compact_every or (batch_id + 1) % compact_every:
            return
        latest_spend(spark, out_root, upto=batch_id).write.mode("overwrite").parquet(
            snapshot_path(bases_root, batch_id)
        )
        earlier = [b for b in complete_snapshots(spark, bases_root) if b < batch_id]
        if earlier:
            covered = earlier[-1]
            for old in [u for u in written_updates if u <= covered]:
                remove_snapshot(spark, updates_root, old)
                written_updates.remove(old)
            for old in [b for b in written_bases if b < covered]:
                remove_snapshot(spark, bases_root, old)
                written_bases.remove(old)
        written_bases.append(batch_id)

    writer = spend.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return with_trigger(writer, trigger).start()


def latest_spend(spark: SparkSession, out_root: str, upto: int | None = None) -> DataFrame:
    """Each customer's newest running total, from the newest compaction and the updates after it.

    ``upto`` limits the view to batches up to that id, reading only
    compactions older than it. The newest total per customer wins
    (``max_by`` over the batch id, a partial aggregate).
    """
    updates_root, bases_root = f"{out_root}/updates", f"{out_root}/compacted"
    bases = [b for b in complete_snapshots(spark, bases_root) if upto is None or b < upto]
    base_id = bases[-1] if bases else -1
    if not complete_snapshots(spark, updates_root):
        return spark.createDataFrame([], "user string, total_spend bigint")
    updates = spark.read.schema("user string, total_spend bigint").parquet(updates_root)
    recent = updates.where(F.col("batch") > F.lit(base_id))
    if upto is not None:
        recent = recent.where(F.col("batch") <= F.lit(upto))
    parts = recent.select("user", "total_spend", F.col("batch").cast("long").alias("_version"))
    if bases:
        base = spark.read.schema("user string, total_spend bigint").parquet(snapshot_path(bases_root, base_id))
        parts = parts.unionByName(base.select("user", "total_spend", F.lit(base_id).cast("long").alias("_version")))
    return parts.groupBy("user").agg(
        F.max_by(F.struct("total_spend"), "_version")["total_spend"].alias("total_spend")
    )


def read_velocity_alerts(spark: SparkSession, out_root: str, limit=VELOCITY_LIMIT) -> DataFrame:
    """Customers whose latest running spend is over the limit.

    A customer can drop back under the limit, since amounts can be negative.
    """
    return latest_spend(spark, out_root).where(F.col("total_spend") > F.lit(limit))


def start_daily_velocity(records: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None,
                         redelivery_window: str | None = REDELIVERY_WINDOW):
    """Keep each customer's spend per UTC day, and how far each topic partition has come.

    Each micro-batch adds its own sums under ``sums/`` and the newest record time
    per partition under ``progress/``, overwritten on replay. No record is dropped as
    late, so the totals don't depend on how records are split into micro-batches.
    """
    distinct = decode_records(unique_records(records, redelivery_window))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("user", utc_date(F.col("timestamp")).alias("event_date")).agg(
            F.sum("amount").alias("spend")
        ).write.mode("overwrite").parquet(snapshot_path(f"{out_root}/sums", batch_id))
        batch.groupBy("topic", "partition").agg(F.max("timestamp").alias("newest")).write.mode("overwrite").parquet(
            snapshot_path(f"{out_root}/progress", batch_id)
        )

    writer = distinct.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    return with_trigger(writer, trigger).start()


def read_daily_velocity(spark: SparkSession, out_root: str, limit=VELOCITY_LIMIT, lateness: str = "1 day") -> DataFrame:
    """Customer-days over the limit, for the days that are closed.

    A day closes when every topic partition has passed its end by ``lateness``.
    Records that come later still count: they correct the day's total at the
    next read.
    """
    if not complete_snapshots(spark, f"{out_root}/progress"):
        return spark.createDataFrame([], "user string, event_date date, total_daily_spend bigint")
    newest = spark.read.parquet(f"{out_root}/progress").groupBy("topic", "partition").agg(F.max("newest").alias("newest"))
    passed = newest.agg((F.min("newest") - F.expr(f"INTERVAL {lateness}")).alias("passed")).first()["passed"]
    closed = utc_date(F.lit(passed))
    sums = spark.read.parquet(f"{out_root}/sums").where(F.col("event_date") < closed)
    return (
        sums.groupBy("user", "event_date")
        .agg(F.sum("spend").alias("total_daily_spend"))
        .where(F.col("total_daily_spend") > F.lit(limit))
    )
