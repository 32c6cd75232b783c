"""The whole system in one run: from the channels' records to the dashboard's figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.operators.serving import dashboard_figures
from txnwatch.operators.spend import over_limit, user_spend
from txnwatch.plans.tables import table_path
from txnwatch.schemas import FEED_RECORD, FLAGGED_TRANSACTION, FRAUD_THRESHOLD, VELOCITY_LIMIT
from txnwatch.session import fresh_dir
from txnwatch.sinks.delivery import DirectorySender, Sender
from txnwatch.sinks.files import write_report
from txnwatch.sources.tables import read_master, read_report
from txnwatch.sources.topic import read_topic, stream_table, stream_topic, stream_topic_kafka
from txnwatch.streaming.alerts import start_alert_delivery
from txnwatch.streaming.archive import start_archive
from txnwatch.streaming.common import run_to_end
from txnwatch.streaming.publish import start_publishing, start_publishing_kafka

BOUNDED = {"availableNow": True}


def run_system(spark: SparkSession, feeds: DataFrame, root: str, sender: Sender, threshold=FRAUD_THRESHOLD,
               limit=VELOCITY_LIMIT, servers: str | None = None, topic: str = "transactions") -> None:
    """Publish all channel records there are, archive them, send alerts and write the velocity report.

    Everything lies below ``root``: the topic (unless ``servers`` names a Kafka broker),
    the ``master`` and ``fraud`` tables, the ``report`` and the progress of each stream.
    When a stream fails, the others stop and the run fails. Another run with the same
    ``root`` goes on where each stream stopped, and takes in what the channels have added.
    """
    if servers is None:
        run_to_end([start_publishing(feeds, f"{root}/topic", topic, BOUNDED)])
        archived, alerted = (stream_topic(spark, f"{root}/topic") for _ in range(2))
    else:
        run_to_end([start_publishing_kafka(feeds, servers, topic, f"{root}/progress/publish", BOUNDED)])
        archived, alerted = (stream_topic_kafka(spark, servers, topic, "earliest") for _ in range(2))
    alerts = start_alert_delivery(alerted, sender, f"{root}/progress/alerts", threshold, BOUNDED)
    try:
        tables = start_archive(archived, f"{root}/master", f"{root}/fraud", f"{root}/progress/archive", threshold, BOUNDED)
    except Exception:
        alerts.stop()
        raise
    run_to_end([alerts, *tables])
    master = read_master(spark, f"{root}/master", FLAGGED_TRANSACTION)
    write_report(over_limit(user_spend(master), limit), f"{root}/report")


def feeds_to_dashboard(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run the system over the channels' records, and return the dashboard's figures as one row."""
    base = root or fresh_dir(spark, "system")
    feeds = stream_table(spark, table_path(tables_dir, "feed_records"), FEED_RECORD)
    run_system(spark, feeds, base, DirectorySender(f"{base}/received"))
    master, fraud = (read_master(spark, f"{base}/{name}", FLAGGED_TRANSACTION) for name in ("master", "fraud"))
    return dashboard_figures(master, fraud, read_report(spark, f"{base}/report"))


def channel_publish_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish the channels' records as a stream, and return the topic's messages."""
    topic = root or fresh_dir(spark, "published")
    run_to_end([start_publishing(stream_table(spark, table_path(tables_dir, "feed_records"), FEED_RECORD), topic, trigger=BOUNDED)])
    return read_topic(spark, topic).select("partition", "offset", "timestamp", F.col("value").cast("string").alias("value"))


# Expected results in DuckDB SQL.
FEEDS_TO_DASHBOARD_SQL = """SELECT count(*) AS transactions,
  CAST(coalesce(sum(amount) FILTER (WHERE amount > 500), 0) AS BIGINT) AS total_volume,
  count(*) FILTER (WHERE amount > 500) AS fraud_count,
  CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE amount > 500) AS DOUBLE) / count(*) END AS fraud_rate,
  (SELECT coalesce(list({'event_time': created_at, 'user': "user", 'amount': amount}
     ORDER BY created_at DESC, amount DESC, "user" DESC NULLS LAST), [])
   FROM (SELECT * FROM feed_records WHERE amount > 500
     ORDER BY created_at DESC, amount DESC, "user" DESC NULLS LAST LIMIT 10)) AS recent_fraud,
  (SELECT coalesce(list({'user': "user", 'total_daily_spend': total} ORDER BY "user" NULLS FIRST), [])
   FROM (SELECT "user", CAST(sum(amount) AS BIGINT) AS total FROM feed_records GROUP BY "user" HAVING sum(amount) > 5000)
  ) AS velocity_alerts
FROM feed_records"""
