"""Jobs over the alert receiver's posts and the channel feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.operators import posts as P
from txnwatch.operators.channels import encode_transactions, tag_feed_records
from txnwatch.plans import expected_sql as R
from txnwatch.plans.tables import alert_posts, feed_records
from txnwatch.session import fresh_dir
from txnwatch.sinks.topic import publish_files


def alert_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total volume and count of every post received, repeats included."""
    return P.alert_totals(P.parse_posts(alert_posts(spark, tables_dir)))


def dedup_alert_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One post per transaction id, the earliest received; posts without an id all kept."""
    kept = P.first_post_per_txn(P.parse_posts(alert_posts(spark, tables_dir)))
    return kept.select("post_id", "received_at", "txn_id")


def idempotent_alert_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receiver totals counting each transaction once."""
    return P.alert_totals(P.first_post_per_txn(P.parse_posts(alert_posts(spark, tables_dir))))


def alert_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, how long alerts took to reach the receiver; a repeated alert counts at its first arrival."""
    return P.alert_latency(P.first_post_per_txn(P.parse_posts(alert_posts(spark, tables_dir))))


def posted_alert_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The receiver's state as originally coded: every post counts, rate over 100, last ten posts."""
    return P.posted_state(P.parse_posts(alert_posts(spark, tables_dir)))


def merge_channel_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All channels' records as one transaction set, tagged with their source."""
    return tag_feed_records(feed_records(spark, tables_dir))


def channel_publish(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Encode each channel record as a JSON transaction message and publish it without a key."""
    messages = encode_transactions(merge_channel_feeds(spark, tables_dir), "record_id")
    written = publish_files(messages, out_path or fresh_dir(spark, "published"))
    return written.select("record_id", F.col("value").cast("string").alias("value"))


# Expected results stated in DuckDB SQL, for checking these jobs on small data.
_P = R.with_ctes(R.POSTS)
ALERT_TOTALS_SQL = _P + (
    "SELECT CAST(coalesce(sum(coalesce(amount, 0)), 0) AS DOUBLE) AS total_volume, count(*) AS fraud_count FROM posts"
)
DEDUP_ALERT_POSTS_SQL = _P + "SELECT post_id, received_at, txn_id FROM kept_posts"
IDEMPOTENT_ALERT_TOTALS_SQL = _P + (
    "SELECT CAST(coalesce(sum(coalesce(amount, 0)), 0) AS DOUBLE) AS total_volume, count(*) AS fraud_count "
    "FROM kept_posts"
)
POSTED_ALERT_STATE_SQL = _P + (
    "SELECT CAST(coalesce(sum(coalesce(amount, 0)), 0) AS DOUBLE) AS total_volume, count(*) AS fraud_count, "
    + R.percent_text_sql("count(*)", "100") + " AS fraud_rate, "
    "(SELECT coalesce(list({'user': \"user\", 'amount': amount, 'type': type} "
    "ORDER BY received_at DESC, post_id DESC), []) FROM "
    "(SELECT * FROM posts ORDER BY received_at DESC, post_id DESC LIMIT 10)) AS recent_fraud FROM posts"
)
MERGE_CHANNEL_FEEDS_SQL = 'SELECT record_id, created_at, "user", amount, feed AS source FROM feed_records'
CHANNEL_PUBLISH_SQL = (
    "SELECT record_id, CAST(json_object('user', \"user\", 'amount', amount, 'source', feed) AS VARCHAR) AS value "
    "FROM feed_records"
)
ALERT_LATENCY_REPORT_SQL = _P + """, timed AS (
  SELECT CAST(timezone('UTC', k.received_at) AS DATE) AS received_date,
    epoch_us(k.received_at) - epoch_us(try_strptime(CASE WHEN regexp_full_match(
      a.body->>'$.event_time', '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{6}Z'
    ) THEN a.body->>'$.event_time' END, '%Y-%m-%dT%H:%M:%S.%fZ')) AS us
  FROM kept_posts k JOIN alert_posts a USING (post_id)
)
SELECT received_date, count(*) AS alerts, count(us) AS timed_alerts, count(*) FILTER (WHERE us < 1000000) AS under_second,
  quantile_disc(us, 0.5) AS median_us, quantile_disc(us, 0.95) AS p95_us, max(us) AS max_us
FROM timed GROUP BY received_date"""
