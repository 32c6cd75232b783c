"""Batch jobs over the transaction topic: decode, judge, profile and alert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.operators import records as records_ops
from txnwatch.operators.lateness import lateness_profile, record_lateness
from txnwatch.operators.retries import retried_payments as find_retried
from txnwatch.operators.rules import fraud_alerts as shape_fraud_alerts
from txnwatch.operators.serving import recent_alerts as top_recent_alerts
from txnwatch.operators.serving import stats_document as build_stats_document
from txnwatch.operators.summaries import channel_daily_volume as daily_volume_by_channel
from txnwatch.operators.summaries import channel_volume_rate as volume_rate_by_channel
from txnwatch.plans import expected_sql as R
from txnwatch.plans.tables import decoded, live_transactions, topic_records
from txnwatch.schemas import FRAUD_THRESHOLD, RECENT_ALERTS
from txnwatch.session import fresh_dir
from txnwatch.streaming.alerts import alert_bodies


def legacy_topic_decode(spark: SparkSession, tables_dir: str, topic: str = "card-payments-legacy") -> DataFrame:
    """Typed transactions from the legacy topic, which names its fields differently and writes amounts as text."""
    return records_ops.decode_legacy_messages(topic_records(spark, tables_dir), topic)


def retried_payments(spark: SparkSession, tables_dir: str, seconds: int = 5) -> DataFrame:
    """Payments that a producer sent again within ``seconds``, which inflate their customer's spend."""
    return find_retried(topic_records(spark, tables_dir), seconds)


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct topic record as a typed transaction, with ``malformed``."""
    return decoded(spark, tables_dir)


def classify_messages(spark: SparkSession, tables_dir: str, threshold=FRAUD_THRESHOLD) -> DataFrame:
    """``FRAUD``, ``OK`` or ``SKIPPED`` with a reason, per distinct record."""
    return records_ops.classify_messages(topic_records(spark, tables_dir), threshold)


def quarantine_messages(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the records that cannot be judged to a quarantine table and return it."""
    path = out_path or fresh_dir(spark, "quarantine")
    records_ops.quarantine_messages(topic_records(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.schema("txn_id string, event_time timestamp, payload binary, reason string").parquet(path)


def message_field_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kind of JSON value each transaction field holds, per distinct record."""
    return records_ops.message_field_kinds(topic_records(spark, tables_dir))


def verdict_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record counts by verdict and skip reason."""
    return records_ops.verdict_summary(records_ops.classify_messages(topic_records(spark, tables_dir)))


def invalid_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skipped records per topic partition and reason, with their offset range."""
    judged = records_ops.classify_messages(topic_records(spark, tables_dir), with_payload=True)
    return records_ops.invalid_message_report(judged.where(F.col("verdict") == "SKIPPED"))


def fraud_alerts(spark: SparkSession, tables_dir: str, threshold=FRAUD_THRESHOLD) -> DataFrame:
    """Alerts for decoded records over the threshold."""
    return shape_fraud_alerts(live_transactions(spark, tables_dir), threshold)


def alert_payloads(spark: SparkSession, tables_dir: str, threshold=FRAUD_THRESHOLD) -> DataFrame:
    """The exact JSON body sent for each fraud alert."""
    return alert_bodies(fraud_alerts(spark, tables_dir, threshold))


def recent_alerts(spark: SparkSession, tables_dir: str, k: int = RECENT_ALERTS) -> DataFrame:
    """The k newest fraud alerts, rank 1 the newest."""
    return top_recent_alerts(fraud_alerts(spark, tables_dir), k)


def stats_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's stats document over the decoded topic."""
    return build_stats_document(live_transactions(spark, tables_dir))


def channel_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel and UTC day of the decoded topic: transactions, volume, flagged count and volume, rate."""
    return daily_volume_by_channel(live_transactions(spark, tables_dir))


def record_lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: how many records arrive behind their partition's newest time, and by how much."""
    return lateness_profile(record_lateness(topic_records(spark, tables_dir)))


def channel_volume_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel: transactions, flagged count and volume, fraud rate."""
    return volume_rate_by_channel(live_transactions(spark, tables_dir))


# Expected results stated in DuckDB SQL, for checking these jobs on small data.
_D = R.with_ctes(R.DECODED)
DECODE_MESSAGES_SQL = _D + 'SELECT txn_id, event_time, "user", amount, source, malformed FROM decoded'
CLASSIFY_MESSAGES_SQL = _D + "SELECT txn_id, verdict, reason FROM judged"
QUARANTINE_MESSAGES_SQL = _D + (
    "SELECT txn_id, event_time, value AS payload, reason FROM judged WHERE verdict = 'SKIPPED'"
)


def _kind_sql(type_column: str) -> str:
    return (
        f"CASE WHEN obj IS NULL THEN 'unreadable' WHEN {type_column} IS NULL THEN 'missing' "
        f"WHEN {type_column} = 'NULL' THEN 'null' WHEN {type_column} = 'VARCHAR' THEN 'string' "
        f"WHEN {type_column} IN ('BIGINT', 'UBIGINT') THEN 'integer' WHEN {type_column} = 'DOUBLE' THEN 'fraction' "
        f"WHEN {type_column} = 'BOOLEAN' THEN 'boolean' WHEN {type_column} = 'ARRAY' THEN 'array' "
        f"WHEN {type_column} = 'OBJECT' THEN 'object' END"
    )


MESSAGE_FIELD_KINDS_SQL = _D + (
    f"SELECT txn_id, {_kind_sql('user_t')} AS user_kind, {_kind_sql('amount_t')} AS amount_kind, "
    f"{_kind_sql('source_t')} AS source_kind FROM decoded"
)
VERDICT_SUMMARY_SQL = _D + "SELECT verdict, reason, count(*) AS messages FROM judged GROUP BY ALL"
INVALID_MESSAGE_REPORT_SQL = _D + (
    'SELECT topic, "partition", reason, count(*) AS messages, min("offset") AS first_offset, '
    "max(\"offset\") AS last_offset FROM judged WHERE verdict = 'SKIPPED' GROUP BY ALL"
)
FRAUD_ALERTS_SQL = _D + (
    "SELECT txn_id, event_time, \"user\", amount, 'FRAUD_ALERT' AS type FROM decoded WHERE amount > 500"
)
ALL_ALERTS_SQL = _D + "SELECT txn_id, event_time, \"user\", amount, 'FRAUD_ALERT' AS type FROM decoded"
ALERT_PAYLOADS_SQL = _D + (
    "SELECT txn_id, CAST(json_object('txn_id', txn_id, "
    "'event_time', strftime(timezone('UTC', event_time), '%Y-%m-%dT%H:%M:%S.%fZ'), "
    "'user', \"user\", 'amount', amount, 'type', 'FRAUD_ALERT') AS VARCHAR) AS body FROM decoded WHERE amount > 500"
)
RECENT_ALERTS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY event_time DESC, txn_id DESC) AS INTEGER) AS rank, "
    "txn_id, event_time, \"user\", amount, type FROM (" + FRAUD_ALERTS_SQL + ") ORDER BY rank LIMIT 10"
)
CHANNEL_VOLUME_RATE_SQL = _D + (
    "SELECT source, count(*) AS transactions, count(*) FILTER (WHERE amount > 500) AS fraud_count, "
    "CAST(coalesce(sum(amount) FILTER (WHERE amount > 500), 0) AS BIGINT) AS fraud_volume, "
    "CAST(count(*) FILTER (WHERE amount > 500) AS DOUBLE) / count(*) AS fraud_rate FROM decoded GROUP BY source"
)
STATS_DOCUMENT_SQL = _D + (
    "SELECT {'total_volume': CAST(coalesce(sum(amount) FILTER (WHERE amount > 500), 0) AS BIGINT), "
    "'fraud_rate': " + R.percent_text_sql("count(*) FILTER (WHERE amount > 500)", "count(*)") + ", "
    "'fraud_count': count(*) FILTER (WHERE amount > 500)} AS summary, "
    "(SELECT coalesce(list({'txn_id': txn_id, 'event_time': event_time, 'user': \"user\", 'amount': amount, "
    "'type': type} ORDER BY rank), []) FROM (" + RECENT_ALERTS_SQL.replace("WITH", "WITH", 1) + ")) AS recent_fraud "
    "FROM decoded"
)
RECORD_LATENESS_PROFILE_SQL = """
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM payment_messages
),
marked AS (
  SELECT topic, epoch_us(max("timestamp") OVER (
    PARTITION BY topic, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
  )) - epoch_us("timestamp") AS lateness FROM recs
)
SELECT topic, count(*) AS records, count(*) FILTER (WHERE lateness > 0) AS late_records,
  count(*) FILTER (WHERE lateness > 3600000000) AS late_over_hour,
  count(*) FILTER (WHERE lateness > 86400000000) AS late_over_day,
  max(lateness) / 3600000000.0 AS max_lateness_hours
FROM marked GROUP BY topic
"""
CHANNEL_DAILY_VOLUME_SQL = _D + (
    f"SELECT source, {R.utc_date_sql('event_time')} AS event_date, count(*) AS transactions, "
    "CAST(coalesce(sum(amount), 0) AS BIGINT) AS total_volume, "
    "count(*) FILTER (WHERE amount > 500) AS fraud_count, "
    "CAST(coalesce(sum(amount) FILTER (WHERE amount > 500), 0) AS BIGINT) AS fraud_volume, "
    "CAST(count(*) FILTER (WHERE amount > 500) AS DOUBLE) / count(*) AS fraud_rate "
    "FROM decoded WHERE event_time IS NOT NULL GROUP BY ALL"
)
