"""Batch jobs over the master table: spend, velocity reports, fraud summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.operators import spend as S
from txnwatch.operators import summaries as M
from txnwatch.operators.rules import flag_fraud
from txnwatch.operators.rules import fraud_transactions as keep_fraud
from txnwatch.operators.serving import dashboard_view as side_by_side
from txnwatch.operators.serving import numbered_report, report_document, report_preview as preview
from txnwatch.operators.serving import report_pages as paged
from txnwatch.operators.channels import encode_transactions
from txnwatch.operators.transactions import distinct_transactions
from txnwatch.plans import expected_sql as R
from txnwatch.plans.tables import archive, archive_transactions, live_transactions
from txnwatch.plans.topic_jobs import STATS_DOCUMENT_SQL, stats_document
from txnwatch.schemas import FRAUD_THRESHOLD, TRANSACTION, VELOCITY_LIMIT
from txnwatch.session import fresh_dir
from txnwatch.sinks.files import write_report
from txnwatch.sinks.master import rewrite_by_date, upsert_by_txn
from txnwatch.sinks.topic import publish_files
from txnwatch.sources.tables import read_master, read_report

# The moment the trailing reports look back from by default.
DEFAULT_AS_OF = "2026-11-30T12:00:00+00:00"


def user_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's summed amount over the whole master table."""
    return S.user_spend(archive_transactions(spark, tables_dir))


def timed_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master-table transactions among rows that have an event time."""
    rows = archive(spark, tables_dir).where(F.col("event_time").isNotNull())
    return distinct_transactions(rows.select(*TRANSACTION.fieldNames()))


def window_transactions(spark: SparkSession, tables_dir: str, as_of, hours: float) -> DataFrame:
    """Master-table transactions among rows in ``(as_of - hours, as_of]``.

    The time filter runs before repeats are counted, so it reaches the Parquet
    scan and a trailing report reads only the row groups of its window.
    """
    rows = S.within_window(archive(spark, tables_dir), as_of, hours).select(*TRANSACTION.fieldNames())
    return distinct_transactions(rows)


def daily_user_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's summed amount per UTC day."""
    return S.daily_spend(timed_transactions(spark, tables_dir))


def trailing_user_spend(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, hours: float = 24) -> DataFrame:
    """Each customer's summed amount over the hours before ``as_of``."""
    return S.user_spend(window_transactions(spark, tables_dir, as_of, hours))


def _written_report(spark: SparkSession, report: DataFrame, out_path: str | None, name: str,
                    schema: str = "user string, total_daily_spend bigint") -> DataFrame:
    path = out_path or fresh_dir(spark, name)
    write_report(report, path)
    return spark.read.schema(schema).parquet(path)


def velocity_report(spark: SparkSession, tables_dir: str, limit=VELOCITY_LIMIT, out_path: str | None = None,
                    show: int = 20) -> DataFrame:
    """Customers whose all-history spend is over the limit, written as the report that replaces the last one.

    Shows up to ``show`` rows of the written report (largest totals first), as
    read back from storage, so the preview never recomputes the report.
    """
    report = S.over_limit(S.user_spend(archive_transactions(spark, tables_dir)), limit)
    written = _written_report(spark, report, out_path, "velocity-report")
    if show:
        preview(written, show).show(show, truncate=False)
    return written


def daily_velocity_report(spark: SparkSession, tables_dir: str, limit=VELOCITY_LIMIT,
                          out_path: str | None = None) -> DataFrame:
    """Customer-days whose spend is over the limit, written as a report."""
    report = S.over_limit(S.daily_spend(timed_transactions(spark, tables_dir)), limit)
    return _written_report(
        spark, report, out_path, "daily-velocity-report", "user string, event_date date, total_daily_spend bigint"
    )


def trailing_velocity_report(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, hours: float = 24,
                             limit=VELOCITY_LIMIT, out_path: str | None = None) -> DataFrame:
    """Customers whose spend in the hours before ``as_of`` is over the limit, written as a report."""
    report = S.over_limit(S.user_spend(window_transactions(spark, tables_dir, as_of, hours)), limit)
    return _written_report(spark, report, out_path, "trailing-velocity-report")


def report_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first n rows of the written velocity report, largest totals first."""
    return preview(velocity_report(spark, tables_dir, show=0), n)


def report_pages(spark: SparkSession, tables_dir: str, page_size: int = 100, report_path: str | None = None,
                 out_path: str | None = None) -> DataFrame:
    """The velocity report as numbered pages, each in a folder of its own, so that one is read without the others."""
    if report_path is None:
        report_path = fresh_dir(spark, "velocity-report")
        velocity_report(spark, tables_dir, out_path=report_path, show=0)
    sorted_path, path = fresh_dir(spark, "sorted-report"), out_path or fresh_dir(spark, "report-pages")
    numbered_report(read_report(spark, report_path)).write.parquet(sorted_path)
    pages = paged(spark.read.parquet(sorted_path), page_size)
    pages.repartitionByRange("page").write.mode("overwrite").partitionBy("page").parquet(path)
    schema = "page bigint, alerts array<struct<user: string, total_daily_spend: bigint>>, next_user string"
    return spark.read.schema(schema).parquet(path).select("page", "alerts", "next_user")


def batch_report_document(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """The velocity report packed into one row; empty when no report exists."""
    path = report_path or fresh_dir(spark, "velocity-report")
    if report_path is None:
        velocity_report(spark, tables_dir, out_path=path, show=0)
    return report_document(read_report(spark, path))


def dashboard_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live summary, newest alerts and velocity report side by side, with money text."""
    return side_by_side(stats_document(spark, tables_dir), batch_report_document(spark, tables_dir))


def flag_transactions(spark: SparkSession, tables_dir: str, threshold=FRAUD_THRESHOLD) -> DataFrame:
    """Every master-table row with its fraud flag."""
    return flag_fraud(archive(spark, tables_dir).select(*TRANSACTION.fieldNames()), threshold)


def fraud_transactions(spark: SparkSession, tables_dir: str, threshold=FRAUD_THRESHOLD) -> DataFrame:
    """Master-table rows whose fraud flag is true."""
    return keep_fraud(archive(spark, tables_dir).select(*TRANSACTION.fieldNames()), threshold)


def fraud_rate(spark: SparkSession, tables_dir: str, threshold=FRAUD_THRESHOLD, denominator=None) -> DataFrame:
    """Flagged transactions out of all, as a ratio and as text."""
    return M.fraud_rate(archive_transactions(spark, tables_dir), threshold, denominator)


def daily_fraud_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: transactions, volume, flagged count and volume, rate."""
    return M.daily_fraud_summary(timed_transactions(spark, tables_dir))


def user_fraud_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: transactions, flagged count and flagged volume."""
    return M.user_fraud_counts(archive_transactions(spark, tables_dir))


def rolling_24h_spend(spark: SparkSession, tables_dir: str, hours: float = 24) -> DataFrame:
    """For every transaction with an id and a time, the customer's spend over the 24 hours ending at it."""
    rows = archive(spark, tables_dir).where(F.col("txn_id").isNotNull() & F.col("event_time").isNotNull())
    return S.rolling_spend(distinct_transactions(rows.select(*TRANSACTION.fieldNames())), hours=hours)


def rolling_velocity_alerts(spark: SparkSession, tables_dir: str, limit=VELOCITY_LIMIT, hours: float = 24) -> DataFrame:
    """Transactions at which the customer's spend over the preceding 24 hours is over the limit."""
    return S.over_limit(rolling_24h_spend(spark, tables_dir, hours), limit, "rolling_24h_spend")


def unified_user_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's archived spend, live spend from the topic, and their sum."""
    return S.unified_spend(archive_transactions(spark, tables_dir), live_transactions(spark, tables_dir))


def archive_merge_by_txn(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Upsert the decoded topic into a versioned copy of the master table by ``txn_id``."""
    root = table_root or fresh_dir(spark, "master-versions")
    path = upsert_by_txn(spark, root, live_transactions(spark, tables_dir), initial=archive(spark, tables_dir).select(*TRANSACTION.fieldNames()))
    return read_master(spark, path)


def archive_by_date(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Rewrite the master table partitioned by event date, so that daily and trailing reports read only their days."""
    return rewrite_by_date(archive(spark, tables_dir), table_root or fresh_dir(spark, "master-by-date"))


def archive_to_topic(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Republish master-table transactions as JSON messages with no key."""
    messages = encode_transactions(archive_transactions(spark, tables_dir), "txn_id")
    written = publish_files(messages, out_path or fresh_dir(spark, "republished"))
    return written.select("txn_id", F.col("value").cast("string").alias("value"))


# Expected results stated in DuckDB SQL, for checking these jobs on small data.
_A = R.with_ctes(R.ARCHIVE_TXNS)
_DAY = R.utc_date_sql("event_time")
_TRAILING = (
    "event_time > TIMESTAMPTZ '2026-11-29 12:00:00+00' AND event_time <= TIMESTAMPTZ '2026-11-30 12:00:00+00'"
)
_TIMED = R.with_ctes(R.archive_txns_cte("event_time IS NOT NULL"))
_WINDOW = R.with_ctes(R.archive_txns_cte(_TRAILING))
USER_SPEND_SQL = _A + 'SELECT "user", CAST(sum(amount) AS BIGINT) AS total_daily_spend FROM archive_txns GROUP BY "user"'
DAILY_USER_SPEND_SQL = _TIMED + (
    f'SELECT "user", {_DAY} AS event_date, CAST(sum(amount) AS BIGINT) AS total_daily_spend '
    'FROM archive_txns WHERE event_time IS NOT NULL GROUP BY ALL'
)
TRAILING_USER_SPEND_SQL = _WINDOW + (
    f'SELECT "user", CAST(sum(amount) AS BIGINT) AS total_daily_spend FROM archive_txns WHERE {_TRAILING} GROUP BY "user"'
)
VELOCITY_REPORT_SQL = _A + (
    'SELECT "user", CAST(sum(amount) AS BIGINT) AS total_daily_spend FROM archive_txns '
    'GROUP BY "user" HAVING sum(amount) > 5000'
)
DAILY_VELOCITY_REPORT_SQL = _TIMED + (
    f'SELECT "user", {_DAY} AS event_date, CAST(sum(amount) AS BIGINT) AS total_daily_spend '
    'FROM archive_txns WHERE event_time IS NOT NULL GROUP BY ALL HAVING sum(amount) > 5000'
)
TRAILING_VELOCITY_REPORT_SQL = _WINDOW + (
    f'SELECT "user", CAST(sum(amount) AS BIGINT) AS total_daily_spend FROM archive_txns WHERE {_TRAILING} '
    'GROUP BY "user" HAVING sum(amount) > 5000'
)
REPORT_PREVIEW_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY total_daily_spend DESC, \"user\" ASC NULLS LAST) AS INTEGER) AS rank, "
    '"user", total_daily_spend FROM (' + VELOCITY_REPORT_SQL + ") ORDER BY rank LIMIT 20"
)
BATCH_REPORT_DOCUMENT_SQL = (
    "SELECT coalesce(list({'user': \"user\", 'total_daily_spend': total_daily_spend} "
    "ORDER BY \"user\" ASC NULLS FIRST), []) AS alerts FROM (" + VELOCITY_REPORT_SQL + ")"
)
FLAG_TRANSACTIONS_SQL = 'SELECT txn_id, event_time, "user", amount, source, amount > 500 AS is_fraud FROM txn_archive'
FRAUD_TRANSACTIONS_SQL = (
    'SELECT txn_id, event_time, "user", amount, source, true AS is_fraud FROM txn_archive WHERE amount > 500'
)
FRAUD_RATE_SQL = _A + (
    "SELECT transactions, fraud_count, CAST(fraud_count AS DOUBLE) / transactions AS fraud_rate, "
    + R.percent_text_sql("fraud_count", "transactions") + " AS fraud_rate_text FROM ("
    "SELECT count(*) AS transactions, count(*) FILTER (WHERE amount > 500) AS fraud_count FROM archive_txns)"
)
DAILY_FRAUD_SUMMARY_SQL = _TIMED + (
    f"SELECT {_DAY} AS event_date, count(*) AS transactions, CAST(coalesce(sum(amount), 0) AS BIGINT) AS total_volume, "
    "count(*) FILTER (WHERE amount > 500) AS fraud_count, "
    "CAST(coalesce(sum(amount) FILTER (WHERE amount > 500), 0) AS BIGINT) AS fraud_volume, "
    "CAST(count(*) FILTER (WHERE amount > 500) AS DOUBLE) / count(*) AS fraud_rate "
    "FROM archive_txns WHERE event_time IS NOT NULL GROUP BY 1"
)
USER_FRAUD_COUNTS_SQL = _A + (
    'SELECT "user", count(*) AS transactions, count(*) FILTER (WHERE amount > 500) AS fraud_count, '
    "CAST(coalesce(sum(amount) FILTER (WHERE amount > 500), 0) AS BIGINT) AS fraud_volume "
    'FROM archive_txns GROUP BY "user"'
)
ROLLING_24H_SPEND_SQL = R.with_ctes(R.archive_txns_cte("txn_id IS NOT NULL AND event_time IS NOT NULL")) + (
    'SELECT txn_id, event_time, "user", amount, source, CAST(sum(amount) OVER ('
    'PARTITION BY "user" ORDER BY epoch_us(event_time) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW'
    ") AS BIGINT) AS rolling_24h_spend FROM archive_txns WHERE txn_id IS NOT NULL AND event_time IS NOT NULL"
)
UNIFIED_USER_SPEND_SQL = R.with_ctes(R.ARCHIVE_TXNS, R.DECODED) + (
    'SELECT "user", CAST(sum(b) AS BIGINT) AS batch_spend, CAST(sum(l) AS BIGINT) AS live_spend, '
    "CAST(CASE WHEN sum(b) IS NULL AND sum(l) IS NULL THEN NULL ELSE coalesce(sum(b), 0) + coalesce(sum(l), 0) END "
    'AS BIGINT) AS total_spend FROM ('
    'SELECT "user", amount AS b, NULL::BIGINT AS l FROM archive_txns '
    'UNION ALL SELECT "user", NULL::BIGINT, amount FROM decoded) GROUP BY "user"'
)
ARCHIVE_MERGE_BY_TXN_SQL = R.with_ctes(R.ARCHIVE_TXNS, R.DECODED) + (
    'SELECT txn_id, event_time, "user", amount, source FROM decoded UNION ALL '
    'SELECT txn_id, event_time, "user", amount, source FROM archive_txns a '
    "WHERE txn_id IS NULL OR txn_id NOT IN (SELECT txn_id FROM decoded)"
)
ARCHIVE_TO_TOPIC_SQL = _A + (
    "SELECT txn_id, CAST(json_object('user', \"user\", 'amount', amount, 'source', source) AS VARCHAR) AS value "
    "FROM archive_txns"
)
ROLLING_VELOCITY_ALERTS_SQL = "SELECT * FROM (" + ROLLING_24H_SPEND_SQL + ") WHERE rolling_24h_spend > 5000"


def _money_sql(x: str, grouped: bool = True) -> str:
    digits = f"format('{{:,}}', abs({x}))" if grouped else f"CAST(abs({x}) AS VARCHAR)"
    return f"CASE WHEN {x} IS NULL THEN NULL ELSE (CASE WHEN {x} < 0 THEN '-' ELSE '' END) || '$' || {digits} END"


DASHBOARD_VIEW_SQL = (
    f"SELECT {_money_sql('s.summary.total_volume')} AS total_volume_text, "
    "s.summary.fraud_rate AS fraud_rate, s.summary.fraud_count AS fraud_count, "
    f"list_transform(s.recent_fraud, lambda e: {{'user': e.user, 'amount_text': {_money_sql('e.amount', False)}}}) "
    "AS recent_fraud, "
    f"list_transform(r.alerts, lambda e: {{'user': e.user, 'total_text': {_money_sql('e.total_daily_spend')}}}) "
    "AS velocity_alerts "
    "FROM (" + STATS_DOCUMENT_SQL + ") s, (" + BATCH_REPORT_DOCUMENT_SQL + ") r"
)
