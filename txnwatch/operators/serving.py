"""Documents the dashboard reads: the stats summary, newest alerts and the velocity report.

Top-k lists are ``orderBy(...).limit(k)``, which Spark plans as a per-task
top-k followed by a k-row merge, never a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnwatch.functions.formats import money_text, percent_text
from txnwatch.operators.rules import fraud_alerts
from txnwatch.operators.summaries import live_totals
from txnwatch.schemas import FRAUD_THRESHOLD, RECENT_ALERTS, require_columns

ALERT_FIELDS = ["txn_id", "event_time", "user", "amount", "type"]


def newest_first(alerts: DataFrame) -> list:
    """Newest event time first; at equal times the larger ``txn_id`` is newer."""
    return [F.col("event_time").desc_nulls_last(), F.col("txn_id").desc_nulls_last()]


def recent_alerts(alerts: DataFrame, k: int = RECENT_ALERTS) -> DataFrame:
    """The ``k`` newest alerts with ``rank`` 1 for the newest."""
    require_columns(alerts, ALERT_FIELDS, "alerts")
    order = newest_first(alerts)
    top = alerts.orderBy(*order).limit(k)
    # The window only ranks the k rows that survive the limit.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *ALERT_FIELDS
    )


def _ranked_array(ranked: DataFrame, fields: list[str], name: str) -> DataFrame:
    """Pack ranked rows into one array, in rank order; ``[]`` when there are none."""
    packed = ranked.agg(
        F.sort_array(F.collect_list(F.struct("rank", *fields))).alias("_a")
    )
    return packed.select(
        F.transform("_a", lambda e: F.struct(*[e[f].alias(f) for f in fields])).alias(name)
    )


def stats_document(txns: DataFrame, threshold=FRAUD_THRESHOLD, k: int = RECENT_ALERTS) -> DataFrame:
    """One row: ``summary`` (flagged volume, rate text, flagged count) and ``recent_fraud``.

    The rate is flagged over all transactions. ``recent_fraud`` holds the k
    newest flagged transactions as alerts, newest first.
    """
    require_columns(txns, ["txn_id", "event_time", "user", "amount"])
    flagged = F.col("amount") > F.lit(threshold)
    summary = txns.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(flagged).alias("fraud_count"),
        F.coalesce(F.sum(F.when(flagged, F.col("amount"))), F.lit(0)).cast("long").alias("total_volume"),
    ).select(
        F.struct(
            "total_volume",
            percent_text(F.col("fraud_count"), F.col("n")).alias("fraud_rate"),
            "fraud_count",
        ).alias("summary"),
    )
    recent = _ranked_array(recent_alerts(fraud_alerts(txns, threshold), k), ALERT_FIELDS, "recent_fraud")
    return side_by_side(summary, recent)


def side_by_side(*parts: DataFrame) -> DataFrame:
    """One row holding the columns of several one-row frames, with no key between them.

    Each part is padded with typed nulls for the others' columns, the parts
    are stacked, and one global aggregate keeps each column's non-null value:
    a union of a few rows instead of a join.
    """
    fields = [f for part in parts for f in part.schema.fields]
    padded = [
        part.select(*[
            F.col(f.name) if f.name in part.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in fields
        ])
        for part in parts
    ]
    stacked = padded[0]
    for part in padded[1:]:
        stacked = stacked.unionByName(part)
    return stacked.agg(*[F.first(f.name, ignorenulls=True).alias(f.name) for f in fields])


def report_document(report: DataFrame) -> DataFrame:
    """One row whose ``alerts`` array holds every report row, by user with the null user first.

    The document is a single row by definition, so its size grows with the
    report; it suits reports of up to a few million customers.
    """
    require_columns(report, ["user", "total_daily_spend"], "velocity report")
    packed = report.agg(
        F.sort_array(
            F.collect_list(F.struct(F.col("user").isNotNull().alias("k"), F.col("user"), "total_daily_spend"))
        ).alias("_a")
    )
    return packed.select(
        F.transform(
            "_a", lambda e: F.struct(e["user"].alias("user"), e["total_daily_spend"].alias("total_daily_spend"))
        ).alias("alerts")
    )


def numbered_report(report: DataFrame) -> DataFrame:
    """Report rows by user, the null user first, with their ``share`` of the sorted rows and ``place`` in it."""
    rows = report.select("user", "total_daily_spend").orderBy(F.col("user").asc_nulls_first())
    share = F.spark_partition_id()
    place = F.monotonically_increasing_id() - F.shiftleft(share.cast("long"), 33)
    return rows.select("*", share.alias("share"), place.alias("place"))


def report_pages(numbered: DataFrame, page_size: int = 100) -> DataFrame:
    """``(page, alerts, next_user)``: the report in pages of ``page_size`` rows, and where the next one begins.

    ``numbered`` is a written ``numbered_report``. Only the number of rows of each share
    is counted in one place; no task holds more than whole pages. An empty report has one
    page without rows.
    """
    before = F.sum("n").over(Window.orderBy("share").rowsBetween(Window.unboundedPreceding, -1))
    shares = numbered.groupBy("share").agg(F.count("*").alias("n")).select("share", F.coalesce(before, F.lit(0)).alias("before"))
    index = F.col("before") + F.col("place")
    placed = numbered.join(F.broadcast(shares), "share").select(
        F.floor(index / page_size).alias("page"), F.struct(index.alias("index"), "user", "total_daily_spend").alias("row")
    )
    packed = placed.groupBy("page").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    first = packed.where("page > 0").select((F.col("page") - 1).alias("page"), F.col("rows")[0]["user"].alias("next_user"))
    pages = packed.join(first, "page", "left").select(
        (F.col("page") + 1).alias("page"),
        F.transform("rows", lambda r: F.struct(r["user"].alias("user"), r["total_daily_spend"].alias("total_daily_spend"))).alias("alerts"),
        "next_user",
    )
    # A count of the whole report that is 0 makes the one empty page.
    none = numbered.agg(F.count("*").alias("n")).where("n = 0").select(
        F.lit(1).cast("long").alias("page"),
        F.array().cast("array<struct<user: string, total_daily_spend: bigint>>").alias("alerts"),
        F.lit(None).cast("string").alias("next_user"),
    )
    return pages.unionByName(none)


def dashboard_view(stats_doc: DataFrame, report_doc: DataFrame) -> DataFrame:
    """The live summary, newest alerts and velocity report side by side, with money text."""
    live = stats_doc.select(
        money_text(F.col("summary.total_volume")).alias("total_volume_text"),
        F.col("summary.fraud_rate").alias("fraud_rate"),
        F.col("summary.fraud_count").alias("fraud_count"),
        F.transform(
            "recent_fraud",
            lambda e: F.struct(e["user"].alias("user"), money_text(e["amount"], grouped=False).alias("amount_text")),
        ).alias("recent_fraud"),
    )
    report = report_doc.select(
        F.transform(
            "alerts",
            lambda e: F.struct(e["user"].alias("user"), money_text(e["total_daily_spend"]).alias("total_text")),
        ).alias("velocity_alerts")
    )
    return side_by_side(live, report)


def dashboard_figures(transactions: DataFrame, flagged: DataFrame, report: DataFrame,
                      threshold=FRAUD_THRESHOLD, k: int = RECENT_ALERTS) -> DataFrame:
    """One row with all that the dashboard shows, from the master table, the fraud table and the velocity report.

    ``recent_fraud`` holds the ``k`` newest flagged transactions; at equal times the
    larger amount, then the larger user comes first, null being smallest.
    """
    totals = live_totals(transactions, threshold).select("transactions", "total_volume", "fraud_count", "fraud_rate")
    fields = ["event_time", "amount", "user"]
    newest = flagged.orderBy(*[F.col(name).desc_nulls_last() for name in fields]).limit(k)
    packed = newest.agg(F.sort_array(F.collect_list(F.struct(*fields)), asc=False).alias("_a"))
    recent = packed.select(
        F.transform("_a", lambda e: F.struct(*[e[n].alias(n) for n in ("event_time", "user", "amount")])).alias("recent_fraud")
    )
    return side_by_side(totals, recent, report_document(report).withColumnRenamed("alerts", "velocity_alerts"))


def report_preview(report: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` report rows by total descending, then user (null last), with ``rank``."""
    order = [F.col("total_daily_spend").desc_nulls_last(), F.col("user").asc_nulls_last()]
    top = report.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "user", "total_daily_spend"
    )
