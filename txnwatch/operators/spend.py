"""Customer spend: over all history, per day, over a trailing window, and the velocity check.

Every total here is a hash aggregate with map-side partial sums, so a customer
who makes a third of all transactions costs one partial row per task, not a
third of the data in one task. ``rolling_spend`` needs a running total per
customer; it is computed as a difference of prefix sums over time chunks so
that no task ever holds more than one customer-chunk.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnwatch.schemas import VELOCITY_LIMIT, require_columns

_DAY_MICROS = 86_400_000_000
_HOUR_MICROS = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(ts)
    days = (micros - F.pmod(micros, F.lit(_DAY_MICROS))) / F.lit(_DAY_MICROS)
    return F.date_from_unix_date(days.cast("int"))


def as_utc_instant(moment) -> dt.datetime:
    """A tz-aware UTC datetime from a datetime (naive means UTC) or ISO text."""
    if isinstance(moment, str):
        moment = dt.datetime.fromisoformat(moment.replace("Z", "+00:00"))
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return moment.astimezone(dt.timezone.utc)


def user_spend(txns: DataFrame) -> DataFrame:
    """Each customer's summed amount over all history (``total_daily_spend``, as the report names it).

    Customers compare exactly; all null users form one group. The total is
    null when every amount of that customer is null.
    """
    require_columns(txns, ["user", "amount"])
    return txns.groupBy(F.col("user")).agg(F.sum("amount").alias("total_daily_spend"))


def daily_spend(txns: DataFrame) -> DataFrame:
    """Each customer's summed amount per UTC calendar day; rows without a time are left out."""
    require_columns(txns, ["user", "amount", "event_time"])
    return (
        txns.where(F.col("event_time").isNotNull())
        .groupBy(F.col("user"), utc_date(F.col("event_time")).alias("event_date"))
        .agg(F.sum("amount").alias("total_daily_spend"))
    )


def in_trailing_window(ts: Column, as_of, hours: float = 24) -> Column:
    """``as_of - hours < ts <= as_of``, as literals that Parquet scans can prune on."""
    end = as_utc_instant(as_of)
    start = end - dt.timedelta(hours=hours)
    return (ts > F.lit(start)) & (ts <= F.lit(end))


def within_window(df: DataFrame, as_of, hours: float = 24) -> DataFrame:
    """Rows with ``as_of - hours < event_time <= as_of``.

    On a table partitioned by ``event_date`` (UTC), the matching dates are
    added as a partition filter, so only the window's folders are listed and
    read.
    """
    rows = df.where(in_trailing_window(F.col("event_time"), as_of, hours))
    if "event_date" in df.columns:
        end = as_utc_instant(as_of)
        start = end - dt.timedelta(hours=hours)
        rows = rows.where(F.col("event_date").between(F.lit(start.date()), F.lit(end.date())))
    return rows


def trailing_spend(txns: DataFrame, as_of, hours: float = 24) -> DataFrame:
    """Each customer's summed amount over ``(as_of - hours, as_of]``."""
    require_columns(txns, ["user", "amount", "event_time"])
    return within_window(txns, as_of, hours).groupBy(F.col("user")).agg(F.sum("amount").alias("total_daily_spend"))


def over_limit(spend: DataFrame, limit=VELOCITY_LIMIT, column: str = "total_daily_spend") -> DataFrame:
    """Rows whose total is strictly over the limit; a null total is never kept."""
    return spend.where(F.col(column) > F.lit(limit))


def unified_spend(batch_txns: DataFrame, live_txns: DataFrame) -> DataFrame:
    """Each customer's archived spend, live spend, and their sum.

    The two sides are stacked and summed in one aggregate rather than joined,
    so there is one shuffle of partial sums and no join on a skewed key. A side
    with no non-null amount gives null; the sum counts a null side as 0.
    """
    batch = batch_txns.select(F.col("user"), F.col("amount").alias("b"), F.lit(None).cast("long").alias("l"))
    live = live_txns.select(F.col("user"), F.lit(None).cast("long").alias("b"), F.col("amount").alias("l"))
    sums = batch.unionByName(live).groupBy("user").agg(
        F.sum("b").alias("batch_spend"), F.sum("l").alias("live_spend")
    )
    total = F.when(
        F.col("batch_spend").isNull() & F.col("live_spend").isNull(), F.lit(None)
    ).otherwise(F.coalesce("batch_spend", F.lit(0)) + F.coalesce("live_spend", F.lit(0)))
    return sums.withColumn("total_spend", total.cast("long"))


def rolling_spend(txns: DataFrame, hours: float = 24, chunk_hours: float = 1,
                  output: str = "rolling_24h_spend", checkpoint: bool = True) -> DataFrame:
    """For every transaction, the same customer's spend over ``(t - hours, t]``.

    Transactions at exactly ``t`` (itself included) count; one exactly
    ``hours`` earlier does not. Null when no amount in the interval is
    non-null. Input rows need a unique ``txn_id`` and a non-null
    ``event_time``.

    With ``S(x)`` the customer's summed amount up to and including time ``x``,
    the answer is ``S(t) - S(t - hours)``. Each transaction contributes a data
    point at ``t`` and a probe at ``t - hours``; ``S`` at every point is the
    running sum inside its (customer, time chunk) plus the totals of the
    customer's earlier chunks. Running sums are windows partitioned by
    customer *and* chunk, so a customer who makes a third of all transactions
    is split into as many tasks as it has chunks, and only the small
    per-chunk totals are ever grouped by customer alone.

    ``checkpoint`` writes the points once to the session's checkpoint folder
    (``spark.checkpoint.dir``), so the input is scanned and de-duplicated once
    although two branches read the points.
    """
    require_columns(txns, ["txn_id", "event_time", "user", "amount"])
    span = int(round(hours * _HOUR_MICROS))
    chunk = int(round(chunk_hours * _HOUR_MICROS))
    carried = [c for c in txns.columns]

    base = txns.select(
        "txn_id",
        F.col("user").isNull().alias("_unull"),
        F.coalesce(F.col("user"), F.lit("")).alias("_ukey"),
        F.unix_micros("event_time").alias("_t"),
        F.coalesce(F.col("amount"), F.lit(0)).alias("_amt"),
        F.col("amount").isNotNull().cast("long").alias("_cnt"),
        F.struct(*[F.col(c) for c in carried]).alias("_row"),
    )
    # One pass makes both points of a transaction: the data point at t and the
    # probe at t - hours. Data points order before probes at the same instant,
    # because S(x) includes time x.
    data = F.struct(
        F.col("_t").alias("t"), (F.col("_t") * 2).alias("k"), F.col("_amt").alias("amt"),
        F.col("_cnt").alias("cnt"), F.lit(1).alias("sign"),
    )
    probe_t = F.col("_t") - span
    probe = F.struct(
        probe_t.alias("t"), (probe_t * 2 + 1).alias("k"), F.lit(0).cast("long").alias("amt"),
        F.lit(0).cast("long").alias("cnt"), F.lit(-1).alias("sign"),
    )
    points = (
        base.select("txn_id", "_unull", "_ukey", "_row", F.explode(F.array(data, probe)).alias("_p"))
        .select(
            "txn_id", "_unull", "_ukey",
            F.when(F.col("_p.sign") == 1, F.col("_row")).alias("_row"),
            F.col("_p.t").alias("_t"), F.col("_p.k").alias("_k"), F.col("_p.amt").alias("_amt"),
            F.col("_p.cnt").alias("_cnt"), F.col("_p.sign").alias("_sign"),
        )
        .withColumn("_chunk", ((F.col("_t") - F.pmod(F.col("_t"), F.lit(chunk))) / F.lit(chunk)).cast("long"))
    )
    if checkpoint:
        # Both the running sums and the chunk totals read the points; a reliable
        # checkpoint in the shared checkpoint folder computes them once.
        points = points.checkpoint(eager=True)
    keys = ["_unull", "_ukey", "_chunk"]

    local = Window.partitionBy(*keys).orderBy("_k").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = points.select(
        "txn_id", *keys, "_row", "_sign",
        F.sum("_amt").over(local).alias("_lsum"),
        F.sum("_cnt").over(local).alias("_lcnt"),
    )

    earlier = Window.partitionBy("_unull", "_ukey").orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        points.groupBy(*keys)
        .agg(F.sum("_amt").alias("_camt"), F.sum("_cnt").alias("_ccnt"))
        .select(
            *keys,
            F.coalesce(F.sum("_camt").over(earlier), F.lit(0)).alias("_osum"),
            F.coalesce(F.sum("_ccnt").over(earlier), F.lit(0)).alias("_ocnt"),
        )
    )

    prefix = running.join(offsets, on=keys, how="inner").select(
        "txn_id", "_row", "_sign",
        (F.col("_osum") + F.col("_lsum")).alias("_s"),
        (F.col("_ocnt") + F.col("_lcnt")).alias("_c"),
    )
    paired = prefix.groupBy("txn_id").agg(
        F.first("_row", ignorenulls=True).alias("_row"),
        F.sum(F.col("_s") * F.col("_sign")).alias("_sum"),
        F.sum(F.col("_c") * F.col("_sign")).alias("_n"),
    )
    return paired.select(
        *[F.col("_row")[c].alias(c) for c in carried],
        F.when(F.col("_n") > 0, F.col("_sum")).cast("long").alias(output),
    )
