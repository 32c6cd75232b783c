"""The live-event receiver's state, rebuilt from the bodies it was posted.

Posted alerts arrive at least once, so a body can arrive again under a new
post id. The original endpoint counts every post; the idempotent variants keep
one post per ``txn_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.functions import payload as P
from txnwatch.functions.formats import percent_text
from txnwatch.operators.percentiles import lower_percentiles
from txnwatch.operators.serving import side_by_side
from txnwatch.operators.spend import utc_date
from txnwatch.schemas import RECENT_ALERTS, require_columns

POST_FIELDS = "struct<txn_id variant, event_time variant, user variant, amount variant, type variant>"


def parse_posts(posts: DataFrame) -> DataFrame:
    """Posts whose body is a JSON object, with the fields the receiver reads.

    ``amount`` is the JSON number as DOUBLE (null when null, missing or not a
    number) and ``volume`` the amount a post adds to the running volume (0 in
    those cases). Bodies that are not JSON objects are dropped.
    """
    require_columns(posts, ["post_id", "received_at", "body"], "alert posts")
    P.accept_repeated_keys(posts.sparkSession)
    wrapped = posts.select("post_id", "received_at", P.wrapped_json(F.col("body")).alias("_w"))
    fields = F.try_variant_get(P.unwrap_json(F.col("_w")), "$", POST_FIELDS)
    parsed = wrapped.select("post_id", "received_at", fields.alias("_f"))
    amount = P.number_value(F.col("_f.amount"))
    return parsed.where(F.col("_f").isNotNull()).select(
        "post_id",
        "received_at",
        P.string_value(F.col("_f.txn_id")).alias("txn_id"),
        P.string_value(F.col("_f.event_time")).alias("event_time"),
        P.string_or_number_text(F.col("_f.user")).alias("user"),
        amount.alias("amount"),
        F.coalesce(amount, F.lit(0.0)).alias("volume"),
        P.string_value(F.col("_f.type")).alias("type"),
    )


def alert_totals(parsed: DataFrame) -> DataFrame:
    """One row: total volume and count of the posts."""
    return parsed.agg(
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("total_volume"),
        F.count(F.lit(1)).alias("fraud_count"),
    )


def first_post_per_txn(parsed: DataFrame) -> DataFrame:
    """One post per non-null ``txn_id`` (earliest received, then smallest post id) and every post without one.

    One pass and one shuffle on ``txn_id``: posts without an id get a per-row
    tag so each stays its own group, and ``min`` over a struct ordered by
    ``(received_at, post_id)`` picks the first post of each id.
    """
    cols = [c for c in parsed.columns if c not in ("received_at", "post_id", "txn_id")]
    tagged = parsed.withColumn("_row", F.when(F.col("txn_id").isNull(), F.monotonically_increasing_id()))
    return (
        tagged.groupBy("txn_id", "_row")
        .agg(F.min(F.struct("received_at", "post_id", *cols)).alias("_p"))
        .select("txn_id", "_p.*")
    )


def alert_latency(kept_posts: DataFrame) -> DataFrame:
    """Per UTC day of arrival, how long alerts took from transaction to receiver, in microseconds.

    Posts whose ``event_time`` is missing or not a UTC time with six fraction digits
    count as alerts but have no latency.
    """
    exact = F.regexp_like("event_time", F.lit(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}Z\z"))
    sent = F.try_to_timestamp("event_time", F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSX"))
    timed = kept_posts.select(
        utc_date(F.col("received_at")).alias("received_date"),
        F.when(exact, F.unix_micros("received_at") - F.unix_micros(sent)).alias("latency"),
    )
    days = timed.groupBy("received_date").agg(
        F.count("*").alias("alerts"),
        F.count("latency").alias("timed_alerts"),
        F.count_if(F.col("latency") < 1_000_000).alias("under_second"),
        F.max("latency").alias("max_us"),
    )
    shares = lower_percentiles(timed, "received_date", "latency", [50, 95], width=1_000_000)
    return days.join(shares, "received_date", "left").select(
        "received_date", "alerts", "timed_alerts", "under_second",
        F.col("p50").alias("median_us"), F.col("p95").alias("p95_us"), "max_us",
    )


def posted_state(parsed: DataFrame, k: int = RECENT_ALERTS) -> DataFrame:
    """The endpoint's state as originally coded: every post counts; the rate divides by 100.

    ``recent_fraud`` is the last k posts received, newest first.
    """
    totals = alert_totals(parsed).select(
        "total_volume", "fraud_count", percent_text(F.col("fraud_count"), F.lit(100)).alias("fraud_rate")
    )
    order = [F.col("received_at").desc(), F.col("post_id").desc()]
    recent = parsed.orderBy(*order).limit(k).agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.struct(F.col("received_at"), F.col("post_id")).alias("_key"),
                    "user",
                    "amount",
                    "type",
                )
            ),
            asc=False,
        ).alias("_a")
    )
    recent = recent.select(
        F.transform(
            "_a", lambda e: F.struct(e["user"].alias("user"), e["amount"].alias("amount"), e["type"].alias("type"))
        ).alias("recent_fraud")
    )
    return side_by_side(totals, recent)
