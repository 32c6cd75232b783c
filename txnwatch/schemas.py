"""Fixed schemas of the tables and messages the jobs read and write."""

from pyspark.sql import types as T

# A topic record as a streaming source delivers it (the Kafka source layout).
TOPIC_RECORD = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# The canonical transaction: envelope id and time plus the three message fields.
TRANSACTION = T.StructType(
    [
        T.StructField("txn_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("user", T.StringType()),
        T.StructField("amount", T.LongType()),
        T.StructField("source", T.StringType()),
    ]
)

# Master and fraud tables: a transaction and its three-valued fraud flag.
FLAGGED_TRANSACTION = T.StructType(
    TRANSACTION.fields + [T.StructField("is_fraud", T.BooleanType())]
)

# The velocity report, one row per customer over the limit.
VELOCITY_REPORT = T.StructType(
    [
        T.StructField("user", T.StringType()),
        T.StructField("total_daily_spend", T.LongType()),
    ]
)

# Bodies received by the live-event endpoint.
ALERT_POST = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# Records a payment channel hands over for publishing.
FEED_RECORD = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("user", T.StringType()),
        T.StructField("amount", T.LongType()),
    ]
)

# Alert shape sent by the speed layer.
ALERT = T.StructType(
    [
        T.StructField("txn_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("user", T.StringType()),
        T.StructField("amount", T.LongType()),
        T.StructField("type", T.StringType()),
    ]
)

# The five payment channels that publish to the transaction topic.
CHANNELS = ("ATM", "bank", "mobile", "POS", "web")

# Default rule parameters: a transaction over 500 is flagged, a customer
# whose spend is over 5000 is reported, and the dashboard lists ten alerts.
FRAUD_THRESHOLD = 500
VELOCITY_LIMIT = 5000
RECENT_ALERTS = 10
ALERT_TYPE = "FRAUD_ALERT"


def require_columns(df, names, what="input"):
    """Fail early when a column is missing.

    ``user`` is also a SQL function, so a missing ``user`` column would
    silently resolve to the current user; checking names up front avoids it.
    """
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks columns {missing}; has {df.columns}")
