"""Encoded transaction messages decode back to the fields they were made from."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import spark_bag
from txnwatch.operators.channels import encode_transactions, tag_feed_records
from txnwatch.operators.records import decode_messages
from txnwatch.plans.tables import archive_transactions, feed_records


def as_topic(messages, id_column):
    """Wrap encoded values as topic records, one offset per message."""
    return messages.select(
        F.lit("republished").alias("topic"),
        F.lit(0).alias("partition"),
        F.row_number().over(Window.orderBy(id_column)).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(None).cast("int").alias("timestampType"),
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.col(id_column),
    )


def test_archive_messages_decode_back(spark, odd):
    txns = archive_transactions(spark, odd).withColumn("_id", F.monotonically_increasing_id())
    topic = as_topic(encode_transactions(txns, "_id"), "_id")
    decoded = decode_messages(topic.drop("_id")).select("user", "amount", "source")
    assert spark_bag(decoded) == spark_bag(txns.select("user", "amount", "source"))


def test_feed_messages_decode_back(spark, odd):
    feeds = tag_feed_records(feed_records(spark, odd))
    topic = as_topic(encode_transactions(feeds, "record_id"), "record_id")
    decoded = decode_messages(topic.drop("record_id")).select("user", "amount", "source")
    assert spark_bag(decoded) == spark_bag(feeds.select("user", "amount", "source"))
