"""Publishing transaction messages to the topic.

Messages are written without a key, so the topic spreads them over its
partitions. Kafka needs the ``spark-sql-kafka-0-10`` package; a folder of
Parquet files in the layout of topic records serves as a file transport.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnwatch.schemas import TOPIC_RECORD


def publish_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Write each ``value`` to a Kafka topic with no key."""
    (
        messages.select(F.col("value").cast("binary").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def with_places(messages: DataFrame, topic: str, first: Column) -> DataFrame:
    """Messages as topic records, each task filling a partition from the offset ``first`` on.

    The record time is a message's ``event_time``, or else the time of writing. Other
    columns stay beside the record.
    """
    partition = F.spark_partition_id()
    known = F.col("event_time") if "event_time" in messages.columns else F.lit(None)
    return (
        messages.withColumn("topic", F.lit(topic))
        .withColumn("partition", partition)
        .withColumn("offset", first + F.monotonically_increasing_id() - F.shiftleft(partition.cast("long"), 33))
        .withColumn("timestamp", F.coalesce(known, F.current_timestamp()))
        .withColumn("timestampType", F.lit(0))
        .withColumn("key", F.lit(None).cast("binary"))
        .withColumn("value", F.col("value").cast("binary"))
    )


def publish_files(messages: DataFrame, path: str, topic: str = "transactions") -> DataFrame:
    """Append messages to a folder of topic records, and return the written rows.

    Every message gets a place in the topic, a partition and an offset that no other message
    of that partition has, so the topic readers can read the folder back, also after several
    publishes. One publish runs at a time; ``start_publishing`` suits a topic that is written
    for long.
    """
    spark = messages.sparkSession
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    first = 0
    if files.exists(hadoop_path):
        highest = spark.read.schema(TOPIC_RECORD).parquet(path).agg(F.max("offset")).first()[0]
        first = 0 if highest is None else highest + 1
    with_places(messages, topic, F.lit(first)).write.mode("append").parquet(path)
    return spark.read.parquet(path).where(F.col("offset") >= first)
