"""Publishing the channels' records to the topic as they arrive."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.operators.channels import encode_transactions, tag_feed_records
from txnwatch.schemas import TOPIC_RECORD
from txnwatch.sinks.topic import with_places
from txnwatch.streaming.common import file_system, snapshot_path, with_trigger

#: Each micro-batch owns this many offsets of every partition.
BATCH_OFFSETS = 10**9


def feed_messages(feeds: DataFrame) -> DataFrame:
    """``(event_time, value)``: the message of each channel record, timed when the channel made it."""
    tagged = tag_feed_records(feeds).withColumnRenamed("created_at", "event_time")
    return encode_transactions(tagged, "record_id").drop("record_id")


def start_publishing(feeds: DataFrame, topic_path: str, topic: str = "transactions", trigger: dict | None = None):
    """Publish a stream of channel records to a folder of topic records, each exactly once.

    A micro-batch is written aside and appears in the topic by the renaming of one folder,
    whole or not at all. One that was stopped between publishing and noting its progress
    finds its folder on the restart and leaves it as it is, so a published message keeps
    its place for good. A micro-batch takes its offsets from a range of its own.

    The progress lies in the topic's folder, so that neither is used without the other.
    The file system has to rename folders in one step, as HDFS and local disks do; for an
    object store, use ``start_publishing_kafka``.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        files, published = file_system(batch.sparkSession, snapshot_path(topic_path, batch_id))
        if files.exists(published):
            return
        aside = f"{topic_path}/_writing/{uuid.uuid4().hex}"
        records = with_places(batch, topic, F.lit(batch_id * BATCH_OFFSETS))
        records.select(*TOPIC_RECORD.fieldNames()).write.parquet(aside)
        if not files.rename(file_system(batch.sparkSession, aside)[1], published):
            raise OSError(f"cannot publish micro-batch {batch_id} to {published}")

    writer = feed_messages(feeds).writeStream.option("checkpointLocation", f"{topic_path}/_progress").foreachBatch(publish)
    return with_trigger(writer, trigger).start()


def start_publishing_kafka(feeds: DataFrame, servers: str, topic: str, checkpoint: str, trigger: dict | None = None):
    """Publish a stream of channel records to a Kafka topic, without keys.

    The broker times the messages. A failure may leave repeats there, which have offsets
    of their own and count as payments of their own.
    """
    writer = (
        feed_messages(feeds).select("value").writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, trigger).start()
