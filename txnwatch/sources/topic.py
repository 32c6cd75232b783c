"""The transaction topic, read as a batch or as a stream.

Two transports share one record layout (``topic, partition, offset,
timestamp, timestampType, key, value``): Kafka itself, and Parquet files of
topic records, such as a topic export or a replay set. The Kafka path needs
the ``spark-sql-kafka-0-10`` package on the classpath.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnwatch.schemas import TOPIC_RECORD


#: The most that a stream reads in one micro-batch, unless it is told otherwise; the rest follows in the next ones.
BATCH_BYTES, BATCH_RECORDS = 64 * 2**30, 100_000_000


def _kafka_reader(reader, servers: str, topic: str, starting: str, options: dict | None):
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader


def _conform(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TOPIC_RECORD.fields])


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Topic records stored as Parquet, read with the fixed record schema."""
    return spark.read.schema(TOPIC_RECORD).parquet(path)


def read_topic_kafka(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
                     options: dict | None = None) -> DataFrame:
    """A bounded batch read of a Kafka topic from ``starting`` to the latest offsets."""
    return _conform(_kafka_reader(spark.read, servers, topic, starting, options).load())


def stream_topic(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records as a stream from Parquet files, starting from the oldest file."""
    return stream_table(spark, path, TOPIC_RECORD, max_files_per_trigger)


def stream_table(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """The rows of Parquet files as a stream.

    ``path`` is a folder of files, whatever its name, or a single file; a
    file is watched through its folder with a name filter, because a file stream
    source needs a folder. A stream always starts from the oldest file, then
    resumes from its checkpoint.
    """
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.getFileStatus(hadoop_path).isDirectory():
        folder, name = os.path.split(path.rstrip("/"))
        reader = reader.option("pathGlobFilter", name)
        path = folder
    return reader.load(path)


def stream_topic_kafka(spark: SparkSession, servers: str, topic: str, starting: str = "latest",
                       max_offsets_per_trigger: int = BATCH_RECORDS, min_partitions: int | None = None,
                       options: dict | None = None) -> DataFrame:
    """Topic records as a stream from Kafka.

    ``starting="earliest"`` replays the topic from its oldest record on the
    first run; afterwards the checkpoint decides where to resume.
    ``min_partitions`` splits large topic partitions across more tasks.
    """
    extra = {"maxOffsetsPerTrigger": str(max_offsets_per_trigger), **(options or {})}
    if min_partitions:
        extra["minPartitions"] = str(min_partitions)
    return _conform(_kafka_reader(spark.readStream, servers, topic, starting, extra).load())
