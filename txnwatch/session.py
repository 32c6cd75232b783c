"""Session settings and the shared work folder for checkpoints and outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "txnwatch", master: str | None = None, **conf) -> SparkSession:
    """A session with the settings these jobs are tuned for.

    Times are compared as UTC instants. Adaptive execution re-plans shuffles
    at run time: it merges small shuffle partitions towards the advisory size
    while keeping every core busy (decoding runs after the de-duplication
    shuffle, so post-shuffle parallelism matters), splits skewed join
    partitions, and turns a join into a broadcast only after measuring the
    smaller side. Streaming state lives in RocksDB so
    that large state spills to local disk instead of the JVM heap, and each
    commit writes only the changed keys (changelog checkpointing).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, written reports and snapshots go below it, so every
    executor and a restarted driver see the same files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) that holds checkpoints and job outputs"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
