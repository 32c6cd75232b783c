"""The archive job: topic to master table and fraud table.

The topic is decoded once, into the master table. The fraud table is a stream over
the master table's committed files. Both are partitioned by the UTC date of the event
time, so reports over a day or a trailing window read only their folders. Each has its
own checkpoint, so it commits exactly once per micro-batch and resumes on its own after
a stop. Redelivered copies of a record are dropped by a
streaming de-duplication on the record key; its state lives in the state store
(RocksDB when the session uses it) and takes about a bit per record, or the keys of
one redelivery window (see ``distinct_records``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from txnwatch.operators.records import decode_messages
from txnwatch.operators.rules import flag_fraud, fraud_only
from txnwatch.operators.spend import utc_date
from txnwatch.schemas import FLAGGED_TRANSACTION, FRAUD_THRESHOLD
from txnwatch.sources.topic import BATCH_BYTES
from txnwatch.streaming.common import REDELIVERY_WINDOW, with_trigger


def flagged_stream(records: DataFrame, threshold=FRAUD_THRESHOLD,
                   redelivery_window: str | None = REDELIVERY_WINDOW) -> DataFrame:
    """Decoded, de-duplicated records with the fraud flag, in master-table layout, plus ``event_date``."""
    decoded = decode_messages(records, redelivery_window)
    flagged = flag_fraud(decoded, threshold).select(*FLAGGED_TRANSACTION.fieldNames())
    return flagged.withColumn("event_date", utc_date(F.col("event_time")))


def start_archive(records: DataFrame, master_path: str, fraud_path: str, checkpoint_root: str,
                  threshold=FRAUD_THRESHOLD, trigger: dict | None = None,
                  redelivery_window: str | None = REDELIVERY_WINDOW) -> list:
    """Start the two archive queries and return them.

    Restarting with the same paths and ``checkpoint_root`` resumes each table
    where it stopped, without losing or repeating a record. With a bounded trigger
    (``availableNow`` or ``once``) the call returns when the master table is complete,
    since the fraud query reads what is there when it starts.
    """
    spark = records.sparkSession
    flagged = flagged_stream(records, threshold, redelivery_window)
    master = with_trigger(
        flagged.writeStream.format("parquet")
        .option("path", master_path)
        .option("checkpointLocation", f"{checkpoint_root}/master")
        .partitionBy("event_date")
        .outputMode("append"),
        trigger,
    ).start()
    if trigger and (trigger.get("availableNow") or trigger.get("once")):
        master.awaitTermination()
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(master_path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    archived = (
        spark.readStream.schema(StructType([*FLAGGED_TRANSACTION.fields, StructField("event_date", DateType())]))
        .option("maxBytesPerTrigger", str(BATCH_BYTES))
        .parquet(master_path)
    )
    fraud = with_trigger(
        fraud_only(archived)
        .writeStream.format("parquet")
        .option("path", fraud_path)
        .option("checkpointLocation", f"{checkpoint_root}/fraud")
        .partitionBy("event_date")
        .outputMode("append"),
        trigger,
    )
    return [master, fraud.start()]
