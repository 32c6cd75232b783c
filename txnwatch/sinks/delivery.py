"""At-least-once delivery of alerts to an outside receiver.

Rows are sent from the executors that hold them (``foreachPartition``), never
collected to the driver. A sender retries each send a bounded number of
times; if it still fails, the task fails, the micro-batch fails, and the
stream replays that batch from its checkpoint on restart. Receivers must
therefore accept repeats, which carry the same ``txn_id``.
"""

from __future__ import annotations

import os
import time
import urllib.request
import uuid

from pyspark import TaskContext
from pyspark.sql import DataFrame


class Sender:
    """Delivers JSON bodies for one task; subclasses implement ``send``."""

    retries = 3
    backoff_seconds = 0.5

    def open(self, partition_id: int, epoch_id: int) -> None:
        """Called once per task before the first send."""

    def send(self, body: str) -> None:
        raise NotImplementedError

    def close(self) -> None:
        """Called once per task after the last send."""

    def send_with_retries(self, body: str) -> None:
        for attempt in range(self.retries + 1):
            try:
                self.send(body)
                return
            except Exception:
                if attempt == self.retries:
                    raise
                time.sleep(self.backoff_seconds * (2 ** attempt))


class HttpSender(Sender):
    """POSTs each body as ``application/json`` to a URL, with a timeout."""

    def __init__(self, url: str, timeout_seconds: float = 5.0, retries: int = 3):
        self.url = url
        self.timeout_seconds = timeout_seconds
        self.retries = retries

    def send(self, body: str) -> None:
        request = urllib.request.Request(
            self.url, data=body.encode("utf-8"), headers={"Content-Type": "application/json"}, method="POST"
        )
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            if response.status >= 300:
                raise OSError(f"receiver answered {response.status}")


def _filesystem(path: str):
    """A pyarrow filesystem and path for a local path or a URI (``file:``, ``hdfs://``, ``s3://``, ...)."""
    from pyarrow import fs

    if path.startswith("file:") and not path.startswith("file://"):
        path = path[len("file:"):]
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), os.path.abspath(path)


class DirectorySender(Sender):
    """Appends each body as one line to a file per task attempt in a shared folder.

    A file receiver for pipelines that hand alerts to another system by files,
    and for testing delivery without a server. The folder may be a local path
    or a URI that pyarrow can write to (HDFS, S3, ...).
    """

    def __init__(self, path: str):
        self.path = path
        self._handle = None

    def open(self, partition_id: int, epoch_id: int) -> None:
        filesystem, root = _filesystem(self.path)
        filesystem.create_dir(root, recursive=True)
        name = f"epoch-{epoch_id:012d}-part-{partition_id:05d}-{uuid.uuid4().hex[:8]}.jsonl"
        self._handle = filesystem.open_output_stream(f"{root.rstrip('/')}/{name}")

    def send(self, body: str) -> None:
        self._handle.write((body + "\n").encode("utf-8"))

    def close(self) -> None:
        if self._handle is not None:
            self._handle.close()
            self._handle = None


def _deliver_partition(rows, sender: Sender, epoch_id: int) -> None:
    context = TaskContext.get()
    partition_id = context.partitionId() if context else 0
    sender.open(partition_id, epoch_id)
    try:
        for row in rows:
            sender.send_with_retries(row["body"])
    finally:
        sender.close()


def deliver(bodies: DataFrame, sender: Sender, epoch_id: int = 0) -> None:
    """Send every ``body`` of ``bodies`` from the executors; raises if any send finally fails."""
    bodies.select("body").foreachPartition(lambda rows: _deliver_partition(rows, sender, epoch_id))


def read_delivered(spark, path: str) -> DataFrame:
    """Bodies a ``DirectorySender`` received, one row per delivery (repeats included)."""
    return spark.read.text(path).withColumnRenamed("value", "body")

