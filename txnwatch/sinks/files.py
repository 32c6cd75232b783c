"""Batch table writes."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_report(report: DataFrame, path: str, partitions: int | None = None) -> None:
    """Replace the report at ``path``, even with an empty one.

    Errors propagate: a failed write must fail the job, not look like an empty
    report. ``partitions`` bounds the number of output files.
    """
    if partitions:
        report = report.coalesce(partitions)
    report.write.mode("overwrite").parquet(path)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a Parquet table."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
