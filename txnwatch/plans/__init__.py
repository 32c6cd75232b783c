"""Named jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds one Parquet file per table (``payment_messages.parquet``,
``txn_archive.parquet``, ``alert_posts.parquet``, ``feed_records.parquet``).
Jobs that write (reports, quarantine, streams) put their output in a new
folder below ``spark.checkpoint.dir`` and return what they wrote, read back.
"""
