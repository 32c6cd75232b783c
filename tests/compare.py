"""Comparing a Spark result with the rows a DuckDB statement returns, as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("payment_messages", "txn_archive", "alert_posts", "feed_records")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def normalise(value):
    """A comparable, hashable form: UTC-naive times, rounded floats, tuples for nested values."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, float):
        return ("f", None if math.isnan(value) else round(value, 9))
    if isinstance(value, decimal.Decimal):
        return ("f", round(float(value), 9))
    if isinstance(value, (bytes, bytearray, memoryview)):
        return ("b", bytes(value))
    if isinstance(value, dict):
        return tuple((k, normalise(v)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return tuple((k, normalise(v)) for k, v in value.asDict().items())
    if isinstance(value, (list, tuple)):
        return ("l",) + tuple(normalise(v) for v in value)
    return value


def spark_bag(df) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in df.collect())


def duck_bag(tables_dir: str, sql: str) -> Counter:
    _, rows = duckdb_rows(tables_dir, sql)
    return Counter(tuple(normalise(v) for v in row) for row in rows)


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    only_left = list((left - right).elements())[:limit]
    only_right = list((right - left).elements())[:limit]
    return f"only in spark ({sum((left - right).values())}): {only_left}\nonly in expected ({sum((right - left).values())}): {only_right}"
