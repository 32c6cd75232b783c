"""Physical plans: filters reach the scan, columns are pruned, no Python runs per row."""

import re

from txnwatch.plans import archive_jobs, topic_jobs
from txnwatch.operators.spend import user_spend
from txnwatch.plans.tables import archive_transactions


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schema(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_trailing_window_is_pushed_to_the_scan(spark, sf001):
    plan = physical(archive_jobs.trailing_user_spend(spark, sf001))
    assert "GreaterThan(event_time" in plan and "LessThanOrEqual(event_time" in plan


def test_fraud_filter_is_pushed_to_the_scan(spark, sf001):
    plan = physical(archive_jobs.fraud_transactions(spark, sf001))
    assert "GreaterThan(amount,500)" in plan


def test_user_totals_aggregate_before_the_shuffle(spark, sf001):
    plan = physical(user_spend(archive_transactions(spark, sf001)))
    assert "partial_sum(amount" in plan
    assert "partial_min(" in plan


def test_decoding_stays_in_the_jvm_and_prunes_columns(spark, sf001):
    plan = physical(topic_jobs.decode_messages(spark, sf001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python_node not in plan
    schemas = read_schema(plan)
    assert schemas and all("key" not in s and "timestampType" not in s for s in schemas)


def test_top_k_is_not_a_full_sort(spark, sf001):
    plan = physical(topic_jobs.recent_alerts(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_running_sums_never_group_by_customer_alone_over_all_rows(spark, sf001):
    plan = physical(archive_jobs.rolling_24h_spend(spark, sf001))
    windows = re.findall(r"Window \[.*?\], \[([^\]]*)\]", plan)
    assert windows
    big = [w for w in windows if "_chunk" in w]
    assert big, windows


def test_trailing_window_prunes_date_partitions(spark, scratch):
    import datetime as dt

    from txnwatch.operators.spend import utc_date, within_window
    from txnwatch.schemas import TRANSACTION
    from txnwatch.sources.tables import read_master
    from pyspark.sql import functions as F

    utc = dt.timezone.utc
    rows = [(f"t{i}", dt.datetime(2026, 11, 1 + i, 12, tzinfo=utc), "u", 10, "web") for i in range(5)]
    table = f"{scratch}/master"
    df = spark.createDataFrame(rows, TRANSACTION)
    df.withColumn("event_date", utc_date(F.col("event_time"))).write.partitionBy("event_date").parquet(table)
    master = read_master(spark, table, with_partitions=True)
    picked = within_window(master, dt.datetime(2026, 11, 3, 13, tzinfo=utc), 24)
    plan = physical(picked)
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert sorted(r.txn_id for r in picked.collect()) == ["t2"]
    assert read_master(spark, table).columns == TRANSACTION.fieldNames()
