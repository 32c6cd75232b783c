"""The whole system: same figures as plain SQL, also when it is stopped and started again."""

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import diff, duck_bag, spark_bag
from tests.helpers import write_topic_file
from txnwatch.plans import receiver_jobs, system_jobs
from txnwatch.schemas import FEED_RECORD
from txnwatch.sinks.delivery import DirectorySender, read_delivered
from txnwatch.sources.topic import read_topic, stream_table
from txnwatch.streaming import publish


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_figures_equal_sql(spark, data_root, dataset):
    tables = f"{data_root}/{dataset}"
    mine, expected = spark_bag(system_jobs.feeds_to_dashboard(spark, tables)), duck_bag(tables, system_jobs.FEEDS_TO_DASHBOARD_SQL)
    assert mine == expected, diff(mine, expected)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_stream_publishes_what_a_batch_does(spark, data_root, dataset):
    tables = f"{data_root}/{dataset}"
    published = system_jobs.channel_publish_stream(spark, tables)
    batch = receiver_jobs.channel_publish(spark, tables)
    assert spark_bag(published.select("value")) == spark_bag(batch.select("value"))
    assert published.select("partition", "offset").distinct().count() == batch.count()


class StoppingRename:
    """Fails once, just after a micro-batch has been published and before its progress is noted."""

    def __init__(self, start):
        self.start, self.failed = start, False

    def __call__(self, spark, path):
        files, where = self.start(spark, path)
        outer = self

        class Files:
            exists = staticmethod(files.exists)

            @staticmethod
            def rename(source, target):
                done = files.rename(source, target)
                if not outer.failed:
                    outer.failed = True
                    raise OSError("stopped after publishing")
                return done

        return Files(), where


def test_stop_between_publishing_and_archiving(spark, scratch, monkeypatch):
    day = dt.datetime(2026, 12, 22, tzinfo=dt.timezone.utc)
    rows = [(i, "web", day + dt.timedelta(minutes=i), f"c{i % 3}", 100 * (i % 12)) for i in range(120)]
    for name, part in (("a", rows[:50]), ("b", rows[50:100])):
        write_topic_file(spark, spark.createDataFrame(part, FEED_RECORD), f"{scratch}/feeds", f"{name}.parquet")
    feeds = stream_table(spark, f"{scratch}/feeds", FEED_RECORD, max_files_per_trigger=1)
    root, sender = f"{scratch}/system", DirectorySender(f"{scratch}/received")

    monkeypatch.setattr(publish, "file_system", StoppingRename(publish.file_system))
    with pytest.raises(StreamingQueryException):
        system_jobs.run_system(spark, feeds, root, sender)
    before = {tuple(row) for row in read_topic(spark, f"{root}/topic").select("partition", "offset", "value").collect()}
    assert len(before) == 50
    assert not os.path.exists(f"{root}/master")

    system_jobs.run_system(spark, feeds, root, sender)
    write_topic_file(spark, spark.createDataFrame(rows[100:], FEED_RECORD), f"{scratch}/feeds", "c.parquet")
    system_jobs.run_system(spark, feeds, root, sender)
    system_jobs.run_system(spark, feeds, root, sender)

    topic = read_topic(spark, f"{root}/topic")
    after = {tuple(row) for row in topic.select("partition", "offset", "value").collect()}
    assert before <= after and len(after) == topic.count() == len(rows)
    master = spark.read.parquet(f"{root}/master")
    assert sorted((r.user, r.amount) for r in master.collect()) == sorted((r[3], r[4]) for r in rows)
    flagged = sum(row[4] > 500 for row in rows)
    assert spark.read.parquet(f"{root}/fraud").count() == flagged
    assert read_delivered(spark, f"{scratch}/received").distinct().count() == flagged
    totals = {r.user: r.total_daily_spend for r in spark.read.parquet(f"{root}/report").collect()}
    assert totals == {c: t for c in ("c0", "c1", "c2") if (t := sum(r[4] for r in rows if r[3] == c)) > 5000}


def test_a_failing_receiver_fails_the_run(spark, scratch):
    class Broken(DirectorySender):
        retries = 0

        def send(self, body):
            raise OSError("no receiver")

    rows = [(1, "web", dt.datetime(2026, 12, 22, tzinfo=dt.timezone.utc), "c", 900)]
    write_topic_file(spark, spark.createDataFrame(rows, FEED_RECORD), f"{scratch}/feeds", "a.parquet")
    with pytest.raises(StreamingQueryException):
        system_jobs.run_system(spark, stream_table(spark, f"{scratch}/feeds", FEED_RECORD), f"{scratch}/s", Broken(f"{scratch}/r"))
    assert not spark.streams.active
