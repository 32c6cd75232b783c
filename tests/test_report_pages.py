"""Report pages hold the report document's rows, in order."""

import pytest

from txnwatch.plans import archive_jobs
from txnwatch.schemas import VELOCITY_REPORT
from txnwatch.operators.serving import report_document


@pytest.mark.parametrize("page_size", [1, 3, 7, 100])
def test_pages_join_to_the_document(spark, scratch, page_size):
    users = [None, "", "A", "a", "b", "é", "日本", *[f"c{i:02}" for i in range(14)]]
    report = spark.createDataFrame([(user, 5001 + i) for i, user in enumerate(users)], VELOCITY_REPORT).repartition(5)
    report.write.parquet(f"{scratch}/report")
    pages = archive_jobs.report_pages(spark, "", page_size, f"{scratch}/report", f"{scratch}/pages").orderBy("page").collect()
    assert [row for page in pages for row in page.alerts] == report_document(report).first().alerts
    assert [page.page for page in pages] == list(range(1, len(pages) + 1))
    assert all(len(page.alerts) == page_size for page in pages[:-1])
    assert [page.next_user for page in pages] == [page.alerts[0].user for page in pages[1:]] + [None]


def test_a_missing_report_has_one_empty_page(spark, scratch):
    pages = archive_jobs.report_pages(spark, "", 100, f"{scratch}/none", f"{scratch}/pages").collect()
    assert [tuple(page) for page in pages] == [(1, [], None)]


def test_pages_of_the_given_tables(spark, odd):
    pages = archive_jobs.report_pages(spark, odd, 10).orderBy("page").collect()
    assert [row for page in pages for row in page.alerts] == archive_jobs.batch_report_document(spark, odd).first().alerts
