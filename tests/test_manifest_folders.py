"""Stream queries read a manifest that is stored as a folder of Parquet files."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from test_streams import build

from spendlake.plans import queries


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return build().write(spark, str(tmp_path_factory.mktemp("tables")))


def assert_equal_rows(streamed, batch):
    columns = [c for c in batch.columns if c != "ingestion_timestamp"]
    rows = Counter(map(tuple, streamed.select(*columns).collect()))
    assert rows and rows == Counter(map(tuple, batch.select(*columns).collect()))


def test_combined_report(spark, folder):
    assert_equal_rows(queries.stream_gold_combined_report(spark, folder), queries.combined_report_rows(spark, folder))


def test_silver(spark, folder):
    assert_equal_rows(queries.stream_silver_clean(spark, folder), queries.clean_expenses(spark, folder))


def test_spend_by_category_year(spark, folder):
    assert_equal_rows(queries.stream_spend_by_category_year(spark, folder), queries.spend_by_category_year(spark, folder))


def test_spend_by_month(spark, folder):
    assert_equal_rows(queries.stream_spend_by_month(spark, folder), queries.spend_by_month_in_year(spark, folder))


def test_spend_changes_add_up(spark, folder):
    changes = queries.stream_spend_changes(spark, folder).groupBy("report_year", "category").agg(
        F.sum("spend_change").cast("decimal(38,2)").alias("total_spend"),
        F.sum("transactions_change").alias("transaction_count"),
    )
    current = queries.spend_by_category_year(spark, folder).select("report_year", "category", "total_spend", "transaction_count")
    assert_equal_rows(changes, current)
