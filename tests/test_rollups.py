"""Shared rollups (one grouping-sets aggregation) equal direct rollups,
including groups whose key is a real null, and a vendor holding most rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from spendlake.config import DEFAULT_LOAD_TS
from spendlake.operators import reports, spend
from spendlake.operators.cleaning import clean_expenses
from spendlake.plans import refresh
from spendlake.session import materialize
from spendlake.sources.bronze import bronze_rows
from spendlake.sources.raw import read_raw


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def silver(spark, odd_dir):
    rows = clean_expenses(bronze_rows(read_raw(spark, odd_dir), DEFAULT_LOAD_TS))
    # One vendor takes most rows, as a hot key would.
    hot = F.when(F.col("expenseid").endswith("1") | F.col("expenseid").endswith("2"), F.lit("Hot Supplier"))
    return rows.withColumn("vendor", F.coalesce(hot, F.col("vendor"))).cache()


@pytest.mark.parametrize("keys", [["report_year", "category"], ["report_year", "vendor"], ["month"], ["report_year"]])
def test_shared_rollup_equals_direct(silver, keys):
    shared = spend.rollup_sets(silver, refresh.MART_SETS, materialize)
    assert bag(spend.spend_by(shared, keys)) == bag(spend.spend_by(silver, keys))


def test_shared_rollups_keep_null_groups(silver):
    shared = spend.rollup_sets(silver, reports.YEAR_REPORT_SETS, materialize)
    nulls = spend.spend_by(shared, ["report_year", "category"]).where(F.col("category").isNull()).count()
    assert nulls == silver.where(F.col("category").isNull()).select("report_year").distinct().count()
    assert bag(reports.year_report(shared)) == bag(reports.year_report(silver))


def test_superset_rollup_is_summed(silver):
    shared = spend.rollup_sets(silver, [("report_year", "category")], materialize)
    assert bag(spend.spend_by(shared, ["report_year"])) == bag(spend.spend_by(silver, ["report_year"]))
