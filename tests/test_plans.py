"""Plan shape: no Python evaluation, pruned scans, broadcast manifest joins,
partition pruning on the stored silver table, pre-aggregated rollups."""

from __future__ import annotations

import pytest

from spendlake.config import DEFAULT_LOAD_TS, Lakehouse
from spendlake.operators import reports, spend
from spendlake.operators.cleaning import clean_expenses
from spendlake.plans import refresh, tables
from spendlake.sources.bronze import bronze_rows
from spendlake.sources.raw import read_raw

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def silver(spark, small_dir):
    return clean_expenses(bronze_rows(read_raw(spark, small_dir), DEFAULT_LOAD_TS))


@pytest.mark.parametrize(
    "build",
    [reports.combined_report, reports.year_report, reports.year_report_with_monthly_json, spend.spend_by_month],
)
def test_reports_run_without_python(silver, build):
    text = plan(build(silver))
    assert not any(node in text for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(silver):
    text = plan(spend.spend_by_vendor_year(silver))
    scan = next(line for line in text.splitlines() if "expense_lines.parquet" in line)
    assert "Vendor" in scan and "Cost" in scan
    assert "Items" not in scan and "Remarks" not in scan and "Date" not in scan


def test_manifest_join_is_broadcast(silver):
    assert "BroadcastHashJoin" in plan(silver)
    assert "SortMergeJoin" not in plan(silver)


def test_rollups_aggregate_partially_before_shuffle(silver):
    text = plan(spend.spend_by_category_year(silver))
    assert "partial_sum" in text


def test_year_filter_prunes_silver_partitions(spark, small_dir):
    lake = tables.ensure_databases(spark, Lakehouse.fresh("p"))
    refresh.load_bronze(spark, read_raw(spark, small_dir), lake, DEFAULT_LOAD_TS)
    refresh.refresh_silver(spark, lake)
    one_year = spend.spend_by_category(refresh.read_silver(spark, lake), 2024)
    text = plan(one_year)
    assert "PartitionFilters: [isnotnull(report_year" in text and "(report_year#" in text


def test_shuffle_join_path_gives_the_same_rows(spark, small_dir):
    """With broadcasting off (a manifest too large to broadcast), the
    manifest joins fall back to shuffle joins and the rows do not change."""
    from collections import Counter

    raw = read_raw(spark, small_dir)
    before = Counter(tuple(r) for r in reports.combined_report(clean_expenses(bronze_rows(raw, DEFAULT_LOAD_TS))).collect())
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    old_aqe = spark.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        silver = clean_expenses(bronze_rows(raw, DEFAULT_LOAD_TS))
        assert "SortMergeJoin" in plan(silver)
        after = Counter(tuple(r) for r in reports.combined_report(silver).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        if old_aqe is None:
            spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
        else:
            spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", old_aqe)
    assert after == before


def test_top_k_filters_run_before_the_shuffle(silver):
    from spendlake.operators import ranking

    assert "WindowGroupLimit" in plan(reports.vendor_concentration(silver))
    assert "WindowGroupLimit" in plan(ranking.top_category_by_year(spend.spend_by_category_year(silver)))
