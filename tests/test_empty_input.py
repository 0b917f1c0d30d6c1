"""An empty landing manifest gives empty reports and empty tables, not errors."""

from __future__ import annotations

from helpers import RawBuilder

from spendlake.config import DEFAULT_LOAD_TS, Lakehouse
from spendlake.operators import quality, ranking, reports, spend
from spendlake.operators.cleaning import clean_expenses
from spendlake.plans import refresh, tables
from spendlake.sources.bronze import bronze_rows, landed_lines
from spendlake.sources.landings import current_files


def test_reports_on_empty_input(spark):
    raw = RawBuilder().build(spark)
    silver = clean_expenses(bronze_rows(raw, DEFAULT_LOAD_TS))
    assert silver.count() == 0
    for df in (
        reports.combined_report(silver),
        reports.year_report(silver),
        reports.year_report_with_monthly_json(silver),
        reports.monthly_spend_json(silver),
        spend.spend_by_month(silver),
        ranking.category_rank_overall(spend.spend_by_category_overall(silver)),
        ranking.top_category_overall(spend.spend_by_category_overall(silver)),
        quality.parse_failure_report(landed_lines(raw), current_files(raw.files)),
        refresh.gold_reconciliation(silver),
    ):
        assert df.count() == 0


def test_refresh_of_empty_input(spark):
    raw = RawBuilder().build(spark)
    lake = tables.ensure_databases(spark, Lakehouse.fresh("e"))
    report, log = refresh.end_to_end_refresh(spark, raw, lake, DEFAULT_LOAD_TS)
    assert report.count() == 0
    assert log["bronze"] == {} and log["silver"] == {}
    assert all(n == 0 for n in log["marts"].values())
