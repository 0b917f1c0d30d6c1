"""Spark queries against independent DuckDB SQL on the raw tables."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, data_dir

from spendlake.plans import expected_sql, queries

CASES = [
    ("gold_combined_report", expected_sql.COMBINED_REPORT_SQL),
    ("spend_by_category", expected_sql.SPEND_BY_CATEGORY_SQL),
    ("spend_by_category_year", expected_sql.SPEND_BY_CATEGORY_YEAR_SQL),
    ("spend_by_vendor", expected_sql.SPEND_BY_VENDOR_SQL),
    ("spend_by_vendor_year", expected_sql.SPEND_BY_VENDOR_YEAR_SQL),
    ("spend_by_month_in_year", expected_sql.SPEND_BY_MONTH_IN_YEAR_SQL),
    ("spend_by_month", expected_sql.SPEND_BY_MONTH_SQL),
    ("spend_by_year", expected_sql.SPEND_BY_YEAR_SQL),
    ("same_name_vendor_spend", expected_sql.SAME_NAME_VENDOR_SPEND_SQL),
    ("layer_row_counts", expected_sql.LAYER_ROW_COUNTS_SQL),
    ("monthly_spend_json", expected_sql.MONTHLY_SPEND_JSON_SQL),
    ("parse_cost", expected_sql.PARSE_COST_SQL),
    ("parse_date", expected_sql.PARSE_DATE_SQL),
    ("category_normalization", expected_sql.CATEGORY_NORMALIZATION_SQL),
    ("quantity_as_integer", expected_sql.QUANTITY_AS_INTEGER_SQL),
    ("line_totals", expected_sql.LINE_TOTALS_SQL),
    ("parse_failure_report", expected_sql.PARSE_FAILURE_REPORT_SQL),
    ("out_of_year_expenses", expected_sql.OUT_OF_YEAR_EXPENSES_SQL),
    ("duplicate_line_report", expected_sql.DUPLICATE_LINE_REPORT_SQL),
    ("repeated_expense_ids", expected_sql.REPEATED_EXPENSE_IDS_SQL),
    ("validate_report_headers", expected_sql.VALIDATE_REPORT_HEADERS_SQL),
    ("bronze_ingest", expected_sql.BRONZE_INGEST_SQL),
    ("csv_scan", expected_sql.CSV_SCAN_SQL),
    ("clean_expenses", expected_sql.CLEAN_EXPENSES_SQL),
    ("gold_year_report", expected_sql.YEAR_REPORT_SQL),
    ("gold_marts", expected_sql.GOLD_MARTS_SQL),
    ("reload_report_year", expected_sql.RELOAD_REPORT_YEAR_SQL),
    ("incremental_file_ingest", expected_sql.INCREMENTAL_FILE_INGEST_SQL),
    ("years_to_reload", expected_sql.YEARS_TO_RELOAD_SQL),
    ("category_rank_by_year", expected_sql.CATEGORY_RANK_BY_YEAR_SQL),
    ("category_rank_overall", expected_sql.CATEGORY_RANK_OVERALL_SQL),
    ("top_category_by_year", expected_sql.TOP_CATEGORY_BY_YEAR_SQL),
    ("top_category_overall", expected_sql.TOP_CATEGORY_OVERALL_SQL),
    ("combined_report_preview", expected_sql.COMBINED_REPORT_PREVIEW_SQL),
    ("table_append", expected_sql.TABLE_APPEND_SQL),
    ("table_verify", expected_sql.TABLE_VERIFY_SQL),
    ("tag_source_file", expected_sql.TAG_SOURCE_FILE_SQL),
    ("current_report_files", expected_sql.CURRENT_REPORT_FILES_SQL),
    ("gold_reconciliation", expected_sql.GOLD_RECONCILIATION_SQL),
    ("category_spelling_variants", expected_sql.CATEGORY_SPELLING_VARIANTS_SQL),
    ("vendor_case_variants", expected_sql.VENDOR_CASE_VARIANTS_SQL),
    ("gold_year_report_monthly_json", expected_sql.YEAR_REPORT_MONTHLY_JSON_SQL),
    ("silver_refresh", expected_sql.CLEAN_EXPENSES_SQL),
    ("end_to_end_refresh", expected_sql.COMBINED_REPORT_SQL),
    ("table_overwrite", expected_sql.CLEAN_EXPENSES_SQL),
    ("stream_spend_by_category_year", expected_sql.SPEND_BY_CATEGORY_YEAR_SQL),
    ("stream_spend_by_month", expected_sql.SPEND_BY_MONTH_IN_YEAR_SQL),
    ("stream_gold_combined_report", expected_sql.COMBINED_REPORT_SQL),
    ("spend_by_unit_year", expected_sql.SPEND_BY_UNIT_YEAR_SQL),
    ("late_claims_by_year", expected_sql.LATE_CLAIMS_BY_YEAR_SQL),
    ("vendor_concentration_by_year", expected_sql.VENDOR_CONCENTRATION_BY_YEAR_SQL),
    ("trim_category", expected_sql.TRIM_CATEGORY_SQL),
    ("strip_currency", expected_sql.STRIP_CURRENCY_SQL),
    ("fill_remarks", expected_sql.FILL_REMARKS_SQL),
    ("month_key", expected_sql.MONTH_KEY_SQL),
    ("transaction_count", expected_sql.TRANSACTION_COUNT_SQL),
    ("avg_cost_per_item", expected_sql.AVG_COST_PER_ITEM_SQL),
    ("sort_report", expected_sql.SORT_REPORT_SQL),
    ("write_audit", expected_sql.WRITE_AUDIT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, folder, name, sql):
    path = data_dir(folder)
    assert_same_rows(getattr(queries, name)(spark, path), path, sql)
