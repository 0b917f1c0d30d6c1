"""Every report and job as a function of (spark, folder of raw tables).

Each function reads the raw tables (``expense_files``, ``expense_lines``,
``report_text_lines``) from ``folder`` and returns a DataFrame. Functions
that store tables write into a new :class:`Lakehouse` of their own, so calls
never overwrite each other's tables, and return what was stored, read back.
The load time is fixed so that repeated runs give the same rows; the
parameterised forms (``*_for``) take the year, cut-off or load time.
"""

from __future__ import annotations

import datetime as dt
import functools
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.config import (
    DEFAULT_LOAD_TS,
    DEFAULT_SINCE,
    MART_NAMES,
    MISSING_REMARK,
    RAW_FIELDS,
    SILVER_COLUMNS,
    Lakehouse,
)
from spendlake.functions.dates import parse_date as parse_date_text
from spendlake.functions.dates import month_key as month_key_of
from spendlake.functions.money import line_total, parse_cost as parse_cost_text, parse_quantity, quantity_as_int
from spendlake.functions.money import strip_currency as strip_currency_text
from spendlake.functions.text import clean_category
from spendlake.operators import (
    amendments, approx, audit, comparisons, history, quality, ranking, reports, spend, suggestions, vendors,
)
from spendlake.operators.cleaning import clean_expenses as clean, date_offsets_by_year, out_of_year_expenses as out_of_year
from spendlake.plans import quarantine, refresh, retention, tables
from spendlake.sources import landings
from spendlake.sources.bronze import bronze_rows, every_landing, landed_lines, lines_of_landings, with_load_time
from spendlake.sources.csv_text import csv_scan as scan_text
from spendlake.sources.inference import infer_column_types
from spendlake.session import materialize, scratch_path, small_scans
from spendlake.sources.raw import RawTables, read_raw
from spendlake.streaming import changes, refresh as streams

DEFAULT_YEAR = 2024
LATEST_YEAR = 2025

# Sort order of the repeatable samples.
PREVIEW_ORDER = ["report_year", "category", "top_category"]
VERIFY_ORDER = [
    "report_year",
    "source_file",
    "expenseid",
    "items",
    "category",
    "cost",
    "quantity",
    "date",
    "remarks",
    "vendor",
]


def _raw(spark: SparkSession, folder: str) -> RawTables:
    return read_raw(spark, folder)


def _bronze(spark: SparkSession, folder: str) -> DataFrame:
    return bronze_rows(_raw(spark, folder), DEFAULT_LOAD_TS)


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    return clean(_bronze(spark, folder))


def _rollups(spark: SparkSession, folder: str, sets) -> spend.Rollups:
    """Several rollups of the cleaned rows from one aggregation, written
    once to the shared checkpoint folder for their several uses."""
    return spend.rollup_sets(_silver(spark, folder), sets, lambda t: materialize(t, "rollups"))


def _lake(spark: SparkSession) -> Lakehouse:
    return tables.ensure_databases(spark, Lakehouse.fresh())


# --- raw files and lineage ---------------------------------------------------


def tag_source_file(spark: SparkSession, folder: str) -> DataFrame:
    """The file name each landing contributes as source_file."""
    return landings.tag_source_file(_raw(spark, folder).files)


def current_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed path: the landing that counts and how often it landed."""
    return landings.current_report_files(_raw(spark, folder).files)


def years_to_reload_for(spark: SparkSession, folder: str, since: dt.datetime) -> DataFrame:
    return landings.years_to_reload(_raw(spark, folder).files, since)


def years_to_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Report years with landings after the last run's cut-off."""
    return years_to_reload_for(spark, folder, DEFAULT_SINCE)


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Records of every text-delivered file, bound by its own header."""
    return scan_text(_raw(spark, folder).text_lines)


def csv_infer_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Inferred type of each raw column of every landing."""
    raw = _raw(spark, folder)
    return infer_column_types(lines_of_landings(raw, every_landing(raw.files)))


def validate_report_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Header check and data-line count of every landing."""
    raw = _raw(spark, folder)
    return quality.validate_report_headers(raw.files, raw.lines, raw.text_lines)


# --- value cleaning ----------------------------------------------------------


def _distinct_text(spark: SparkSession, folder: str, column: str) -> DataFrame:
    lines = _raw(spark, folder).lines
    return lines.where(F.col(column).isNotNull()).select(column).distinct()


def parse_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw unit price with the cost cleaning gives it."""
    return _distinct_text(spark, folder, "Cost").select(
        F.col("Cost").alias("raw_cost"), parse_cost_text("Cost").alias("cost")
    )


def parse_date(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw date text with the date cleaning gives it."""
    return _distinct_text(spark, folder, "Date").select(
        F.col("Date").alias("raw_date"), parse_date_text("Date").alias("date")
    )


def category_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw category spelling with its cleaned category."""
    return _distinct_text(spark, folder, "Category").select(
        F.col("Category").alias("raw_category"), clean_category("Category").alias("category")
    )


def quantity_as_integer(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw quantity with its decimal and whole-number value."""
    q = parse_quantity("Quanitity")
    return _distinct_text(spark, folder, "Quanitity").select(
        F.col("Quanitity").alias("raw_quantity"), q.alias("quantity"), quantity_as_int(q).alias("quantity_int")
    )


def line_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct (cost, quantity) text pair with its exact line total."""
    pairs = _raw(spark, folder).lines.select("Cost", "Quanitity").distinct()
    cost = parse_cost_text("Cost")
    quantity = parse_quantity("Quanitity")
    return pairs.select(
        F.col("Cost").alias("raw_cost"),
        F.col("Quanitity").alias("raw_quantity"),
        cost.alias("cost"),
        quantity.alias("quantity"),
        line_total(cost, quantity).alias("total_cost"),
    )


def trim_category(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw category with edge U+0020 spaces removed (tabs and
    non-breaking spaces stay)."""
    return _distinct_text(spark, folder, "Category").select(
        F.col("Category").alias("raw_category"), F.trim("Category").alias("trimmed")
    )


def strip_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw unit price with its '$' and ',' removed, as text."""
    return _distinct_text(spark, folder, "Cost").select(
        F.col("Cost").alias("raw_cost"), strip_currency_text("Cost").alias("stripped")
    )


def fill_remarks(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw remark, null included, with the remark silver keeps
    ('N/A' for a missing one; a lone space stays)."""
    return (
        _raw(spark, folder)
        .lines.select("Remarks")
        .distinct()
        .select(F.col("Remarks").alias("raw_remarks"), F.coalesce("Remarks", F.lit(MISSING_REMARK)).alias("remarks"))
    )


def month_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct cleaned expense date with its 'yyyy-MM' month."""
    dates = _silver(spark, folder).select("date").distinct()
    return dates.select("date", month_key_of("date").alias("month"))


def transaction_count(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null expense numbers per report year and category, repeats counted."""
    return spend.spend_by_category_year(_silver(spark, folder)).select(
        "report_year", "category", "transaction_count"
    )


def avg_cost_per_item(spark: SparkSession, folder: str) -> DataFrame:
    """Mean unit cost per report year and category, not weighted by quantity."""
    return spend.spend_by_category_year(_silver(spark, folder)).select(
        "report_year", "category", "avg_cost_per_item"
    )


def clean_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned expense rows, one per bronze row."""
    return _silver(spark, folder)


def out_of_year_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned expenses dated outside their report's year."""
    return out_of_year(_silver(spark, folder))


# --- data quality ------------------------------------------------------------


def parse_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per current landing: missing and unparseable cost, quantity, date."""
    raw = _raw(spark, folder)
    return quality.parse_failure_report(landed_lines(raw), landings.current_files(raw.files))


def duplicate_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines repeated within one current landing, kept as a written copy."""
    with small_scans(spark):
        return materialize(quality.duplicate_line_report(landed_lines(_raw(spark, folder))), "duplicate-lines")


def repeated_expense_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Expense numbers used on several lines of one current landing."""
    return quality.repeated_expense_ids(landed_lines(_raw(spark, folder)))


def category_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Raw spellings and lines behind each cleaned category."""
    return quality.category_spelling_variants(_bronze(spark, folder))


def similar_vendor_names(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor names one typing slip apart, with their lines and spend."""
    return vendors.similar_vendor_names(_silver(spark, folder))


def report_amendment_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Lines added, removed or changed by each amended report."""
    return amendments.report_amendment_diff(_raw(spark, folder))


def suggest_categories_for(spark: SparkSession, folder: str, year: int) -> DataFrame:
    return suggestions.suggest_categories(_silver(spark, folder), year)


def suggest_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Categories for the expenses of report year 2025, learned from earlier ones."""
    return suggest_categories_for(spark, folder, LATEST_YEAR)


def vendor_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Vendors spelled several ways that differ only in case or padding."""
    return quality.vendor_case_variants(_silver(spark, folder))


# --- spend -------------------------------------------------------------------


def spend_by_category_for(spark: SparkSession, folder: str, year: int) -> DataFrame:
    return spend.spend_by_category(_silver(spark, folder), year)


def spend_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Category measures within report year 2024."""
    return spend_by_category_for(spark, folder, DEFAULT_YEAR)


def spend_by_category_year(spark: SparkSession, folder: str) -> DataFrame:
    """Category measures per report year."""
    return spend.spend_by_category_year(_silver(spark, folder))


def spend_by_vendor_for(spark: SparkSession, folder: str, year: int) -> DataFrame:
    return spend.spend_by_vendor(_silver(spark, folder), year)


def spend_by_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per vendor within report year 2024."""
    return spend_by_vendor_for(spark, folder, DEFAULT_YEAR)


def spend_by_vendor_year(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per vendor and report year."""
    return spend.spend_by_vendor_year(_silver(spark, folder))


def spend_by_month_in_year(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per expense month, kept apart per report year."""
    return spend.spend_by_month_in_year(_silver(spark, folder))


def spend_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per expense month over all report years, in month order."""
    return spend.spend_by_month(_silver(spark, folder))


def spend_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Total spend per report year."""
    return spend.spend_by_year(_silver(spark, folder))


def same_name_vendor_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Spend of the vendor spelled like each category, per year."""
    return reports.same_name_vendor_spend(_rollups(spark, folder, reports.YEAR_REPORT_SETS))


def monthly_spend_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each report year's monthly spend as JSON text."""
    return reports.monthly_spend_json(_silver(spark, folder))


def spend_by_unit_year(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, transactions and spend per business unit and report year."""
    raw = _raw(spark, folder)
    lines = landed_lines(raw).withColumn("ingestion_timestamp", F.lit(DEFAULT_LOAD_TS).cast("timestamp"))
    return spend.spend_by_unit_year(clean(lines, keep=("file_id",)), landings.current_files(raw.files))


def vendor_concentration_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per report year: how much of the spend its largest vendors hold."""
    return reports.vendor_concentration(_rollups(spark, folder, reports.VENDOR_CONCENTRATION_SETS))


def late_claims_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per report year: undated, in-year, earlier-dated and later-dated
    expenses, with the spend of those dated outside the year."""
    return date_offsets_by_year(_silver(spark, folder))


def gold_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per year: whether category, vendor and month totals add up."""
    return refresh.gold_reconciliation(_rollups(spark, folder, refresh.RECONCILIATION_SETS))


def approx_distinct_vendors_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct vendors per report year."""
    return approx.approx_distinct_vendors_by_year(_silver(spark, folder))


def approx_line_total_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of line totals."""
    return approx.approx_line_total_quantiles(_silver(spark, folder))


# --- ranking -----------------------------------------------------------------


def category_rank_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Categories ranked by spend within each year, ties sharing a rank."""
    return ranking.category_rank_by_year(spend.spend_by_category_year(_silver(spark, folder)))


def category_rank_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Categories ranked by spend over all years together."""
    return ranking.category_rank_overall(spend.spend_by_category_overall(_silver(spark, folder)))


def top_category_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each year's top-spending categories, ties kept."""
    return ranking.top_category_by_year(spend.spend_by_category_year(_silver(spark, folder)))


def top_category_overall(spark: SparkSession, folder: str) -> DataFrame:
    """The top-spending categories over all years, ties kept."""
    return ranking.top_category_overall(spend.spend_by_category_overall(_silver(spark, folder)))


# --- gold reports ------------------------------------------------------------


def combined_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Combined category report over every report year (not stored)."""
    return reports.combined_report(_silver(spark, folder))


def gold_combined_report(spark: SparkSession, folder: str) -> DataFrame:
    """The combined report, written to its gold table and read back."""
    lake = _lake(spark)
    refresh.publish_combined_report(spark, lake, _silver(spark, folder))
    return spark.table(lake.combined_report_table).select(*reports.COMBINED_COLUMNS)


def sort_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole combined report ordered by report year, category and top
    category (nulls first): a distributed sort, no row limit."""
    ordered = [F.col(c).asc_nulls_first() for c in PREVIEW_ORDER]
    return combined_report_rows(spark, folder).orderBy(*ordered)


def combined_report_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten combined-report rows by year, category, top category."""
    ordered = [F.col(c).asc_nulls_first() for c in PREVIEW_ORDER]
    return combined_report_rows(spark, folder).orderBy(*ordered).limit(10)


def gold_year_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-year reports, one gold table per year, read back together."""
    lake = _lake(spark)
    written = refresh.publish_year_reports(spark, lake, _silver(spark, folder))
    if not written:
        return reports.year_report(_silver(spark, folder)).limit(0)
    frames = [spark.table(lake.year_report_table(y)).select(*reports.YEAR_REPORT_COLUMNS) for y in written]
    return functools.reduce(DataFrame.unionByName, frames)


def gold_year_report_monthly_json(spark: SparkSession, folder: str) -> DataFrame:
    """Per-year report with the year's monthly spend JSON on every row."""
    return reports.year_report_with_monthly_json(_rollups(spark, folder, reports.YEAR_REPORT_JSON_SETS))


def gold_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the five gold marts; one row per mart (its table name in the
    gold database) with the rows written."""
    lake = _lake(spark)
    counts = refresh.publish_marts(spark, lake, _silver(spark, folder))
    rows = [(m, int(counts[m])) for m in MART_NAMES]
    return spark.createDataFrame(rows, "mart string, row_count bigint")


# --- stored layers and jobs --------------------------------------------------


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land every current file into per-year bronze tables; read them back."""
    lake = _lake(spark)
    counts = refresh.load_bronze(spark, _raw(spark, folder), lake, DEFAULT_LOAD_TS)
    return refresh.bronze_union(spark, lake, sorted(counts))


def silver_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze tables to the stored silver table; read it back."""
    lake = _lake(spark)
    refresh.load_bronze(spark, _raw(spark, folder), lake, DEFAULT_LOAD_TS)
    refresh.refresh_silver(spark, lake)
    return refresh.read_silver(spark, lake)


def end_to_end_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files through bronze, silver, marts and the combined report."""
    report, _ = refresh.end_to_end_refresh(spark, _raw(spark, folder), _lake(spark), DEFAULT_LOAD_TS)
    return report


def write_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full refresh and report every table it wrote with the rows
    written, counted in the same pass as each write."""
    lake = _lake(spark)
    _, log = refresh.end_to_end_refresh(spark, _raw(spark, folder), lake, DEFAULT_LOAD_TS)
    rows = [(f"bronze.expenses_{y}", int(n)) for y, n in sorted(log["bronze"].items())]
    rows += [("silver.expenses", int(sum(log["silver"].values())))]
    rows += [(f"gold.{m}", int(n)) for m, n in sorted(log["marts"].items())]
    rows += [("gold.expense_summary", int(log["combined"]))]
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")


def layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per report year in bronze, silver and the combined report, from one
    aggregation: silver keeps each bronze row, and the report is made of its groups."""
    groups = materialize(
        spend.rollup(_silver(spark, folder), ["report_year", "category"]), "category-groups"
    )
    lines = groups.groupBy("report_year").agg(F.sum("_lines").alias("row_count"))
    gold = reports.combined_report(groups).groupBy("report_year").agg(F.count("*").alias("row_count"))
    layers = [(lines, "bronze"), (lines, "silver"), (gold, "gold")]
    counted = [df.select(F.lit(layer).alias("layer"), "report_year", "row_count") for df, layer in layers]
    return functools.reduce(DataFrame.unionByName, counted)


def reload_report_year_for(spark: SparkSession, folder: str, year: int) -> DataFrame:
    raw = _raw(spark, folder)
    lake = _lake(spark)
    refresh.load_bronze(spark, raw, lake, DEFAULT_LOAD_TS)
    refresh.refresh_silver(spark, lake)
    return refresh.reload_report_year(spark, raw, lake, year, DEFAULT_LOAD_TS)


def reload_report_year(spark: SparkSession, folder: str) -> DataFrame:
    """After a full load, reload report year 2024 alone; its silver rows."""
    return reload_report_year_for(spark, folder, DEFAULT_YEAR)


def incremental_file_ingest_for(spark: SparkSession, folder: str, since: dt.datetime) -> DataFrame:
    raw = _raw(spark, folder)
    lake = _lake(spark)
    before = raw.only_files(raw.files.where(F.col("landed_at") <= F.lit(since)))
    refresh.load_bronze(spark, before, lake, DEFAULT_LOAD_TS)
    return refresh.incremental_file_ingest(spark, raw, lake, since, DEFAULT_LOAD_TS)


def incremental_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """From bronze as loaded up to the cut-off, load later landings."""
    return incremental_file_ingest_for(spark, folder, DEFAULT_SINCE)


def remove_replaced_loads_for(spark: SparkSession, folder: str, load_ts: dt.datetime) -> DataFrame:
    raw = _raw(spark, folder)
    housekeeping = retention.Housekeeping()
    lake = _lake(spark)
    refresh.end_to_end_refresh(spark, raw, lake, load_ts)
    refresh.end_to_end_refresh(spark, raw, lake, load_ts)
    housekeeping.remove_unused(spark, lake)
    return refresh.read_silver(spark, lake)


def remove_replaced_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh all layers twice, delete what the first run stored, and read silver."""
    return remove_replaced_loads_for(spark, folder, DEFAULT_LOAD_TS)


def table_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """A fingerprint of each year of the stored silver table, load times aside."""
    lake = _lake(spark)
    refresh.load_bronze(spark, _raw(spark, folder), lake, DEFAULT_LOAD_TS)
    refresh.refresh_silver(spark, lake)
    return tables.row_fingerprints(refresh.read_silver(spark, lake), "report_year", ["ingestion_timestamp"])


def incremental_gold_refresh_for(spark: SparkSession, folder: str, since: dt.datetime) -> DataFrame:
    raw = _raw(spark, folder)
    lake = _lake(spark)
    before = raw.only_files(raw.files.where(F.col("landed_at") <= F.lit(since)))
    refresh.end_to_end_refresh(spark, before, lake, DEFAULT_LOAD_TS)
    return refresh.incremental_gold_refresh(spark, raw, lake, since, DEFAULT_LOAD_TS)


def incremental_gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """From all layers as refreshed up to the cut-off, take in later landings; the
    category totals that they changed."""
    return incremental_gold_refresh_for(spark, folder, DEFAULT_SINCE)


def table_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Write silver with an extra column, overwrite without it, read back."""
    lake = _lake(spark)
    silver = _silver(spark, folder)
    name = lake.silver_table
    tables.overwrite_table(silver.withColumn("run_no", F.lit(1)), name, lake.table_format)
    tables.overwrite_table(silver, name, lake.table_format)
    return spark.table(name).select(*SILVER_COLUMNS)


def table_append(spark: SparkSession, folder: str) -> DataFrame:
    """Write silver to a new table, append the stored rows again, read back."""
    lake = _lake(spark)
    name = lake.silver_table
    tables.overwrite_table(_silver(spark, folder), name, lake.table_format)
    tables.append_table(spark, spark.table(name), name, lake.table_format)
    return spark.table(name).select(*SILVER_COLUMNS)


def table_verify(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and a repeatable five-row sample of stored silver."""
    lake = _lake(spark)
    refresh.load_bronze(spark, _raw(spark, folder), lake, DEFAULT_LOAD_TS)
    refresh.refresh_silver(spark, lake)
    sample = tables.verify_table(spark, lake.silver_table, VERIFY_ORDER, 5)
    return sample.select(*SILVER_COLUMNS, "total_rows")



# --- continuous refresh ------------------------------------------------------


def _streamed_bronze(spark: SparkSession, folder: str):
    raw = _raw(spark, folder)
    lake = _lake(spark)
    where = streams.StreamLocations(scratch_path(spark, "streams"))
    landing = streams.manifest_stream(spark, folder)
    streams.run_to_end(streams.start_bronze_stream(landing, raw, lake, where))
    return lake, where


def _streamed_silver(spark: SparkSession, folder: str):
    lake, where = _streamed_bronze(spark, folder)
    streams.run_to_end(streams.start_silver_stream(spark, lake, where))
    return lake, where


def _streamed_report(spark: SparkSession, folder: str, name: str, report, columns) -> DataFrame:
    lake, where = _streamed_silver(spark, folder)
    table = f"{lake.gold_db}.{name}"
    streams.run_to_end(streams.start_publish_stream(spark, lake, where, name, table, report))
    return spark.table(table).select(*columns)


def stream_bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land the manifest as a stream of landings; the bronze tables after."""
    lake, _ = _streamed_bronze(spark, folder)
    return refresh.bronze_union(spark, lake, refresh.stored_bronze_years(spark, lake))


def stream_silver_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze stream, then silver kept current from its change feed."""
    lake, _ = _streamed_silver(spark, folder)
    return refresh.read_silver(spark, lake)


def stream_spend_by_category_year(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per category and year kept current from the silver stream."""
    return _streamed_report(
        spark, folder, "stream_spend_by_category_year", spend.spend_by_category_year,
        ["report_year", "category", *reports.MEASURES],
    )


def stream_spend_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly spend per report year kept current from the silver stream."""
    return _streamed_report(
        spark, folder, "stream_spend_by_month", spend.spend_by_month_in_year,
        ["report_year", "month", "total_spend"],
    )


def stream_gold_combined_report(spark: SparkSession, folder: str) -> DataFrame:
    """The combined report kept current from the silver stream."""
    return _streamed_report(
        spark, folder, "stream_gold_combined_report", reports.combined_report, reports.COMBINED_COLUMNS
    )


def category_spend_change(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's spend compared with the report year before."""
    return comparisons.category_spend_change(
        materialize(spend.spend_by_category_year(_silver(spark, folder)), "category-spend")
    )


def cross_report_double_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Expenses of the same vendor, date and amount in more than one current
    report, which may have been claimed twice."""
    lines = landed_lines(_raw(spark, folder)).withColumn("ingestion_timestamp", F.lit(DEFAULT_LOAD_TS).cast("timestamp"))
    cleaned = clean(lines.withColumn("source_file", F.col("file_id").cast("string")))
    return comparisons.double_claims(cleaned.withColumn("file_id", F.col("source_file").cast("bigint")))


def stream_spend_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What each landing changed in every category's spend, logged as landings stream in."""
    lake = _lake(spark)
    where = streams.StreamLocations(scratch_path(spark, "streams"))
    landing = streams.manifest_stream(spark, folder)
    streams.run_to_end(changes.start_spend_change_stream(landing, _raw(spark, folder), lake, where))
    return spark.table(changes.changes_table(lake)).select(*changes.CHANGES)


def expense_line_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every report line with the time it counted, stored as a table."""
    lake = _lake(spark)
    name = f"{lake.bronze_db}.expense_line_history"
    versions = history.expense_line_history(_raw(spark, folder))
    tables.overwrite_table(versions, name, lake.table_format)
    return spark.table(name).select("path", "report_year", *RAW_FIELDS, "copies", "valid_from", "valid_to")


def expense_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose price, quantity or date cannot be read, set aside from the others."""
    return quarantine.split_expenses(spark, _raw(spark, folder), _lake(spark), DEFAULT_LOAD_TS)


def supplier_master(spark: SparkSession, folder: str) -> DataFrame:
    """Each vendor text with the supplier it belongs to, stored as a table."""
    lake = _lake(spark)
    name = f"{lake.silver_db}.supplier_master"
    tables.overwrite_table(vendors.supplier_master(_silver(spark, folder)), name, lake.table_format)
    return spark.table(name)


def audit_sample_for(spark: SparkSession, folder: str, interval: Decimal, start: Decimal) -> DataFrame:
    lines = with_load_time(landed_lines(_raw(spark, folder)), DEFAULT_LOAD_TS, keep=("file_id",))
    return audit.audit_sample(clean(lines, keep=("file_id",)), interval, start)


def audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Expenses for an auditor to check, one point in every 10,000 of each year's spend."""
    return audit_sample_for(spark, folder, Decimal("10000.00"), Decimal("5000.00"))
