"""Loads that once-and-again landings, moved reports and long fields could
break, and comparisons between reports. All reports are made up for the tests."""

from __future__ import annotations

import tempfile
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest
from helpers import RawBuilder, utc
from pyspark.sql import functions as F

from spendlake.config import DEFAULT_LOAD_TS, Lakehouse
from spendlake.functions.text import clean_category, csv_fields, vendor_key
from spendlake.operators.comparisons import category_spend_change, double_claims
from spendlake.plans import refresh, tables
from spendlake.sources.bronze import bronze_rows
from spendlake.sources.csv_files import read_report_files
from spendlake.streaming import refresh as streams

HEADER = "ExpenseID,Items,Category,Cost,Quanitity,Date,Remarks,Vendor"
ROWS = ["Items", "Cost", "source_file", "report_year"]


def bag(df):
    return Counter(tuple(r) for r in df.select(*ROWS).collect())


def moved(spark):
    """A report landed under 2025 that was then amended under 2024."""
    b = RawBuilder()
    b.add(1, "/l/u1/A.csv", 2025, utc(2025, 1, 1), f"{HEADER}\n1,Pen,office,$1.00,1,2025-01-01,,Acme\n", True)
    b.add(2, "/l/u1/B.csv", 2024, utc(2025, 1, 2), f"{HEADER}\n1,Ink,office,$2.00,1,2024-01-01,,Acme\n", True)
    b.add(3, "/l/u1/A.csv", 2024, utc(2025, 2, 1), f"{HEADER}\n1,Pen,office,$3.00,1,2024-01-01,,Acme\n", False)
    return b.build(spark)


def test_quoted_field_of_any_length(spark):
    long = 'a,""b"" ' * 20_000
    row = spark.createDataFrame([(f'1,"{long}",x',)], "line string").select(csv_fields("line")).first()[0]
    assert row == ["1", long.replace('""', '"'), "x"]


def test_letter_case_goes_letter_by_letter(spark):
    names = spark.createDataFrame([("ΟΔΟΣ",), ("οδοσ",)], "name string")
    assert names.select(vendor_key("name")).distinct().count() == 1
    assert names.select(clean_category("name")).distinct().count() == 1


def test_report_that_moved_to_another_year_leaves_the_old_one(spark):
    raw = moved(spark)
    lake = tables.ensure_databases(spark, Lakehouse.fresh("m"))
    refresh.load_bronze(spark, raw.only_files(raw.files.where("file_id < 3")), lake, DEFAULT_LOAD_TS)
    refresh.refresh_silver(spark, lake)
    refresh.publish_year_reports(spark, lake)
    refresh.load_bronze(spark, raw, lake, DEFAULT_LOAD_TS)
    assert refresh.refresh_silver(spark, lake) == {2024: 2}
    refresh.publish_year_reports(spark, lake)
    assert spark.table(lake.year_report_table(2025)).count() == 0
    assert bag(refresh.bronze_union(spark, lake, refresh.stored_bronze_years(spark, lake))) == bag(bronze_rows(raw, DEFAULT_LOAD_TS))


def test_incremental_load_stopped_between_two_years(spark, monkeypatch):
    raw = moved(spark)
    lake = tables.ensure_databases(spark, Lakehouse.fresh("i"))
    since = utc(2025, 1, 15)
    refresh.load_bronze(spark, raw.only_files(raw.files.where("file_id < 3")), lake, DEFAULT_LOAD_TS)
    replace = tables.replace_partitions

    def stops(spark, rows, name, *more):
        if name == lake.bronze_table(2025):
            raise RuntimeError("stopped")
        return replace(spark, rows, name, *more)

    monkeypatch.setattr(tables, "replace_partitions", stops)
    with pytest.raises(RuntimeError):
        refresh.incremental_file_ingest(spark, raw, lake, since, DEFAULT_LOAD_TS)
    monkeypatch.undo()
    refresh.incremental_file_ingest(spark, raw, lake, since, DEFAULT_LOAD_TS)
    assert bag(refresh.bronze_union(spark, lake, [2024, 2025])) == bag(bronze_rows(raw, DEFAULT_LOAD_TS))
    assert [r.file_id for r in spark.table(lake.load_log_table).collect()] == [3]


def test_stream_with_new_progress_keeps_new_landings(spark):
    raw = moved(spark)
    lake = tables.ensure_databases(spark, Lakehouse.fresh("p"))
    for ids in ((1, 2), (2, 3)):
        where = streams.StreamLocations(tempfile.mkdtemp(prefix="streams-"))
        streams.BronzeStream(raw, lake, where)(raw.files.where(F.col("file_id").isin(*ids)), 0)
    register = spark.table(streams.register_table(lake)).collect()
    assert sorted(r.file_id for r in register) == [1, 2, 3]
    assert bag(refresh.bronze_union(spark, lake, [2024, 2025])) == bag(bronze_rows(raw, DEFAULT_LOAD_TS))


def test_csv_files_bind_by_header(spark):
    folder = Path(tempfile.mkdtemp(prefix="reports-"))
    (folder / "Unit A+1.csv").write_text(f'{HEADER}\n007,"Pen, ""blue""\nbox",office,$1.00,2,2024-01-01,,Acme\n')
    (folder / "B.CSV").write_text('Vendor,Items,Quantity,ApprovedBy,Remarks\nAcme,"C:\\x",3,me,""\n')
    rows = read_report_files(spark, [(f"{folder}/Unit A+1.csv", 2024), (f"{folder}/B.CSV", 2025)], DEFAULT_LOAD_TS)
    got = {r.source_file: r for r in rows.collect()}
    a, b = got["Unit A+1.csv"], got["B.CSV"]
    assert (a.ExpenseID, a.Items, a.Quanitity, a.Remarks, a.report_year) == ("007", 'Pen, "blue"\nbox', "2", None, 2024)
    assert (b.ExpenseID, b.Items, b.Quanitity, b.Remarks, b.Vendor, b.report_year) == (None, "C:\\x", "3", "", "Acme", 2025)


def test_csv_files_with_pattern_characters_and_without_lines(spark):
    folder = Path(tempfile.mkdtemp(prefix="reports [x]{1}-"))
    names = ["Report [1].csv", "Report *.csv", "Report 1.csv", "a{b,c}%20?.csv"]
    for name in names:
        (folder / name).write_text(f"{HEADER}\n{name[7:8]},Pen,,,,,,\n")
    (folder / "empty.csv").write_text("")
    (folder / "header [only].csv").write_text(HEADER)
    reports = [(f"{folder}/{n}", 2020 + i) for i, n in enumerate([*names, "empty.csv", "header [only].csv"])]
    rows = read_report_files(spark, reports, DEFAULT_LOAD_TS).collect()
    assert sorted((r.source_file, r.ExpenseID, r.report_year) for r in rows) == sorted(
        (n, n[7:8], 2020 + i) for i, n in enumerate(names)
    )
    assert read_report_files(spark, [], DEFAULT_LOAD_TS).count() == 0


def test_spend_change_and_double_claims(spark):
    d = Decimal
    spend = [(2020, "A", d("100.00")), (2021, "A", d("100.01")), (2021, None, d("5.00")), (2020, "B", d("-8.00")),
             (2023, "A", d("1.00"))]
    rows = spark.createDataFrame(spend, "report_year int, category string, total_spend decimal(38,2)")
    assert {tuple(r) for r in category_spend_change(rows).collect()} == {
        (2021, "A", d("100.01"), d("100.00"), d("0.01"), d("0.01")),
        (2021, None, d("5.00"), None, d("5.00"), None),
        (2021, "B", None, d("-8.00"), d("8.00"), d("100.00")),
    }
    claims = [(1, "V", "2024-01-01", 5), (1, "V", "2024-01-01", 5), (2, "V", "2024-01-01", 5), (3, "v", "2024-01-01", 5),
              (1, "W", "2024-01-01", 5), (1, "W", "2024-01-01", 5), (1, None, "2024-01-01", 5), (2, None, "2024-01-01", 5)]
    rows = spark.createDataFrame(claims, "file_id bigint, vendor string, date string, total_cost int")
    assert [tuple(r) for r in double_claims(rows).collect()] == [("V", "2024-01-01", 5, [1, 2], 3)]
