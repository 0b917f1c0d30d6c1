"""Taking new landings into all layers gives what a full refresh gives, and leaves
files of other report years and buckets alone."""

from __future__ import annotations

from collections import Counter

import pytest
from helpers import RawBuilder, utc
from pyspark.sql import functions as F

from spendlake.config import BRONZE_COLUMNS, DEFAULT_LOAD_TS, MART_NAMES, PATH_BUCKET, SILVER_COLUMNS, Lakehouse
from spendlake.plans import refresh, tables
from spendlake.sources.raw import read_raw

HEADER = "ExpenseID,Items,Category,Cost,Quanitity,Date,Remarks,Vendor"
TIMES = {"ingestion_timestamp"}


def bag(df, columns=None):
    columns = [c for c in (columns or df.columns) if c not in TIMES]
    return Counter(tuple(r) for r in df.select(*columns).collect())


def stored(spark, lake):
    """Rows of every stored table."""
    found = {y: bag(spark.table(lake.bronze_table(y)), BRONZE_COLUMNS) for y in refresh.stored_bronze_years(spark, lake)}
    found["silver"] = bag(refresh.read_silver(spark, lake), SILVER_COLUMNS)
    for name in [*map(lake.mart_table, MART_NAMES), lake.combined_report_table]:
        table = spark.table(name)
        found[name.split(".")[1]] = bag(table, sorted(table.columns))
    return {name: rows for name, rows in found.items() if rows}


def files_of(spark, name):
    """The data files that a table reads."""
    return set(spark.table(name).inputFiles())


@pytest.fixture()
def builder():
    b = RawBuilder()
    for unit in range(6):
        b.add(unit, f"/l/u{unit}/Report_2023.csv", 2023, utc(2024, 1, 10), f"{HEADER}\n1,Pen,office,$1.00,{unit},2023-05-01,,Acme\n", True)
        b.add(10 + unit, f"/l/u{unit}/Report_2024.csv", 2024, utc(2024, 12, 1), f"{HEADER}\n1,Cab,travel,$9.00,{unit},2024-02-01,,Cabs\n", True)
    return b


SINCE = utc(2025, 1, 1)


def refreshed(spark, raw, name="i"):
    lake = tables.ensure_databases(spark, Lakehouse.fresh(name))
    refresh.end_to_end_refresh(spark, raw, lake, DEFAULT_LOAD_TS)
    return lake


def test_an_amended_report_rewrites_its_bucket_only(spark, builder):
    lake = refreshed(spark, builder.build(spark))
    builder.add(20, "/l/u3/Report_2024.csv", 2024, utc(2025, 2, 1), f"{HEADER}\n1,Cab,travel,$5.00,1,2024-02-01,,Cabs\n2,X,new,$1.00,1,,,\n", False)
    raw = builder.build(spark)
    tables_2024 = [lake.bronze_table(2024), lake.silver_table, lake.rollups_table]
    before = {name: files_of(spark, name) for name in [*tables_2024, lake.bronze_table(2023), lake.combined_report_table]}
    found = refresh.incremental_gold_refresh(spark, raw, lake, SINCE, DEFAULT_LOAD_TS)
    assert {tuple(r)[:4] for r in found.collect()} == {
        (2024, "Travel", 135, 113), (2024, "New", None, 1),
    }
    assert stored(spark, lake) == stored(spark, refreshed(spark, raw, "f"))
    (bucket,) = refresh.with_path_bucket(raw.files, lake).where("file_id = 20").select(PATH_BUCKET).first()
    for name, old in before.items():
        changed = old ^ files_of(spark, name)
        if name in tables_2024:
            assert changed and all(f"{PATH_BUCKET}={bucket}/" in path and "=2023" not in path for path in changed)
        else:
            assert all("report_year=2024/" in path for path in changed)


def test_a_report_moves_to_another_year(spark, builder):
    lake = refreshed(spark, builder.build(spark))
    for unit in range(6):
        builder.add(30 + unit, f"/l/u{unit}/Report_2023.csv", 2022, utc(2025, 2, unit + 1), f"{HEADER}\n1,Pen,office,$1.00,{unit},2023-05-01,,Acme\n", True)
    raw = builder.build(spark)
    found = refresh.incremental_gold_refresh(spark, raw, lake, SINCE, DEFAULT_LOAD_TS)
    assert {tuple(r) for r in found.collect()} == {
        (2023, "Office", 15, None, 6, None), (2022, "Office", None, 15, None, 6),
    }
    assert stored(spark, lake) == stored(spark, refreshed(spark, raw, "f"))
    # The landings are logged, so running again changes nothing.
    before = files_of(spark, lake.silver_table)
    assert refresh.incremental_gold_refresh(spark, raw, lake, SINCE, DEFAULT_LOAD_TS).count() == 0
    assert files_of(spark, lake.silver_table) == before
    assert refresh.loaded_up_to(spark, lake) == utc(2025, 2, 6).replace(tzinfo=None)


def test_no_new_landing_changes_nothing(spark, builder):
    raw = builder.build(spark)
    lake = refreshed(spark, raw)
    assert refresh.incremental_gold_refresh(spark, raw, lake, SINCE, DEFAULT_LOAD_TS).count() == 0
    assert not tables.table_exists(spark, lake.load_log_table)


def test_other_reports_keep_their_load_time(spark, builder):
    lake = refreshed(spark, builder.build(spark))
    builder.add(20, "/l/u3/Report_2024.csv", 2024, utc(2025, 2, 1), f"{HEADER}\n1,Cab,travel,$5.00,1,2024-02-01,,Cabs\n", False)
    later = DEFAULT_LOAD_TS.replace(year=2030)
    refresh.incremental_file_ingest(spark, builder.build(spark), lake, SINCE, later)
    times = spark.table(lake.bronze_table(2024)).groupBy(F.year("ingestion_timestamp")).count().collect()
    assert sorted(tuple(r) for r in times) == [(2026, 5), (2030, 1)]


@pytest.mark.parametrize("tables_of", ["small_dir", "odd_dir"])
def test_equals_a_full_refresh_on_whole_tables(spark, request, tables_of):
    raw = read_raw(spark, request.getfixturevalue(tables_of))
    lake = refreshed(spark, raw.only_files(raw.files.where(F.col("landed_at") <= F.lit(SINCE))))
    refresh.incremental_gold_refresh(spark, raw, lake, SINCE, DEFAULT_LOAD_TS)
    assert stored(spark, lake) == stored(spark, refreshed(spark, raw, "f"))


def test_refreshes_stop_when_counts_or_totals_disagree(spark, builder, monkeypatch):
    lake = tables.ensure_databases(spark, Lakehouse.fresh("c"))
    refresh.load_bronze(spark, builder.build(spark), lake, DEFAULT_LOAD_TS)
    clean = refresh.clean_expenses
    monkeypatch.setattr(refresh, "clean_expenses", lambda df, **kw: clean(df, **kw).where("quantity > 1"))
    with pytest.raises(refresh.LayerCountError):
        refresh.refresh_silver(spark, lake)
    monkeypatch.undo()
    refresh.refresh_silver(spark, lake)
    rollups = refresh.mart_rollups(spark, lake)
    rollups.table = rollups.table.where("vendor is null or vendor != 'Cabs'")
    with pytest.raises(refresh.ReconciliationError):
        refresh.publish_marts(spark, lake, rollups)


def test_each_year_reads_its_own_new_lines(spark, builder, monkeypatch):
    lake = refreshed(spark, builder.build(spark))
    for year in (2023, 2024):
        builder.add(year, f"/l/u3/Report_{year}.csv", year, utc(2025, 2, 1), f"{HEADER}\n1,Cab,travel,$5.00,1,,,Cabs\n", True)
    read, replace = {}, tables.replace_partitions
    monkeypatch.setattr(tables, "replace_partitions", lambda s, rows, name, *a: (read.update({name: rows}), replace(s, rows, name, *a))[1])
    refresh.incremental_file_ingest(spark, builder.build(spark), lake, SINCE, DEFAULT_LOAD_TS)
    for year in (2023, 2024):
        plan = read[lake.bronze_table(year)]._jdf.queryExecution().executedPlan().toString()
        assert "(report_year" in plan.split("PartitionFilters: ")[-1].split("PushedFilters")[0]
