"""Stored tables and the refresh jobs: overwrite, append, partition reloads,
end-to-end reruns and resuming an incremental load."""

from __future__ import annotations

from collections import Counter

import pytest
from helpers import RawBuilder, utc
from pyspark.sql import functions as F

from spendlake.config import BRONZE_COLUMNS, DEFAULT_LOAD_TS, SILVER_COLUMNS, Lakehouse
from spendlake.operators.cleaning import clean_expenses
from spendlake.plans import refresh, tables
from spendlake.sources.bronze import bronze_rows

HEADER = "ExpenseID,Items,Category,Cost,Quanitity,Date,Remarks,Vendor"


def report(*lines: str) -> str:
    return "\n".join([HEADER, *lines]) + "\n"


def bag(df, columns):
    return Counter(tuple(r[c] for c in columns) for r in df.collect())


@pytest.fixture()
def lake(spark):
    return tables.ensure_databases(spark, Lakehouse.fresh("t"))


@pytest.fixture(scope="module")
def raw(spark):
    b = RawBuilder()
    b.add(1, "/l/u1/ExpenseReport_2023.csv", 2023, utc(2024, 1, 10), report("1,Pen,office,$1.00,2,2023-05-01,,Acme"), True)
    b.add(2, "/l/u1/ExpenseReport_2024.csv", 2024, utc(2025, 1, 10), report("1,Cab,travel,$9.00,1,2024-02-01,,Cabs"), True)
    # Amended 2024 report: replaces landing 2.
    b.add(3, "/l/u1/ExpenseReport_2024.csv", 2024, utc(2025, 3, 1),
          report("1,Cab,travel,$9.50,1,2024-02-01,,Cabs", "2,Bus,travel,$2.00,3,2024-02-03,,City"), False)
    b.add(4, "/l/u2/ExpenseReport_2024.csv", 2024, utc(2025, 2, 1), report("7,Ink,office,$3.00,1,2024-04-01,,Acme"), True)
    b.add(5, "/l/u2/ExpenseReport_2025.csv", 2025, utc(2026, 1, 2), report(), False)
    return b.build(spark)


def test_overwrite_replaces_rows_and_schema(spark, lake):
    df = spark.range(3).withColumn("x", F.lit("a"))
    name = lake.silver_table
    assert tables.overwrite_table(df, name) == 3
    assert tables.overwrite_table(df.drop("x"), name) == 3
    assert spark.table(name).columns == ["id"]
    tables.overwrite_table(df.drop("x"), name)
    assert bag(spark.table(name), ["id"]) == Counter({(0,): 1, (1,): 1, (2,): 1})


def test_append_keeps_rows_and_rejects_other_columns(spark, lake):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "k int, v string")
    name = f"{lake.gold_db}.appended"
    tables.overwrite_table(df, name)
    assert tables.append_table(spark, df, name) == 6
    assert bag(spark.table(name), ["k", "v"]) == Counter({(1, "a"): 4, (2, "b"): 2})
    with pytest.raises(ValueError):
        tables.append_table(spark, df.withColumn("extra", F.lit(1)), name)
    with pytest.raises(ValueError):
        tables.append_table(spark, df.select(F.col("k").cast("bigint"), "v"), name)
    assert spark.table(name).count() == 6


def test_bronze_tables_per_year_hold_current_landings(spark, lake, raw):
    counts = refresh.load_bronze(spark, raw, lake, DEFAULT_LOAD_TS)
    assert counts == {2023: 1, 2024: 3, 2025: 0}
    cab = spark.table(lake.bronze_table(2024)).where(F.col("Items") == "Cab").collect()
    assert [r["Cost"] for r in cab] == ["$9.50"]
    assert bag(spark.table(lake.bronze_table(2024)), ["source_file"]) == Counter({("ExpenseReport_2024.csv",): 3})


def test_end_to_end_rerun_changes_no_business_column(spark, lake, raw):
    first, log = refresh.end_to_end_refresh(spark, raw, lake, DEFAULT_LOAD_TS)
    before = bag(first, first.columns)
    silver_before = bag(refresh.read_silver(spark, lake).drop("ingestion_timestamp"), SILVER_COLUMNS[:-1])
    assert log["silver"] == {2023: 1, 2024: 3}
    assert set(log["marts"]) == {
        "gold_spend_by_category", "gold_spend_by_vendor", "gold_spend_by_month",
        "gold_total_spend_by_year", "gold_top_spending_category",
    }
    later = DEFAULT_LOAD_TS.replace(year=2027)
    again, _ = refresh.end_to_end_refresh(spark, raw, lake, later)
    assert bag(again, again.columns) == before
    silver = refresh.read_silver(spark, lake)
    assert bag(silver.drop("ingestion_timestamp"), SILVER_COLUMNS[:-1]) == silver_before
    assert {r[0] for r in silver.select("ingestion_timestamp").distinct().collect()} == {later.replace(tzinfo=None)}


def test_reload_one_year_leaves_others(spark, lake, raw):
    refresh.load_bronze(spark, raw.only_files(raw.files.where(F.col("file_id") != 3)), lake, DEFAULT_LOAD_TS)
    refresh.refresh_silver(spark, lake)
    before_2023 = bag(spark.table(lake.bronze_table(2023)), BRONZE_COLUMNS)
    reloaded = refresh.reload_report_year(spark, raw, lake, 2024, DEFAULT_LOAD_TS)
    expected = clean_expenses(bronze_rows(raw, DEFAULT_LOAD_TS)).where(F.col("report_year") == 2024)
    assert bag(reloaded, SILVER_COLUMNS) == bag(expected, SILVER_COLUMNS)
    assert bag(spark.table(lake.bronze_table(2023)), BRONZE_COLUMNS) == before_2023
    assert refresh.read_silver(spark, lake).where(F.col("report_year") == 2023).count() == 1


def test_reload_of_an_empty_year_clears_it(spark, lake, raw):
    refresh.load_bronze(spark, raw, lake, DEFAULT_LOAD_TS)
    refresh.refresh_silver(spark, lake)
    only_old = raw.only_files(raw.files.where(F.col("report_year") != 2024))
    assert refresh.reload_report_year(spark, only_old, lake, 2024, DEFAULT_LOAD_TS).count() == 0
    assert spark.table(lake.bronze_table(2024)).count() == 0
    assert refresh.read_silver(spark, lake).groupBy("report_year").count().collect() == [(2023, 1)]


def test_incremental_load_resumes_without_loading_twice(spark, lake, raw):
    since = utc(2025, 1, 15)
    refresh.load_bronze(spark, raw.only_files(raw.files.where(F.col("landed_at") <= since)), lake, DEFAULT_LOAD_TS)
    # A run that stopped after its first year: only the 2024 work is logged.
    partial = raw.only_files(raw.files.where(F.col("report_year") == 2024))
    refresh.incremental_file_ingest(spark, partial, lake, since, DEFAULT_LOAD_TS).collect()
    logged = {r[0] for r in spark.table(lake.load_log_table).select("file_id").collect()}
    assert logged == {3, 4}
    result = refresh.incremental_file_ingest(spark, raw, lake, since, DEFAULT_LOAD_TS)
    got = {r["file_id"]: (r["rows_loaded"], r["replaced_file_id"]) for r in result.collect()}
    assert got == {3: (2, 2), 4: (1, None), 5: (0, None)}
    log = spark.table(lake.load_log_table).groupBy("file_id").count().collect()
    assert sorted(tuple(r) for r in log) == [(3, 1), (4, 1), (5, 1)]
    assert refresh.loaded_up_to(spark, lake) == utc(2026, 1, 2).replace(tzinfo=None)
    want = bronze_rows(raw, DEFAULT_LOAD_TS)
    have = refresh.bronze_union(spark, lake, refresh.stored_bronze_years(spark, lake))
    assert bag(have, BRONZE_COLUMNS) == bag(want, BRONZE_COLUMNS)
