"""The landing, silver and report streams end where the batch jobs end,
across a stop and restart, and a replayed micro-batch loads nothing twice."""

from __future__ import annotations

import tempfile
from collections import Counter

from helpers import RawBuilder, utc
from pyspark.sql import functions as F

from spendlake.config import DEFAULT_LOAD_TS, Lakehouse
from spendlake.operators import reports, spend
from spendlake.operators.cleaning import clean_expenses
from spendlake.plans import refresh, tables
from spendlake.sources.bronze import bronze_rows
from spendlake.streaming import refresh as streams

HEADER = "ExpenseID,Items,Category,Cost,Quanitity,Date,Remarks,Vendor"
RAW_ONLY = ["ExpenseID", "Items", "Category", "Cost", "Quanitity", "Date", "Remarks", "Vendor", "source_file",
            "report_year"]


def bag(df, columns):
    return Counter(tuple(r[c] for c in columns) for r in df.collect())


def build():
    b = RawBuilder()
    b.add(1, "/l/u1/ExpenseReport_2023.csv", 2023, utc(2024, 1, 10), f"{HEADER}\n1,Pen,office,$1.00,2,2023-05-01,,Acme\n", True)
    b.add(2, "/l/u1/ExpenseReport_2024.csv", 2024, utc(2025, 1, 10), f"{HEADER}\n1,Cab,travel,$900.00,1,2024-02-01,,Cabs\n", True)
    b.add(4, "/l/u2/ExpenseReport_2024.csv", 2024, utc(2025, 2, 1), f"{HEADER}\n7,Ink,office,$3.00,1,2024-04-01,,Acme\n", True)
    # Amended 2024 report of unit u1, landing later: replaces landing 2 and
    # moves the year's top category from Travel to Office.
    b.add(3, "/l/u1/ExpenseReport_2024.csv", 2024, utc(2025, 3, 1),
          f"{HEADER}\n1,Cab,travel,$9.50,1,2024-02-01,,Cabs\n2,Desk,office,$20.00,1,2024-02-03,,Acme\n", False)
    b.add(5, "/l/u2/ExpenseReport_2025.csv", 2025, utc(2026, 1, 2), f"{HEADER}\n", False)
    return b


def test_streams_survive_restart_and_match_batch(spark):
    builder = build()
    raw = builder.build(spark)
    landing_dir = tempfile.mkdtemp(prefix="landings-")
    files = raw.files
    where = streams.StreamLocations(tempfile.mkdtemp(prefix="streams-"))
    lake = tables.ensure_databases(spark, Lakehouse.fresh("s"))

    files.where(F.col("file_id").isin(1, 2)).coalesce(1).write.parquet(f"{landing_dir}/part1")
    source = streams.landing_stream(spark, f"{landing_dir}/*", file_glob="*.parquet")
    streams.run_to_end(streams.start_bronze_stream(source, raw, lake, where))
    streams.run_to_end(streams.start_silver_stream(spark, lake, where))
    first = refresh.read_silver(spark, lake)
    assert first.count() == 2

    # Restart from the saved progress after more landings arrive.
    files.where(F.col("file_id").isin(3, 4, 5)).coalesce(1).write.parquet(f"{landing_dir}/part2")
    source = streams.landing_stream(spark, f"{landing_dir}/*", file_glob="*.parquet")
    streams.run_to_end(streams.start_bronze_stream(source, raw, lake, where))
    streams.run_to_end(streams.start_silver_stream(spark, lake, where))
    table = f"{lake.gold_db}.combined"
    streams.run_to_end(streams.start_publish_stream(spark, lake, where, "combined", table, reports.combined_report))
    monthly = f"{lake.gold_db}.monthly"
    streams.run_to_end(
        streams.start_publish_stream(spark, lake, where, "monthly", monthly, spend.spend_by_month_in_year)
    )

    register = spark.table(streams.register_table(lake))
    assert sorted(r[0] for r in register.select("file_id").collect()) == [1, 2, 3, 4, 5]
    bronze = refresh.bronze_union(spark, lake, refresh.stored_bronze_years(spark, lake))
    assert bag(bronze, RAW_ONLY) == bag(bronze_rows(raw, DEFAULT_LOAD_TS), RAW_ONLY)

    silver = clean_expenses(bronze_rows(raw, DEFAULT_LOAD_TS))
    columns = reports.COMBINED_COLUMNS
    assert bag(spark.table(table), columns) == bag(reports.combined_report(silver), columns)
    tops_2024 = {r["top_category"] for r in spark.table(table).where(F.col("report_year") == 2024).collect()}
    assert tops_2024 == {"Office"}
    month_cols = ["report_year", "month", "total_spend"]
    assert bag(spark.table(monthly), month_cols) == bag(spend.spend_by_month_in_year(silver), month_cols)


def test_replayed_batch_registers_once(spark):
    raw = build().build(spark)
    lake = tables.ensure_databases(spark, Lakehouse.fresh("r"))
    where = streams.StreamLocations(tempfile.mkdtemp(prefix="streams-"))
    handler = streams.BronzeStream(raw, lake, where)
    batch = raw.files.where(F.col("file_id").isin(2, 3))
    handler(batch, 0)
    handler(batch, 0)
    assert spark.table(streams.register_table(lake)).count() == 2
    assert bag(spark.table(lake.bronze_table(2024)), ["Items", "Cost"]) == Counter(
        {("Cab", "$9.50"): 1, ("Desk", "$20.00"): 1}
    )


def test_stream_queries_match_batch_on_real_tables(spark, small_dir):
    from spendlake.plans import queries

    raw_cols = RAW_ONLY
    assert bag(queries.stream_bronze_ingest(spark, small_dir), raw_cols) == bag(
        queries.bronze_ingest(spark, small_dir), raw_cols
    )
    silver_cols = [c for c in queries.SILVER_COLUMNS if c != "ingestion_timestamp"]
    assert bag(queries.stream_silver_clean(spark, small_dir), silver_cols) == bag(
        queries.clean_expenses(spark, small_dir), silver_cols
    )
