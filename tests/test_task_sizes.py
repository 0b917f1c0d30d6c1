"""Tasks of large jobs stay small: in what they read, and in what they shuffle."""

from __future__ import annotations

import pyarrow.parquet as pq
from helpers import RawBuilder, utc
from pyspark.sql import functions as F

from spendlake.config import DEFAULT_LOAD_TS, PATH_BUCKET, RAW_FIELDS, Lakehouse
from spendlake.operators import audit, history, quality
from spendlake.plans import queries, refresh, tables
from spendlake.session import small_scans
from spendlake.sources.csv_files import with_source_paths


def test_partitioned_writes_read_in_small_parts(spark, tmp_path):
    rows = spark.range(0, 4_000_000, 1, 4).select(F.xxhash64("id").alias("value"), F.lit(1).alias("part"))
    rows.write.parquet(str(tmp_path / "rows"))
    lake = tables.ensure_databases(spark, Lakehouse.fresh())
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        stored = spark.read.parquet(str(tmp_path / "rows"))
        assert stored.rdd.getNumPartitions() == 1
        assert tables.overwrite_table(stored, lake.silver_table, partition_by=["part"]) == 4_000_000
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert len(spark.table(lake.silver_table).inputFiles()) == 4


def test_repeated_numbers_shuffle_no_line_text(spark):
    columns = ", ".join(f"{c} string" for c in RAW_FIELDS)
    lines = [(1, "7", "Pen", *[None] * 5, "A"), (1, "7", "Pen", *[None] * 5, "A"), (1, "7", "Pen", *[None] * 4, "A", None)]
    found = quality.repeated_expense_ids(spark.createDataFrame(lines, f"file_id bigint, {columns}"))
    assert [tuple(r) for r in found.collect()] == [(1, "7", 3, 2)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate" in line]
    assert grouped and not any("Items" in line for line in grouped)


def test_duplicate_report_is_written_in_small_parts(spark, tmp_path):
    builder = RawBuilder().add(1, "/l/a.csv", 2024, utc(2025, 1, 1), f"{','.join(RAW_FIELDS)}\n" + "7,Pen,,,,,,A\n" * 2 + "8,Pen,,,,,,A\n", True)
    found = queries.duplicate_line_report(spark, builder.write(spark, str(tmp_path)))
    assert [(r.file_id, r.ExpenseID, r.copies) for r in found.collect()] == [(1, "7", 2)]
    assert all("/duplicate-lines-" in f for f in found.inputFiles())


def small_report():
    return RawBuilder().add(1, "/l/a.csv", 2024, utc(2025, 1, 1), f"{','.join(RAW_FIELDS)}\n7,Pen,x,20000,1,,,A\n", True)


def test_lines_of_reports_never_amended_move_once(spark):
    plan = history.expense_line_history(small_report().build(spark))._jdf.queryExecution().optimizedPlan()
    assert plan.nodeName() == "Union"
    once, more = (plan.children().apply(i).toString().splitlines() for i in (0, 1))
    assert any("Window" in line and "Items" in line for line in more)
    assert not any("Window" in line and "Items" in line for line in once)


def test_csv_lines_are_not_shuffled(spark, tmp_path):
    (tmp_path / "a b+c.csv").write_text("Items,ExpenseID\nPen,7\n")
    (tmp_path / "b.csv").write_text("ExpenseID,Vendor\n8,A\n")
    found = with_source_paths(spark, [(str(tmp_path / "a b+c.csv"), 2023), (str(tmp_path / "b.csv"), 2024)], DEFAULT_LOAD_TS)
    assert sorted((r.ExpenseID, r.source_file, r.report_year) for r in found.collect()) == [("7", "a b+c.csv", 2023), ("8", "b.csv", 2024)]
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_partitioned_writes_do_not_sort(spark):
    lake = tables.ensure_databases(spark, Lakehouse.fresh())
    rows = spark.range(8).select("id", (F.col("id") % 4).alias("part"))
    tables.overwrite_table(rows, lake.silver_table, partition_by=["part"])
    insert = f"EXPLAIN INSERT INTO {lake.silver_table} SELECT id, id % 4 FROM range(8)"
    assert "Sort" in spark.sql(insert).first()[0]
    with small_scans(spark):
        assert "Sort" not in spark.sql(insert).first()[0]


def test_append_takes_the_stored_rows(spark, tmp_path, monkeypatch):
    read, append = [], tables.append_table
    monkeypatch.setattr(tables, "append_table", lambda s, rows, *a: (read.extend(rows.inputFiles()), append(s, rows, *a)))
    found = queries.table_append(spark, small_report().write(spark, str(tmp_path / "raw")))
    assert [r.expenseid for r in found.collect()] == ["7", "7"]
    assert read and not any("/raw/" in f for f in read)


def test_audit_ranges_are_found_on_written_rows(spark, tmp_path, monkeypatch):
    read, write = {}, audit.materialize

    def noted(rows, purpose):
        read[purpose] = rows.inputFiles()
        return write(rows, purpose)

    monkeypatch.setattr(audit, "materialize", noted)
    found = queries.audit_sample(spark, small_report().write(spark, str(tmp_path)))
    assert [(r.expenseid, r.hits) for r in found.collect()] == [("7", 2)]
    assert read["audit-ranges"] and all("/audit-expenses-" in f for f in read["audit-ranges"])


def test_writes_look_at_no_row_to_count_partitions(spark, monkeypatch):
    lake = tables.ensure_databases(spark, Lakehouse.fresh())
    monkeypatch.setattr(tables, "Observation", None)
    assert refresh.load_bronze(spark, small_report().build(spark), lake, DEFAULT_LOAD_TS) == {2024: 1}
    name = lake.bronze_table(2024)
    (bucket,) = spark.table(name).select(PATH_BUCKET).first()
    twice = spark.table(name).unionByName(spark.table(name))
    assert tables.replace_partitions(spark, twice, name, [PATH_BUCKET], [(bucket,), (bucket + 1,)], lake.table_format) == 2
    assert spark.table(name).count() == 2


def test_report_lines_are_stored_without_dictionaries(spark):
    lake = tables.ensure_databases(spark, Lakehouse.fresh())
    refresh.load_bronze(spark, small_report().build(spark), lake, DEFAULT_LOAD_TS)
    refresh.refresh_silver(spark, lake)
    for name in (lake.bronze_table(2024), lake.silver_table):
        (file,) = spark.table(name).inputFiles()
        columns = pq.ParquetFile(file.removeprefix("file://")).metadata.row_group(0)
        assert not any(columns.column(i).has_dictionary_page for i in range(columns.num_columns))
