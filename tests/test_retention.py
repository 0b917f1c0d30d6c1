"""Clean-up after refreshes keeps every table readable and other files in place."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

from helpers import RawBuilder, utc

from spendlake.config import DEFAULT_LOAD_TS, Lakehouse
from spendlake.plans import refresh, tables
from spendlake.plans.retention import Housekeeping
from spendlake.session import materialize

HEADER = "ExpenseID,Items,Category,Cost,Quanitity,Date,Remarks,Vendor"


def rows_of_all_tables(spark, lake):
    return {
        f"{db}.{t.name}": Counter(map(tuple, spark.table(f"{db}.{t.name}").collect()))
        for db in lake.databases() for t in spark.catalog.listTables(db)
    }


def data_files(*roots):
    return {str(f) for root in roots for f in Path(root).rglob("part-*")}


def test_replaced_loads_go_and_the_rest_stays(spark):
    b = RawBuilder()
    for unit in range(3):
        for year in (2023, 2024):
            text = f"{HEADER}\n1,Pen,office,$1.00,{unit},{year}-05-01,,Acme\n"
            b.add(year * 10 + unit, f"/l/u{unit}/R_{year}.csv", year, utc(2024, 1, unit + 1), text, True)
    b.add(1, "/l/e.csv", 2020, utc(2024, 1, 1), f"{HEADER}\n", True)
    earlier = materialize(spark.range(3), "of-someone-else")
    housekeeping = Housekeeping()
    lake = tables.ensure_databases(spark, Lakehouse.fresh("k"))
    for _ in range(2):
        refresh.end_to_end_refresh(spark, b.build(spark), lake, DEFAULT_LOAD_TS)
        refresh.publish_year_reports(spark, lake)
    b.add(5, "/l/u1/R_2024.csv", 2024, utc(2025, 2, 1), f"{HEADER}\n1,Cab,travel,$5.00,1,,,\n", False)
    refresh.incremental_gold_refresh(spark, b.build(spark), lake, utc(2025, 1, 1), DEFAULT_LOAD_TS).collect()
    before = rows_of_all_tables(spark, lake)
    roots = [tables.database_location(spark, db).removeprefix("file:") for db in lake.databases()]
    foreign = [Path(roots[0], "expenses_loads", "notes.txt"), next(Path(roots[0], "expenses_loads").glob("load-*")) / "notes.txt"]
    for file in foreign:
        file.write_text("kept")

    assert housekeeping.remove_unused(spark, lake) > 0
    assert housekeeping.remove_unused(spark, lake) == 0
    assert all(f.read_text() == "kept" for f in foreign)
    assert earlier.count() == 3
    spark.catalog.clearCache()
    assert rows_of_all_tables(spark, lake) == before
    read = {f.removeprefix("file://").removeprefix("file:") for name in before for f in spark.table(name).inputFiles()}
    unread = {f for f in data_files(*roots) if "_loads/" in f} - read
    assert all("=2020/" in f for f in unread)  # the year without lines keeps its empty folder
