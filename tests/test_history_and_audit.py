"""Line history, the log of spend changes, quarantine, suppliers and the audit sample
against plain versions. Reports written here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from helpers import RawBuilder, utc
from pyspark.sql import functions as F

from spendlake.config import DEFAULT_LOAD_TS, RAW_FIELDS, Lakehouse
from spendlake.functions.text import vendor_key
from spendlake.operators import audit, history
from spendlake.plans import quarantine, queries, tables
from spendlake.sources.bronze import landed_lines
from spendlake.sources.raw import read_raw
from spendlake.streaming import changes
from spendlake.streaming import refresh as streams

HEADER = "ExpenseID,Items,Category,Cost,Quanitity,Date,Remarks,Vendor"
PEN = "1,Pen,office,$1.00,2,2023-05-01,,Acme\n"
CAB = "2,Cab,travel,$9.00,1,2023-06-01,,Cabs\n"


def bag(df, *columns):
    return Counter(map(tuple, df.select(*columns).collect()))


def amended_reports():
    b = RawBuilder()
    b.add(1, "/a/R.csv", 2023, utc(2024, 1, 1), f"{HEADER}\n{PEN}{PEN}{CAB}", True)
    b.add(2, "/a/R.csv", 2023, utc(2024, 1, 2), f"{HEADER}\n{CAB}{PEN}{PEN}", False)
    b.add(3, "/a/R.csv", 2023, utc(2024, 1, 3), f"{HEADER}\n9,Never,x,$5.00,1,,,\n", True)
    b.add(4, "/a/R.csv", 2023, utc(2024, 1, 3), f"{HEADER}\n{PEN}", True)
    b.add(5, "/a/R.csv", 2022, utc(2024, 1, 4), f"{HEADER}\n{PEN}{CAB}", True)
    b.add(6, "/b/R.csv", 2023, utc(2024, 1, 2), f"{HEADER}\n{CAB}", True)
    b.add(7, "/a/R.csv", 2023, utc(2024, 1, 5), f"{HEADER}\n{CAB}", True)
    return b


def test_history_keeps_unbroken_spans(spark):
    found = bag(history.expense_line_history(amended_reports().build(spark)),
                "path", "report_year", "Items", "copies", F.dayofmonth("valid_from"), F.dayofmonth("valid_to"))
    assert found == Counter([
        ("/a/R.csv", 2023, "Pen", 2, 1, 3), ("/a/R.csv", 2023, "Pen", 1, 3, 4), ("/a/R.csv", 2022, "Pen", 1, 4, 5),
        ("/a/R.csv", 2023, "Cab", 1, 1, 3), ("/a/R.csv", 2022, "Cab", 1, 4, 5), ("/a/R.csv", 2023, "Cab", 1, 5, None),
        ("/b/R.csv", 2023, "Cab", 1, 2, None),
    ])


@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_history_rebuilds_every_moment(spark, request, scale):
    folder = request.getfixturevalue(scale)
    raw = read_raw(spark, folder)
    versions = queries.expense_line_history(spark, folder)
    landed = sorted(r[0] for r in raw.files.select("landed_at").collect())
    for moment in (landed[0] - dt.timedelta(days=1), landed[len(landed) // 2], landed[-1]):
        then = raw.only_files(raw.files.where(F.col("landed_at") <= F.lit(moment)))
        columns = ["report_year", *RAW_FIELDS]
        assert bag(history.lines_at(versions, moment), *columns) == bag(landed_lines(then), *columns)


@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_spend_changes_add_up(spark, request, scale):
    folder = request.getfixturevalue(scale)
    log = queries.stream_spend_changes(spark, folder)
    total = defaultdict(lambda: [0, 0])
    for r in log.collect():
        assert r.spend_change or r.transactions_change
        total[r.report_year, r.category][0] += r.spend_change
        total[r.report_year, r.category][1] += r.transactions_change
    wanted = {(r.report_year, r.category): [r.total_spend or 0, r.transaction_count]
              for r in queries.spend_by_category_year(spark, folder).collect()}
    assert {k: v for k, v in total.items() if any(v)} == {k: v for k, v in wanted.items() if any(v)}
    assert log.count() == log.select("file_id", "report_year", "category").distinct().count()


def test_spend_changes_in_any_batches_and_after_a_replay(spark):
    raw = amended_reports().build(spark)
    logs = []
    for parts in ([[1, 2, 3, 4, 5, 6, 7]], [[1], [2, 3, 6], [4, 5], [7]]):
        lake = tables.ensure_databases(spark, Lakehouse.fresh("c"))
        handler = changes.SpendChangeStream(raw, lake)
        for i, part in enumerate(parts):
            for _ in range(2):
                handler(raw.files.where(F.col("file_id").isin(part)), i)
        # A landing delivered again, or older than the one that counts, changes nothing.
        handler(raw.files.where("file_id in (3, 7)"), len(parts))
        logs.append(bag(spark.table(changes.changes_table(lake)), *changes.CHANGES))
    assert logs[0] == logs[1]
    assert (1, 2023, "Office", Decimal("4.00"), 2) in logs[0] and (7, 2022, "Office", Decimal("-2.00"), -1) in logs[0]
    assert not [row for row in logs[0] if row[0] == 2]


def test_spend_change_stream_resumes(spark):
    raw = amended_reports().build(spark)
    folder, where = tempfile.mkdtemp(prefix="landings-"), streams.StreamLocations(tempfile.mkdtemp(prefix="streams-"))
    lake = tables.ensure_databases(spark, Lakehouse.fresh("c"))
    for i, part in enumerate(("file_id < 5", "file_id >= 5")):
        raw.files.where(part).coalesce(1).write.parquet(f"{folder}/part{i}")
        landing = streams.landing_stream(spark, f"{folder}/*", file_glob="*.parquet")
        streams.run_to_end(changes.start_spend_change_stream(landing, raw, lake, where))
    totals = spark.table(changes.changes_table(lake)).groupBy("report_year", "category").agg(F.sum("spend_change").alias("s"))
    assert {tuple(r) for r in totals.where("s != 0").collect()} == {(2023, "Travel", Decimal("18.00"))}


@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_quarantine_splits_every_line(spark, request, scale):
    folder = request.getfixturevalue(scale)
    lake = tables.ensure_databases(spark, Lakehouse.fresh("q"))
    aside = quarantine.split_expenses(spark, read_raw(spark, folder), lake, DEFAULT_LOAD_TS)
    rows = aside.collect()
    assert all(r.problems == [c for c in ("Cost", "Quanitity", "Date") if c in r.problems] != [] for r in rows)
    counted = Counter((r.file_id, p) for r in rows for p in r.problems)
    wanted = Counter()
    for r in queries.parse_failure_report(spark, folder).collect():
        wanted += Counter({(r.file_id, "Cost"): r.bad_cost, (r.file_id, "Quanitity"): r.bad_quantity, (r.file_id, "Date"): r.bad_date})
    assert counted == wanted
    accepted = spark.table(quarantine.accepted_table(lake))
    assert len(rows) + accepted.count() == queries.clean_expenses(spark, folder).count()


@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_suppliers_are_chains_of_slips(spark, request, scale):
    folder = request.getfixturevalue(scale)
    used, spend, key_of = Counter(), defaultdict(Decimal), {}
    for vendor, key, total in queries.clean_expenses(spark, folder).select("vendor", vendor_key("vendor"), "total_cost").collect():
        if vendor is not None:
            used[vendor] += 1
            spend[vendor] += total or 0
            key_of[vendor] = key
    near = defaultdict(set)
    for key in set(key_of.values()):
        near[key] |= {("", key)}
        for i in range(len(key)):
            near[key] |= {("", key[:i] + key[i + 1 :]), (i, key[:i] + key[i + 1 :])}
    # Deletions meet whole names, replacements meet at the same place.
    holders = defaultdict(set)
    for key, marks in near.items():
        for place, rest in marks:
            if place != "" or rest == key or rest in near:
                holders[place, rest].add(key)
    root = {key: key for key in near}

    def find(key):
        while root[key] != key:
            key = root[key]
        return key

    for (place, rest), keys in holders.items():
        joined = sorted(keys)
        for other in joined[1:] if place != "" else [k for k in joined if k != rest and rest in keys]:
            a, b = find(joined[0] if place != "" else rest), find(other)
            root[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for vendor, key in key_of.items():
        groups[find(key)].append(vendor)
    wanted = {}
    for members in groups.values():
        supplier = min(members, key=lambda v: (-used[v], v))
        whole = sum(spend[v] for v in members)
        wanted |= {v: (supplier, used[v], spend[v], whole) for v in members}
    found = {r.vendor: (r.supplier, r.lines, r.total_spend or 0, r.supplier_spend or 0) for r in queries.supplier_master(spark, folder).collect()}
    assert found == wanted and any(len(m) > 2 for m in groups.values())


@pytest.mark.parametrize("interval, start", [("10000.00", "5000.00"), ("37.50", "37.50"), ("0.01", "0.01")])
def test_audit_sample_equals_one_long_line(spark, interval, start):
    amounts = ["12.00", "0.01", "37.50", "99999.99", None, "-5.00", "0.00", "37.49", "5000.00", "5000.00"] * 5
    rows = [(2020 + i % 2, i % 3, None if i % 7 == 0 else str(i), "é" if i % 2 else "Z", None, "v", None, a) for i, a in enumerate(amounts)]
    expenses = spark.createDataFrame(
        rows, "report_year int, file_id long, expenseid string, items string, category string, vendor string, date date, total_cost string"
    ).withColumn("total_cost", F.col("total_cost").cast("decimal(32,2)"))
    step, first, wanted = int(Decimal(interval) * 100), int(Decimal(start) * 100), Counter()
    for year in (2020, 2021):
        end = 0
        mine = [(*r[:7], Decimal(r[7])) for r in rows if r[0] == year and r[7] and Decimal(r[7]) > 0]
        for row in sorted(mine, key=lambda r: [(v is not None, v.encode() if isinstance(v, str) else v or 0) for v in r]):
            begin, end = end, end + int(row[7] * 100)
            hits = max(0, (end - first) // step + 1) - max(0, (begin - first) // step + 1)
            if hits:
                wanted[(*row, hits)] += 1
    assert Counter(map(tuple, audit.audit_sample(expenses, Decimal(interval), Decimal(start)).collect())) == wanted


def test_audit_sample_needs_a_start_within_the_interval(spark, odd_dir):
    with pytest.raises(ValueError):
        queries.audit_sample_for(spark, odd_dir, Decimal("10"), Decimal("11"))
    drawn = queries.audit_sample(spark, odd_dir)
    assert drawn.where("total_cost >= 10000 and hits < 1").isEmpty()
