"""Similar vendor names, amended reports, category suggestions and fingerprints
against hand-written rows and plain versions."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from helpers import RawBuilder, utc
from pyspark.sql import functions as F

from spendlake.functions.text import vendor_key
from spendlake.operators.amendments import report_amendment_diff
from spendlake.operators.suggestions import suggest_categories
from spendlake.operators.vendors import similar_vendor_names, slips
from spendlake.plans import queries, tables

HEADER = "ExpenseID,Items,Category,Cost,Quanitity,Date,Remarks,Vendor"


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_slips_equal_all_pairs(spark):
    names = ["", "a", "b", "ab", "ba", "aab", "aaab", "abc", "acb", "äbc", "äb", "日本", "日木", "日本社", "acme", "acme ltd",
             "acne", "amce", "acmee", "aacme", "cme", "x" * 50, "x" * 49 + "y", "x" * 51, "😀a", "😀b", "😀"]
    found = [tuple(r) for r in slips(spark.createDataFrame([(n,) for n in names], "name string"), "name").collect()]
    wanted = {(a, b) for a in names for b in names if a.encode() < b.encode() and one_edit(a, b)}
    assert len(found) == len(set(found))
    assert {tuple(sorted(p, key=str.encode)) for p in found} == wanted
    assert all(a.encode() < b.encode() for a, b in found)


def test_similar_vendors_add_up_spellings(spark):
    rows = [("Acme", "1.10"), (" ACME ", None), ("Acne", None), (None, "5"), ("Other", "2")]
    silver = spark.createDataFrame(rows, "vendor string, total_cost string").withColumn(
        "total_cost", F.col("total_cost").cast("decimal(32,2)")
    )
    (row,) = similar_vendor_names(silver).collect()
    assert (row.vendor_a, row.vendor_b, row.lines_a, row.lines_b, float(row.spend_a), row.spend_b) == (
        "acme", "acne", 2, 1, 1.10, None,
    )


def test_similar_vendors_on_whole_tables(spark, small_dir):
    keys = {r[0] for r in queries.clean_expenses(spark, small_dir).select(vendor_key("vendor")).distinct().collect()} - {None}
    near = defaultdict(set)
    for key in keys:
        for i in range(len(key) + 1):
            near[key[:i] + key[i + 1 :]].add(key)
    wanted = {(a, b) for group in near.values() for a in group for b in group if a < b and one_edit(a, b)}
    found = {tuple(sorted((r.vendor_a, r.vendor_b))) for r in queries.similar_vendor_names(spark, small_dir).collect()}
    assert found == wanted


def test_amendments_show_edited_lines_only(spark):
    b = RawBuilder()
    first = f"{HEADER}\n1,Pen,office,$1.00,2,2023-05-01,,Acme\n2,Cab,travel,$2.00,1,,,\n2,Cab,travel,$2.00,1,,,\n"
    b.add(1, "/a/R.csv", 2023, utc(2024, 1, 1), first, True)
    # The same lines in another order, with columns in another order, change nothing.
    b.add(5, "/a/R.csv", 2023, utc(2024, 1, 2), "Vendor,Items,ExpenseID,Category,Quantity,Cost,Date\n,Cab,2,travel,1,$2.00,\nAcme,Pen,1,office,2,$1.00,2023-05-01\n,Cab,2,travel,1,$2.00,\n", False)
    b.add(4, "/a/R.csv", 2023, utc(2024, 1, 3), f"{HEADER}\n1,Pen,office,$1.50,2,2023-05-01,,Acme\n2,Cab,travel,$2.00,1,,,\n", True)
    b.add(6, "/a/R.csv", 2022, utc(2024, 1, 3), f"{HEADER}\n", False)
    b.add(7, "/b/R.csv", 2023, utc(2024, 1, 3), first, True)
    found = {(r.file_id, r.previous_file_id, r.Items, r.Cost, r.copies_before, r.copies_after) for r in report_amendment_diff(b.build(spark)).collect()}
    assert found == {
        (4, 5, "Pen", "$1.00", 1, 0), (4, 5, "Pen", "$1.50", 0, 1), (4, 5, "Cab", "$2.00", 2, 1),
        (6, 4, "Pen", "$1.50", 1, 0), (6, 4, "Cab", "$2.00", 1, 0),
    }


@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_suggestions_reach_the_most_frequent_category(spark, request, scale):
    folder = request.getfixturevalue(scale)
    rows = queries.clean_expenses(spark, folder).select("report_year", "items", "vendor", "category").collect()
    taught, overall = defaultdict(Counter), Counter()
    for year, items, _, category in rows:
        if year < 2025 and category:
            taught[items][category] += 1
            overall[category] += 1
    best = lambda counts: min(counts, key=lambda c: (-counts[c], c))
    usual = best(overall)
    found = {(r["items"], r["vendor"]): (r.suggested_category, r.missing_lines) for r in queries.suggest_categories(spark, folder).collect()}
    asked = [(i, v, c) for year, i, v, c in rows if year == 2025]
    assert found.keys() == {(i, v) for i, v, _ in asked}
    assert sum(n for _, n in found.values()) == sum(not c for *_, c in asked)
    given = [(i, v, c) for i, v, c in asked if c]
    right = sum(found[i, v][0] == c for i, v, c in given)
    baseline = sum((best(taught[i]) if i is not None and i in taught else usual) == c for i, _, c in given)
    assert right >= baseline - 0.02 * len(given)


def test_suggestions_use_words_and_vendors(spark):
    rows = [(2024, "Blue pen", "Acme", "Office")] * 3 + [(2024, "Taxi ride", "Cabs", "Travel")] * 4 + [
        (2025, "Red pen", "New", None), (2025, "Late ride", None, ""), (2025, None, "Acme", "Own"), (2025, "?", None, "Own"),
        (2026, "Red pen", "New", "Never"),
    ]
    silver = spark.createDataFrame(rows, "report_year int, items string, vendor string, category string")
    found = {(r["items"], r["vendor"]): (r.suggested_category, r.missing_lines) for r in suggest_categories(silver, 2025).collect()}
    assert found == {("Red pen", "New"): ("Office", 1), ("Late ride", None): ("Travel", 1), (None, "Acme"): ("Office", 0), ("?", None): ("Travel", 0)}
    untaught = suggest_categories(silver, 2024).collect()
    assert {r.suggested_category for r in untaught} == {None} and len(untaught) == 2


def test_fingerprints_tell_any_change(spark):
    rows = [(1, "a", "b"), (1, "a", "b"), (1, None, "c"), (1, "", "d"), (1, "x", "y")]

    def mark(rows, parts=1):
        frame = spark.createDataFrame(rows, "year int, p string, q string").repartition(parts)
        return tables.row_fingerprints(frame, "year").first().fingerprint

    first = mark(rows)
    assert first == mark(rows[::-1], 3) and len(first) <= 100
    others = [
        rows[2:] + [(1, "x", "y")] * 2, rows[1:], rows + rows[-1:], [*rows[:2], (1, "", "c"), *rows[3:]],
        [*rows[:3], (1, " ", "d"), rows[4]], [*rows[:4], (1, "y", "x")], [*rows[:4], (1, "X", "y")],
        [*rows[:2], (1, None, "d"), (1, "", "c"), rows[4]],
    ]
    assert len({first, *map(mark, others)}) == len(others) + 1


def test_report_is_sorted(spark, odd_dir):
    found = [(r.report_year, r.category is not None, (r.category or "").encode(), r.top_category is not None, (r.top_category or "").encode())
             for r in queries.sort_report(spark, odd_dir).collect()]
    assert found == sorted(found) and len(found) > 50
