"""Golden values on two small hand-written yearly reports.

The 2024 report arrives as raw CSV text and the 2025 report pre-split, so
both load paths are exercised. The rows carry padding and case noise, a
thousands separator, a refund, a null ID, a row with null category, date and
vendor, a missing price, a late claim, a duplicate line, vendors differing
only in case, a vendor spelled like a category, and a tie for first in 2025.
"""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from helpers import RawBuilder, utc

from spendlake.config import DEFAULT_LOAD_TS
from spendlake.operators import ranking, reports, spend
from spendlake.operators.cleaning import clean_expenses
from spendlake.sources.bronze import bronze_rows

REPORT_2024 = """ExpenseID,Items,Category,Cost,Quanitity,Date,Remarks,Vendor
1,Laptop,  electronics ,"$1,200.50",2,2024-01-15,,Acme
2,Cable,ELECTRONICS,$9.99,3,2024-01-20,spare,Acme
3,Paper,office supplies,$4.25,10,2024-02-01,,Paperco
4,Flight,travel,$300.00,1,2023-12-30,booked early,Travel
,Taxi,Travel,$25.00,2,2024-02-11,no receipt,Cabs
6,Refund,office supplies,-$4.25,2,2024-02-15,returned,Paperco
7,Gift,,$15.00,1,,,
8,Stamps,postage,,4,2024-03-02,price missing,Paperco
"""

REPORT_2025 = """ExpenseID,Items,Category,Cost,Quanitity,Date,Remarks,Vendor
1,Monitor,electronics,$250.00,2,2025-01-10,,Acme
2,Hotel,travel,$125.00,4,2025-01-12,,Inn
3,Coffee,food/drink,$3.50,2,2024-02-28,late claim,acme
3,Coffee,food/drink,$3.50,2,2024-02-28,late claim,acme
"""

D = Decimal


@pytest.fixture(scope="module")
def raw(spark):
    return (
        RawBuilder()
        .add(1, "/landing/expenses/u1/ExpenseReport_2024.csv", 2024, utc(2025, 1, 5), REPORT_2024, parsed=False)
        .add(2, "/landing/expenses/u1/ExpenseReport_2025.csv", 2025, utc(2026, 1, 5), REPORT_2025, parsed=True)
        .build(spark)
    )


@pytest.fixture(scope="module")
def silver(raw):
    return clean_expenses(bronze_rows(raw, DEFAULT_LOAD_TS)).cache()


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_silver_one_row_per_line(silver):
    got = rows(silver, "report_year", "expenseid", "category", "cost", "total_cost", "remarks")
    assert got == sorted(
        [
            (2024, "1", "Electronics", D("1200.5000"), D("2401.00"), "N/A"),
            (2024, "2", "Electronics", D("9.9900"), D("29.97"), "spare"),
            (2024, "3", "Office Supplies", D("4.2500"), D("42.50"), "N/A"),
            (2024, "4", "Travel", D("300.0000"), D("300.00"), "booked early"),
            (2024, None, "Travel", D("25.0000"), D("50.00"), "no receipt"),
            (2024, "6", "Office Supplies", D("-4.2500"), D("-8.50"), "returned"),
            (2024, "7", None, D("15.0000"), D("15.00"), "N/A"),
            (2024, "8", "Postage", None, None, "price missing"),
            (2025, "1", "Electronics", D("250.0000"), D("500.00"), "N/A"),
            (2025, "2", "Travel", D("125.0000"), D("500.00"), "N/A"),
            (2025, "3", "Food/drink", D("3.5000"), D("7.00"), "late claim"),
            (2025, "3", "Food/drink", D("3.5000"), D("7.00"), "late claim"),
        ],
        key=repr,
    )


def test_category_measures(silver):
    got = rows(spend.spend_by_category_year(silver), "report_year", "category", "total_spend",
               "transaction_count", "avg_cost_per_item")
    assert got == sorted(
        [
            (2024, "Electronics", D("2430.97"), 2, D("605.25")),
            (2024, "Office Supplies", D("34.00"), 2, D("0.00")),
            (2024, "Postage", None, 1, None),
            (2024, "Travel", D("350.00"), 1, D("162.50")),
            (2024, None, D("15.00"), 1, D("15.00")),
            (2025, "Electronics", D("500.00"), 1, D("250.00")),
            (2025, "Food/drink", D("14.00"), 2, D("3.50")),
            (2025, "Travel", D("500.00"), 1, D("125.00")),
        ],
        key=repr,
    )


def test_vendor_month_and_year_totals(silver):
    assert rows(spend.spend_by_vendor_year(silver), "report_year", "vendor", "total_spend") == sorted(
        [
            (2024, "Acme", D("2430.97")), (2024, "Cabs", D("50.00")), (2024, "Paperco", D("34.00")),
            (2024, "Travel", D("300.00")), (2024, None, D("15.00")),
            (2025, "Acme", D("500.00")), (2025, "Inn", D("500.00")), (2025, "acme", D("14.00")),
        ],
        key=repr,
    )
    by_month = spend.spend_by_month(silver).collect()
    assert [(r["month"], r["total_spend"]) for r in by_month] == [
        (None, D("15.00")), ("2023-12", D("300.00")), ("2024-01", D("2430.97")),
        ("2024-02", D("98.00")), ("2024-03", None), ("2025-01", D("1000.00")),
    ]
    in_year = rows(spend.spend_by_month_in_year(silver), "report_year", "month", "total_spend")
    assert (2024, "2024-02", D("84.00")) in in_year and (2025, "2024-02", D("14.00")) in in_year
    assert rows(spend.spend_by_year(silver), "report_year", "total_spend") == [
        (2024, D("2829.97")), (2025, D("1014.00"))
    ]


def test_top_categories_keep_ties(silver):
    cats = spend.spend_by_category_year(silver)
    assert rows(ranking.top_category_by_year(cats), "report_year", "top_category", "top_category_spend") == [
        (2024, "Electronics", D("2430.97")), (2025, "Electronics", D("500.00")), (2025, "Travel", D("500.00"))
    ]
    ranked = rows(ranking.category_rank_by_year(cats), "report_year", "category", "spend_rank")
    assert (2024, "Postage", 5) in ranked and (2025, "Food/drink", 3) in ranked


def test_combined_report_fans_out_ties(silver):
    report = reports.combined_report(silver)
    got = rows(report, "report_year", "category", "top_category")
    assert len(got) == 11
    assert sum(1 for r in got if r[0] == 2025) == 6
    assert all(r[2] == "Electronics" for r in got if r[0] == 2024)


def test_same_name_vendor_spend(silver):
    got = rows(reports.same_name_vendor_spend(silver), "report_year", "category", "total_spend_by_vendor")
    assert [r for r in got if r[2] is not None] == [(2024, "Travel", D("300.00"))]


def test_monthly_json(silver):
    got = {r["report_year"]: r["monthly_spend"] for r in reports.monthly_spend_json(silver).collect()}
    assert got[2025] == '[{"month":"2024-02","spend":14.00},{"month":"2025-01","spend":1000.00}]'
    first = json.loads(got[2024])[0]
    assert first == {"month": None, "spend": 15.0}


def test_year_report_and_cube_agree(silver):
    direct = rows(reports.year_report(silver), *reports.YEAR_REPORT_COLUMNS)
    cube = spend.spend_cube(silver)
    assert rows(reports.year_report(cube), *reports.YEAR_REPORT_COLUMNS) == direct
    assert rows(reports.combined_report(cube), *reports.COMBINED_COLUMNS) == rows(
        reports.combined_report(silver), *reports.COMBINED_COLUMNS
    )


def test_all_null_year_is_one_big_tie(spark):
    text = """ExpenseID,Items,Category,Cost,Quanitity,Date,Remarks,Vendor
1,A,alpha,abc,1,2024-01-01,,V
2,B,beta,,1,2024-01-02,,V
"""
    raw = RawBuilder().add(9, "/x/ExpenseReport_2024.csv", 2024, utc(2025, 1, 1), text, parsed=True).build(spark)
    silver = clean_expenses(bronze_rows(raw, DEFAULT_LOAD_TS))
    tops = rows(ranking.top_category_by_year(spend.spend_by_category_year(silver)), "top_category")
    assert tops == [("Alpha",), ("Beta",)]
    assert reports.combined_report(silver).count() == 4


def test_header_only_file_gives_empty_reports(spark):
    text = "ExpenseID,Items,Category,Cost,Quanitity,Date,Remarks,Vendor\n"
    raw = RawBuilder().add(5, "/x/ExpenseReport_2024.csv", 2024, utc(2025, 1, 1), text, parsed=False).build(spark)
    silver = clean_expenses(bronze_rows(raw, DEFAULT_LOAD_TS))
    assert silver.count() == 0
    assert reports.combined_report(silver).count() == 0
    assert reports.year_report(silver).count() == 0
