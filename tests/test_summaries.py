"""Approximate summaries within their stated error of exact answers,
header binding of text-delivered files, and header validation."""

from __future__ import annotations

import math

import pytest
from helpers import RawBuilder, utc
from pyspark.sql import functions as F

from spendlake.config import DEFAULT_LOAD_TS
from spendlake.operators import approx, quality
from spendlake.operators.cleaning import clean_expenses
from spendlake.sources.bronze import bronze_rows
from spendlake.sources.csv_text import csv_scan
from spendlake.sources.inference import infer_column_types
from spendlake.sources.raw import read_raw


@pytest.fixture(scope="module")
def odd_silver(spark, odd_dir):
    return clean_expenses(bronze_rows(read_raw(spark, odd_dir), DEFAULT_LOAD_TS)).cache()


def test_distinct_vendor_estimate_within_five_percent(odd_silver):
    exact = {r[0]: r[1] for r in odd_silver.groupBy("report_year").agg(F.countDistinct("vendor")).collect()}
    est = {r[0]: r[1] for r in approx.approx_distinct_vendors_by_year(odd_silver).collect()}
    assert est.keys() == exact.keys()
    for year, n in exact.items():
        assert abs(est[year] - n) <= 0.05 * n


def test_quantiles_within_rank_tolerance(odd_silver):
    got = {(r[0], r[1]): (r[2], r[3]) for r in approx.approx_line_total_quantiles(odd_silver).collect()}
    groups = (
        odd_silver.where(F.col("total_cost").isNotNull())
        .groupBy("report_year", "category")
        .agg(F.sort_array(F.collect_list(F.col("total_cost").cast("double"))).alias("v"))
        .collect()
    )
    assert len(groups) == len(got)
    for year, category, values in groups:
        n = len(values)
        for p, value in zip((0.5, 0.9), got[(year, category)]):
            exact = math.ceil(p * n)
            positions = [i + 1 for i, v in enumerate(values) if v == value]
            assert positions, (year, category, p)
            assert min(abs(pos - exact) for pos in positions) <= 0.01 * n + 1e-9


def test_text_files_bind_fields_by_header(spark):
    text = (
        "ExpenseID,Date,Vendor,Items,Category,Cost,Quantity,Remarks,ApprovedBy\n"
        '1,2024-01-02,"Acme, Inc",Pens,office,"$1,000.00",2,"say ""hi""",Jo\n'
        "2,2024-01-03,Bee,Ink,office,$3.00,,,\n"
    )
    missing = "Items,Cost,ExpenseID\nPaper,$2.00,9\n"
    raw = (
        RawBuilder()
        .add(1, "/x/a.csv", 2024, utc(2025, 1, 1), text, parsed=False)
        .add(2, "/x/b.csv", 2024, utc(2025, 1, 1), missing, parsed=False)
        .build(spark)
    )
    rows = {(r["file_id"], r["line_no"]): r for r in csv_scan(raw.text_lines).collect()}
    first = rows[(1, 2)]
    assert (first["Vendor"], first["Cost"], first["Quanitity"], first["Remarks"]) == (
        "Acme, Inc", "$1,000.00", "2", 'say "hi"'
    )
    assert rows[(1, 3)]["Quanitity"] is None and rows[(1, 3)]["Remarks"] is None
    other = rows[(2, 2)]
    assert (other["ExpenseID"], other["Items"], other["Cost"], other["Category"]) == ("9", "Paper", "$2.00", None)


def test_header_validation(spark):
    raw = (
        RawBuilder()
        .add(1, "/x/a.csv", 2024, utc(2025, 1, 1),
             "ExpenseID,Items,Category,Cost,Quanitity,Date,Remarks,Vendor,ApprovedBy\n1,a,b,1,1,2024,,v,x\n", False)
        .add(2, "/x/b.csv", 2024, utc(2025, 1, 1), "ExpenseID,Items,Cost,Quantity,Date,Remarks,Vendor\n", False)
        .add(3, "/x/c.csv", 2024, utc(2025, 1, 1),
             "ExpenseID,Items,Category,Cost,Quanitity,Date,Remarks,Vendor\n1,a,b,1,1,2024,,v\n2,a,b,1,1,2024,,v\n", True)
        .build(spark)
    )
    got = {r[0]: (r[1], r[2], r[3]) for r in quality.validate_report_headers(raw.files, raw.lines, raw.text_lines).collect()}
    assert got == {1: (True, ["ApprovedBy"], 1), 2: (False, [], 0), 3: (True, [], 2)}


def test_type_inference(spark):
    text = "ExpenseID,Items,Category,Cost,Quanitity,Date,Remarks,Vendor\n"
    text += "1,a,b,1.5,2,2024-01-02,,v\n2,c,d,2,3,2024-01-03 10:00:00,,w\n"
    raw = RawBuilder().add(1, "/x/a.csv", 2024, utc(2025, 1, 1), text, parsed=True).build(spark)
    lines = raw.lines
    types = {r["column_name"]: r["inferred_type"] for r in infer_column_types(lines).collect()}
    assert types == {
        "ExpenseID": "int", "Items": "string", "Category": "string", "Cost": "double", "Quanitity": "int",
        "Date": "timestamp", "Remarks": "string", "Vendor": "string",
    }
