"""Single-value rules of the cleaning functions and the CSV splitter."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendlake.functions.dates import month_key, parse_date
from spendlake.functions.money import line_total, mean_in_cents, parse_cost, parse_quantity, quantity_as_int
from spendlake.functions.text import clean_category, csv_fields, file_name, vendor_key

D = Decimal


def apply(spark, fn, values, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_cost_reads_prices(spark):
    got = apply(spark, parse_cost, [" 12.5 ", "1e3", "1.23456", "$1,200.50", "-$4.25", "1,50", "$0.1450", "+5"])
    assert got == [D("12.5"), D("1000"), D("1.2346"), D("1200.5"), D("-4.25"), D("150"), D("0.145"), D("5")]


def test_cost_rejects_junk(spark):
    junk = ["NaN", "(5.00)", "€5.00", "abc", "$", "12.5.1", "", "N/A", "1e400", "\t5", "5\n", None]
    assert apply(spark, parse_cost, junk) == [None] * len(junk)


def test_cost_rounds_half_away_from_zero(spark):
    assert apply(spark, parse_cost, ["0.00005", "-0.00005", "2.00004"]) == [D("0.0001"), D("-0.0001"), D("2.0000")]


def test_quantity(spark):
    assert apply(spark, parse_quantity, ["2.5", " 2", "-1", "0", "3 pcs", "1,5"]) == [
        D("2.5"), D("2"), D("-1"), D("0"), None, None
    ]
    as_int = apply(spark, lambda c: quantity_as_int(parse_quantity(c)), ["2.5", "-1.9", "3", "99999999999"])
    assert as_int == [2, -1, 3, None]


def test_dates(spark):
    got = apply(spark, parse_date, ["2024-1-5", "2024", "2024-03-05 10:37:00", "2024-03", "2024-03-05T10:00", "2024 x"])
    assert got == [date(2024, 1, 5), date(2024, 1, 1), date(2024, 3, 5), date(2024, 3, 1), date(2024, 3, 5),
                   date(2024, 1, 1)]
    bad = ["2024-02-30", "1/15/2024", "15.01.2024", " 2024-01-05", "+2024-01-01", "20240-01-01", "2024-1-5x",
           "2024-001-05", "", None]
    assert apply(spark, parse_date, bad) == [None] * len(bad)


def test_month_key(spark):
    assert apply(spark, month_key, [date(2023, 12, 30), None], "date") == ["2023-12", None]


def test_category(spark):
    raw = ["oFFICE supplies", "IT", "food/drink e-bike", "\tfood ", "  office supplies ", "ÉVÉNEMENTS", " ",
           "Car Hire ", None]
    assert apply(spark, clean_category, raw) == [
        "Office Supplies", "It", "Food/drink E-bike", "\tfood", "Office Supplies", "Événements", "",
        "Car Hire ", None,
    ]


def test_category_cleaning_is_idempotent(spark):
    raw = ["oFFICE supplies", "\tfood ", "ÉVÉNEMENTS", "a  b"]
    once = apply(spark, clean_category, raw)
    assert apply(spark, clean_category, once) == once


def test_line_total_is_exact(spark):
    df = spark.createDataFrame([("0.145", "3"), ("0.075", "3"), ("-4.25", "2"), (None, "2")], "c string, q string")
    got = [r[0] for r in df.select(line_total(parse_cost("c"), parse_quantity("q"))).collect()]
    assert got == [D("0.44"), D("0.23"), D("-8.50"), None]


def test_mean_in_cents_rounds_exactly(spark):
    df = spark.createDataFrame(
        [(D("0.0150"), 1), (D("-0.0150"), 1), (D("1.0000"), 3), (D("0.0000"), 0), (D("2.0050"), 2)],
        "s decimal(28,4), n bigint",
    )
    got = [r[0] for r in df.select(mean_in_cents("s", "n")).collect()]
    assert got == [D("0.02"), D("-0.02"), D("0.33"), None, D("1.00")]


@pytest.mark.parametrize(
    "line,fields",
    [
        ('1,"say ""hi"", ok",x', ["1", 'say "hi", ok', "x"]),
        (",,b", [None, None, "b"]),
        ("a,", ["a", None]),
        ('1,"",3', ["1", "", "3"]),
        ('x," padded ",y', ["x", " padded ", "y"]),
        (' 2,ab"c', [" 2", 'ab"c']),
    ],
)
def test_csv_fields(spark, line, fields):
    assert apply(spark, csv_fields, [line])[0] == fields


def test_file_name_and_vendor_key(spark):
    assert apply(spark, file_name, ["/a/b/ExpenseReport_2019 (1).csv", "/u/a+b c.CSV", "plain.csv"]) == [
        "ExpenseReport_2019 (1).csv", "a+b c.CSV", "plain.csv"
    ]
    assert apply(spark, vendor_key, [" ACME ", "Acme", "ÅSA"]) == ["acme", "acme", "åsa"]
