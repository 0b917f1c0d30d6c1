"""Silver cleaning: raw bronze rows to typed expense rows, one for one.

Cleaning never drops or deduplicates a row: a value that fails to parse
becomes null and the row is kept, so parse failures can be counted later.
The whole step is one projection, evaluated inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.config import MISSING_REMARK, SILVER_COLUMNS
from spendlake.functions.dates import parse_date
from spendlake.functions.money import cents, line_total, parse_cost, parse_quantity, quantity_as_int
from spendlake.functions.text import clean_category


def repair_header(df: DataFrame) -> DataFrame:
    """Accept the correctly spelled ``Quantity`` for the raw ``Quanitity``."""
    if "Quanitity" not in df.columns and "Quantity" in df.columns:
        return df.withColumnRenamed("Quantity", "Quanitity")
    return df


def clean_expenses(bronze: DataFrame, integer_quantity: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed, cleaned expenses in silver order.

    * category: edge spaces stripped, each word capitalised.
    * cost: '$' and ',' removed, read as decimal(18,4).
    * quantity: read as decimal(18,4); with ``integer_quantity`` it is
      truncated to a whole number first (opt-in, fractions kept by default).
    * total_cost: exact cost x quantity rounded to cents.
    * date: year, year-month or year-month-day; other forms null.
    * remarks: null becomes 'N/A'.
    * expenseid, items, vendor and lineage pass through unchanged; ``keep``
      names further input columns to carry along after the silver ones.
    """
    df = repair_header(bronze)
    cost = parse_cost("Cost")
    quantity = parse_quantity("Quanitity")
    if integer_quantity:
        quantity = quantity_as_int(quantity).cast("decimal(18,4)")
    return df.select(
        F.col("ExpenseID").alias("expenseid"),
        F.col("Items").alias("items"),
        clean_category("Category").alias("category"),
        cost.alias("cost"),
        quantity.alias("quantity"),
        line_total(cost, quantity).alias("total_cost"),
        parse_date("Date").alias("date"),
        F.coalesce(F.col("Remarks"), F.lit(MISSING_REMARK)).alias("remarks"),
        F.col("Vendor").alias("vendor"),
        "source_file",
        "report_year",
        "ingestion_timestamp",
        *keep,
    ).select(*SILVER_COLUMNS, *keep)


def out_of_year_expenses(silver: DataFrame) -> DataFrame:
    """Expenses dated outside their report's year (late claims and the like).
    A null date is never out of year."""
    return silver.where(F.col("date").isNotNull() & (F.year("date") != F.col("report_year")))


def date_offsets_by_year(silver: DataFrame) -> DataFrame:
    """Per report year: how many cleaned expenses are undated, dated in the
    report's year, dated in an earlier year (late claims) or a later year,
    with the spend of the earlier and later ones."""
    dated = F.year("date")
    year = F.col("report_year")
    return silver.groupBy("report_year").agg(
        F.count_if(F.col("date").isNull()).alias("undated_lines"),
        F.count_if(dated == year).alias("in_year_lines"),
        F.count_if(dated < year).alias("earlier_lines"),
        cents(F.sum(F.when(dated < year, F.col("total_cost")))).alias("earlier_spend"),
        F.count_if(dated > year).alias("later_lines"),
        cents(F.sum(F.when(dated > year, F.col("total_cost")))).alias("later_spend"),
    )
