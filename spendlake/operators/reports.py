"""Gold reports built from category, vendor and month rollups.

* combined report: category measures per year, each row carrying its year's
  top category (one row per tied top category).
* per-year report: the same rows plus the spend of the vendor spelled exactly
  like the category.
* monthly JSON: each year's monthly spend as one JSON text value.

Each function accepts cleaned rows, a spend cube or shared rollups (see
``spend``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.operators.ranking import with_top_categories
from spendlake.functions.money import cents
from spendlake.operators.spend import as_partials, spend_by, spend_by_category_year

MEASURES = ["total_spend", "transaction_count", "avg_cost_per_item"]
COMBINED_COLUMNS = ["report_year", "category", *MEASURES, "top_category", "top_category_spend"]
YEAR_REPORT_COLUMNS = [
    "report_year",
    "category",
    *MEASURES,
    "total_spend_by_vendor",
    "top_category",
    "top_category_spend",
]


def combined_report(df: DataFrame) -> DataFrame:
    """Category measures per year with the year's top categories."""
    categories = spend_by_category_year(df)
    return with_top_categories(categories, ["report_year", "category", *MEASURES])


def same_name_vendor_spend(df: DataFrame) -> DataFrame:
    """For each category and year, the spend of the vendor named exactly
    like the cleaned category (case and spaces count); null when there is
    none. A null category matches nothing."""
    parts = as_partials(df)
    categories = spend_by_category_year(parts)
    return _attach_vendor_spend(categories, parts).select(
        "report_year", "category", "total_spend_by_vendor"
    )


def _attach_vendor_spend(categories: DataFrame, parts) -> DataFrame:
    vendors = spend_by(parts, ["report_year", "vendor"]).where(F.col("vendor").isNotNull()).select(
        F.col("report_year").alias("_v_year"),
        "vendor",
        F.col("total_spend").alias("total_spend_by_vendor"),
    )
    cond = (F.col("report_year") == F.col("_v_year")) & (F.col("category") == F.col("vendor"))
    return categories.join(vendors, cond, "left").drop("_v_year", "vendor")


def year_report(df: DataFrame) -> DataFrame:
    """Per-year report: category measures, same-name vendor spend and the
    year's top categories. Each row carries its own group's report_year."""
    parts = as_partials(df)
    categories = _attach_vendor_spend(spend_by_category_year(parts), parts)
    keep = ["report_year", "category", *MEASURES, "total_spend_by_vendor"]
    return with_top_categories(categories, keep).select(*YEAR_REPORT_COLUMNS)


def monthly_spend_json(df: DataFrame) -> DataFrame:
    """Each report year's monthly spend as a compact JSON array, months
    ascending with the null month first, spend with two decimals or null."""
    months = spend_by(df, ["report_year", "month"])
    entry = F.struct(F.col("month"), F.col("total_spend").alias("spend"))
    return months.groupBy("report_year").agg(
        F.to_json(F.sort_array(F.collect_list(entry)), {"ignoreNullFields": "false"}).alias(
            "monthly_spend"
        )
    )


def year_report_with_monthly_json(df: DataFrame) -> DataFrame:
    """The per-year report with the year's monthly JSON on every row."""
    parts = as_partials(df)
    return year_report(parts).join(monthly_spend_json(parts), "report_year", "left")


# Key sets each report rolls up, for computing them in one aggregation.
YEAR_REPORT_SETS = [("report_year", "category"), ("report_year", "vendor")]
YEAR_REPORT_JSON_SETS = [*YEAR_REPORT_SETS, ("report_year", "month")]

VENDOR_CONCENTRATION_SETS = [("report_year",), ("report_year", "vendor")]

# Vendor counts whose combined spend the concentration report shows.
TOP_VENDOR_COUNTS = (1, 5, 10)


def vendor_concentration(df) -> DataFrame:
    """Per report year: named vendors, total spend, and the spend held by the
    year's largest 1, 5 and 10 vendors (exact names; null vendor excluded
    from the ranking but its spend is in the total).

    Only the top vendors per year are needed, so the filter on the row
    number lets Spark keep each task's local top ones before the shuffle.
    """
    parts = as_partials(df)
    vendors = spend_by(parts, ["report_year", "vendor"]).where(F.col("vendor").isNotNull())
    largest = Window.partitionBy("report_year").orderBy(F.col("total_spend").desc_nulls_last(), F.col("vendor"))
    top = (
        vendors.withColumn("_n", F.row_number().over(largest))
        .where(F.col("_n") <= max(TOP_VENDOR_COUNTS))
        .groupBy("report_year")
        .agg(*[cents(F.sum(F.when(F.col("_n") <= k, F.col("total_spend")))).alias(f"top{k}_spend") for k in TOP_VENDOR_COUNTS])
    )
    counts = vendors.groupBy("report_year").agg(F.count(F.lit(1)).alias("vendors"))
    years = spend_by(parts, ["report_year"])
    return (
        years.join(counts, "report_year", "left")
        .join(top, "report_year", "left")
        .select(
            "report_year",
            F.coalesce("vendors", F.lit(0)).cast("bigint").alias("vendors"),
            "total_spend",
            *[f"top{k}_spend" for k in TOP_VENDOR_COUNTS],
        )
    )
