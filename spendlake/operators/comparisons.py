"""Comparisons between report years and between reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def category_spend_change(by_year: DataFrame) -> DataFrame:
    """Each category's spend beside that of the report year before, for years
    whose preceding year has rows too. ``by_year`` has one row per report year
    and category (null its own group) with its total_spend."""
    spend = by_year.select("report_year", "category", "total_spend")
    years = spend.select("report_year").distinct()
    compared = years.join(years.select((F.col("report_year") + 1).alias("report_year")), "report_year", "left_semi")
    # Every row counts for its own year and as the previous one of the next.
    unknown = F.lit(None).cast("decimal(38,2)")
    sides = spend.select("report_year", "category", "total_spend", unknown.alias("previous"))
    before = spend.select(
        (F.col("report_year") + 1).alias("report_year"), "category", unknown.alias("total_spend"),
        F.col("total_spend").alias("previous"),
    )
    both = sides.unionByName(before).join(compared, "report_year", "left_semi").groupBy("report_year", "category").agg(
        F.max("total_spend").alias("total_spend"), F.max("previous").alias("previous_spend")
    )
    zero = F.lit(0).cast("decimal(38,2)")
    change = F.coalesce("total_spend", zero) - F.coalesce("previous_spend", zero)
    # Whole numbers throughout, so that the result is rounded once, half away from zero.
    amount = F.abs(change * 100).cast("decimal(30,0)")
    base = F.abs(F.col("previous_spend") * 100).cast("decimal(30,0)")
    parts = both.withColumn("change", change).withColumn("amount", amount).withColumn("base", F.nullif(base, F.lit(0)))
    share = F.expr("sign(change) * ((20000 * amount + base) div (2 * base)) / 100")
    return parts.select(
        F.col("report_year").cast("int").alias("report_year"),
        "category", "total_spend", "previous_spend",
        F.col("change").cast("decimal(38,2)").alias("change"),
        share.cast("decimal(38,2)").alias("change_pct"),
    )


def double_claims(expenses: DataFrame) -> DataFrame:
    """Vendor, date and amount that occur in at least two landings, with those
    landings and the number of lines. ``expenses`` has file_id, vendor, date and
    total_cost."""
    keys = ["vendor", "date", "total_cost"]
    per_landing = expenses.dropna(subset=keys).groupBy(*keys, "file_id").agg(F.count(F.lit(1)).alias("lines"))
    return (
        per_landing.groupBy(*keys)
        .agg(F.sort_array(F.collect_list("file_id")).alias("file_ids"), F.sum("lines").alias("lines"))
        .where(F.size("file_ids") > 1)
    )
