"""Ranking categories by spend and picking the top ones, ties kept.

Ranks use the total already rounded to cents, descending with null totals
last; tied totals share a rank and the next rank skips. Ranking always runs
on aggregated category totals (one row per category and year), never on
expense rows. Per-year ranks partition the window by year; the overall rank
has no key to partition by, so it is computed over value ranges instead of
in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.session import materialize


def _by_spend(*partition: str):
    return Window.partitionBy(*partition).orderBy(F.col("total_spend").desc_nulls_last())


def category_rank_by_year(category_totals: DataFrame) -> DataFrame:
    """Rank of each category within its report year."""
    return category_totals.select(
        "report_year",
        "category",
        "total_spend",
        F.rank().over(_by_spend("report_year")).alias("spend_rank"),
    )


# Value ranges used to rank a table with no partition key without moving
# it into a single task.
RANK_RANGES = 64


def global_spend_rank(totals: DataFrame, ranges: int = RANK_RANGES) -> DataFrame:
    """Add ``spend_rank`` over all rows (total_spend descending, nulls
    last, ties sharing a rank), computed in parallel.

    The totals are first materialized (they are one row per group), then
    cut into value ranges at approximate quantiles; the range of every row
    is written once, so both uses of it agree. Equal totals
    always fall in the same range, so a row's rank is the number of rows in
    higher ranges plus its rank within its range. Only the per-range counts
    (at most ``ranges`` + 1 rows) are gathered in one place.
    """
    totals = materialize(totals)
    value = F.col("total_spend")
    if ranges > 1:
        probs = [i / ranges for i in range(1, ranges)]
        cuts = totals.agg(F.percentile_approx("total_spend", probs, 10000)).scalar()
        below = F.coalesce(F.size(F.filter(F.col("_cuts"), lambda c: c < value)), F.lit(0))
    else:
        cuts = F.lit(None)
        below = F.lit(0)
    # The cut points of an approximate quantile depend on the order in which
    # partial sketches merge, so ranges are assigned once and written before
    # their two uses (the per-range counts and the ranked rows).
    ranged = materialize(
        totals.withColumn("_cuts", cuts)
        .withColumn("_range", F.when(value.isNull(), F.lit(-1)).otherwise(below))
        .drop("_cuts"),
        "ranged",
    )
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    # Ranges in descending order of value; the null range (-1) comes last.
    before = Window.orderBy(F.col("_range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = F.rank().over(Window.partitionBy("_range").orderBy(value.desc_nulls_last()))
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .withColumn("spend_rank", (F.col("_offset") + within).cast("int"))
        .drop("_range", "_offset")
    )


def category_rank_overall(category_totals: DataFrame) -> DataFrame:
    """Rank of each category among all categories (one row per category)."""
    return global_spend_rank(category_totals.select("category", "total_spend")).select(
        "category", "total_spend", "spend_rank"
    )


def top_category_by_year(category_totals: DataFrame) -> DataFrame:
    """Each report year's top categories: every category whose total equals
    the year's largest, or every category when all totals are null."""
    return (
        category_rank_by_year(category_totals)
        .where(F.col("spend_rank") == 1)
        .select(
            "report_year",
            F.col("category").alias("top_category"),
            F.col("total_spend").alias("top_category_spend"),
        )
    )


def top_category_overall(category_totals: DataFrame) -> DataFrame:
    """The top categories over all years, ties kept.

    The largest total is a one-row scalar subquery over the materialized
    totals, so the filter needs no window over all categories.
    """
    category_totals = materialize(category_totals)
    best = category_totals.agg(F.max("total_spend")).scalar()
    is_top = (F.col("total_spend") == best) | best.isNull()
    return category_totals.where(is_top).select(
        F.col("category").alias("top_category"),
        F.col("total_spend").alias("top_category_spend"),
    )


def with_top_categories(category_totals: DataFrame, keep: list[str]) -> DataFrame:
    """Repeat each category row once per top category of its year.

    The year's top categories are gathered by a window over the year's
    category rows (no join), then expanded with ``inline``.
    """
    year = Window.partitionBy("report_year")
    best = category_totals.withColumn("_best", F.max("total_spend").over(year))
    is_top = (F.col("total_spend") == F.col("_best")) | F.col("_best").isNull()
    top = F.struct(
        F.col("category").alias("top_category"),
        F.col("total_spend").alias("top_category_spend"),
    )
    listed = best.withColumn("_tops", F.collect_list(F.when(is_top, top)).over(year))
    return listed.select(*keep, F.inline("_tops"))
