"""Approximate summaries: distinct vendors and line-total percentiles.

Both use Spark's mergeable sketches (HyperLogLog++ and the Greenwald-Khanna
quantile summary), which aggregate partially per task and merge, so their
memory is fixed per group however many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch: 1%, so a 5%
# error would be a five-sigma event.
DISTINCT_RSD = 0.01

# Quantile accuracy: the rank error is at most n / accuracy, here 0.1% of a
# group's rows.
QUANTILE_ACCURACY = 1000


def approx_distinct_vendors_by_year(silver: DataFrame) -> DataFrame:
    """Estimated distinct non-null vendor texts per report year."""
    return silver.groupBy("report_year").agg(
        F.approx_count_distinct("vendor", DISTINCT_RSD).cast("double").alias("distinct_vendors_est")
    )


def approx_line_total_quantiles(silver: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of line totals per report
    year and category, for groups with at least one line total."""
    q = F.percentile_approx("total_cost", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        silver.where(F.col("total_cost").isNotNull())
        .groupBy("report_year", "category")
        .agg(q.alias("_q"))
        .select(
            "report_year",
            "category",
            F.col("_q")[0].cast("double").alias("median_total"),
            F.col("_q")[1].cast("double").alias("p90_total"),
        )
    )
