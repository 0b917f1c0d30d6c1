"""Monetary unit sampling: expenses drawn in proportion to their amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlake.config import SPEND_TYPE
from spendlake.session import materialize

SAMPLE_ORDER = ["file_id", "expenseid", "items", "category", "vendor", "date", "total_cost"]


def audit_sample(expenses: DataFrame, interval: Decimal, start: Decimal) -> DataFrame:
    """The expenses that cover a point when the amounts of a report year are laid end to
    end and points lie at ``start`` and every ``interval`` from there; ``hits`` is the
    number of points covered. Takes silver rows with ``file_id``; amounts of zero and
    below take no part.

    The rows are dealt into sorted ranges, so that a range needs only the sum of the
    ranges before it and no task holds a whole year. Finding the ranges reads the rows one
    more time, so they are written first and not cleaned twice.
    """
    interval, start = Decimal(interval), Decimal(start)
    if not 0 < start <= interval:
        raise ValueError(f"start must be above 0 and at most the interval: {start}, {interval}")
    rows = materialize(expenses.where("total_cost > 0").select("report_year", *SAMPLE_ORDER), "audit-expenses")
    rows = materialize(
        rows.repartitionByRange("report_year", *SAMPLE_ORDER).withColumn("range", F.spark_partition_id()), "audit-ranges"
    )
    earlier = Window.partitionBy("report_year").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("report_year", "range").agg(F.sum("total_cost").alias("held")).select(
        "report_year", "range", F.coalesce(F.sum("held").over(earlier), F.lit(0)).cast(SPEND_TYPE).alias("below")
    )
    within = Window.partitionBy("report_year", "range").orderBy(*SAMPLE_ORDER).rowsBetween(Window.unboundedPreceding, 0)

    def points_up_to(amount: Column) -> Column:
        past = (amount - F.lit(start)).cast(SPEND_TYPE)
        return F.when(past < 0, F.lit(0)).otherwise(F.call_function("div", past, F.lit(interval)) + 1).cast("bigint")

    upto = F.col("below") + F.col("run")
    return (
        rows.withColumn("run", F.sum("total_cost").over(within)).join(ranges, ["report_year", "range"])
        .withColumn("hits", points_up_to(upto) - points_up_to(upto - F.col("total_cost")))
        .where("hits > 0")
        .select("report_year", "file_id", "expenseid", "items", "category", "vendor", "date", "total_cost", "hits")
    )
