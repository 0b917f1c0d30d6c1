"""Vendor names one typing slip apart.

Names are not compared pair by pair. Each name is filed under keys that it shares
with exactly those names that are one edit away: itself and itself without one
character for insertions and deletions, and the text around each position for
replacements. So the join makes no pair that is not wanted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.functions.money import cents
from spendlake.functions.text import vendor_key
from spendlake.operators.components import connected_components
from spendlake.session import materialize


def _without(name: str, i: Column) -> Column:
    """The name without the character at 0-based position ``i``."""
    return F.concat(F.substring(F.col(name), F.lit(1), i), F.substring(F.col(name), i + 2, F.length(name)))


def slips(names: DataFrame, name: str) -> DataFrame:
    """Pairs (a, b), a < b, of distinct names of which one becomes the other by
    inserting, deleting or replacing exactly one character."""
    positions = F.when(F.length(name) > 0, F.sequence(F.lit(0), F.length(name) - 1)).otherwise(F.array().cast("array<int>"))
    shorter = names.select(
        F.col(name).alias("long"), F.explode(F.array_distinct(F.transform(positions, lambda i: _without(name, i)))).alias("key")
    )
    dropped = shorter.join(names.select(F.col(name).alias("key")), "key").select("long", F.col("key").alias("other"))
    around = names.select(
        F.col(name).alias("a"),
        F.explode(F.transform(positions, lambda i: F.struct(i.alias("at"), _without(name, i).alias("rest")))).alias("key"),
    )
    replaced = around.join(around.withColumnRenamed("a", "b"), "key").where("a < b").select("a", "b")
    return dropped.select(F.least("long", "other").alias("a"), F.greatest("long", "other").alias("b")).unionByName(replaced)


def similar_vendor_names(silver: DataFrame) -> DataFrame:
    """Pairs of vendor names one slip apart, letter case and edge spaces aside, with
    the lines and spend of each."""
    vendors = (
        silver.where(F.col("vendor").isNotNull())
        .groupBy(vendor_key("vendor").alias("name"))
        .agg(F.count(F.lit(1)).alias("lines"), cents(F.sum("total_cost")).alias("spend"))
    )

    def side(which: str) -> DataFrame:
        return vendors.select(
            F.col("name").alias(f"vendor_{which}"), F.col("lines").alias(f"lines_{which}"), F.col("spend").alias(f"spend_{which}")
        )

    pairs = slips(vendors, "name").toDF("vendor_a", "vendor_b")
    return pairs.join(side("a"), "vendor_a").join(side("b"), "vendor_b").select(
        "vendor_a", "vendor_b", "lines_a", "lines_b", "spend_a", "spend_b"
    )


def supplier_master(silver: DataFrame) -> DataFrame:
    """Each vendor text with its supplier: the most used text among all those that a
    chain of single slips joins, letter case and edge spaces aside. ``supplier_spend``
    is the spend of the whole group."""
    vendors = materialize(
        silver.where(F.col("vendor").isNotNull())
        .groupBy("vendor")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("total_cost").alias("spend"))
        .withColumn("name", vendor_key("vendor")),
        "vendors",
    )
    groups = connected_components(slips(vendors.select("name").distinct(), "name").toDF("a", "b"))
    rooted = vendors.join(groups.withColumnRenamed("node", "name"), "name", "left").withColumn("root", F.coalesce("root", "name"))
    most_used = F.min_by("vendor", F.struct(-F.col("lines"), F.col("vendor")))
    suppliers = rooted.groupBy("root").agg(most_used.alias("supplier"), cents(F.sum("spend")).alias("supplier_spend"))
    return rooted.join(suppliers, "root").select(
        "vendor", "supplier", "lines", cents("spend").alias("total_spend"), "supplier_spend"
    )
