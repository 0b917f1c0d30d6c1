"""The range-based overall rank equals a plain rank on tables with many
ties, nulls and skewed values."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spendlake.operators.ranking import global_spend_rank


@pytest.mark.parametrize("seed,ranges", [(1, 64), (2, 4), (3, 1), (4, 200)])
def test_matches_plain_rank(spark, seed, ranges):
    rng = random.Random(seed)
    values = [None, None, Decimal("0.00"), Decimal("-5.00")]
    values += [Decimal(rng.choice([1, 2, 2, 3, 1000, 1000, 1000])) + Decimal("0.25") for _ in range(300)]
    values += [Decimal(rng.randint(-50, 50)) / 4 for _ in range(200)]
    rows = [(f"c{i}", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "category string, total_spend decimal(38,2)")
    got = {r["category"]: r["spend_rank"] for r in global_spend_rank(df, ranges).collect()}
    want_df = df.select("category", F.rank().over(Window.orderBy(F.col("total_spend").desc_nulls_last())).alias("r"))
    want = {r["category"]: r["r"] for r in want_df.collect()}
    assert got == want


def test_all_null_totals_tie_at_one(spark):
    df = spark.createDataFrame([("a", None), ("b", None)], "category string, total_spend decimal(38,2)")
    assert sorted(r["spend_rank"] for r in global_spend_rank(df).collect()) == [1, 1]
