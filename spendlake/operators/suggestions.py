"""Category suggestions for a year's expenses, learned from earlier reports.

An expense whose items text was filed before gets the category it was filed under
most often. Others are classified by the words of their items and by their vendor
(naive Bayes): the model is a table of how often each word went with each category,
so fitting is one aggregation and classifying is one join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SMOOTHING = 0.1


def _words() -> Column:
    """Distinct lower-case words of ``items``, and the vendor marked as one."""
    words = F.filter(F.split(F.lower(F.coalesce("items", F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    vendor = F.when(F.col("vendor").isNotNull(), F.array(F.concat(F.lit("vendor:"), F.lower(F.trim("vendor")))))
    return F.array_distinct(F.concat(words, F.coalesce(vendor, F.array().cast("array<string>"))))


def _most_frequent(category: str = "category", times: str = "n") -> Column:
    """The category with the largest count, the first by code point among equals."""
    return F.min_by(category, F.struct(-F.col(times), F.col(category)))


def suggest_categories(silver: DataFrame, year: int) -> DataFrame:
    """One row per distinct items and vendor of the year: lines without a category,
    and the suggested one. The year's own categories teach nothing. Without any
    earlier category the suggestion is null."""
    given = F.col("category").isNotNull() & (F.col("category") != "")
    wanted = silver.where(F.col("report_year") == int(year)).groupBy("items", "vendor").agg(
        F.count_if(~given).alias("missing_lines")
    )
    taught = silver.where((F.col("report_year") < int(year)) & given).groupBy("items", "vendor", "category").agg(
        F.count(F.lit(1)).alias("n")
    )
    by_text = taught.where("items is not null").groupBy("items", "category").agg(F.sum("n").alias("n")).groupBy("items").agg(
        _most_frequent().alias("filed")
    )
    overall = taught.groupBy("category").agg(F.sum("n").alias("n")).agg(_most_frequent().alias("usual"))

    key = F.md5(F.to_json(F.struct("items", "vendor"), {"ignoreNullFields": "false"}).cast("binary"))
    rows = wanted.join(by_text, "items", "left").withColumn("key", key)
    words_of = rows.where("filed is null").select("key", F.explode(_words()).alias("word"))
    learned = taught.select("category", "n", F.explode(_words()).alias("word"))
    together = learned.groupBy("word", "category").agg(F.sum("n").alias("n"))
    classes = learned.groupBy("category").agg(F.sum("n").alias("words"))
    # log P(category) + sum of log P(word | category); words never seen with a category
    # add the same smoothed amount, so only pairs that were seen are joined.
    length = words_of.groupBy("key").agg(F.count("*").alias("length"))
    evidence = words_of.join(together, "word").groupBy("key", "category").agg(
        F.sum(F.log1p(F.col("n") / SMOOTHING)).alias("evidence")
    )
    score = F.log("words") + F.col("evidence") - F.col("length") * F.log(F.col("words") / SMOOTHING + 1000)
    guessed = evidence.join(classes, "category").join(length, "key").groupBy("key").agg(
        F.min_by("category", F.struct(-F.round(score, 9), F.col("category"))).alias("guessed")
    )
    return rows.join(guessed, "key", "left").select(
        "items", "vendor", "missing_lines", F.coalesce("filed", "guessed", overall.scalar()).alias("suggested_category")
    )
