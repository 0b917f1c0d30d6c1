"""URL filter: allow and block rules, and a model for the URLs without one.

A rule names a host and the start of a path (``example.com/en/``; ``com/`` is a
whole top-level domain). It fits the host and all its subdomains; the longest
fitting rule decides. Other URLs are judged by a logistic regression on hashed
character n-grams of host and path, trained from a small labelled URL table.

The host runs from after the first ``://`` up to ``/``, ``?``, ``#`` or the end,
A-Z lower-cased; the path from there up to ``?``, ``#`` or the end. A null URL or
one without ``://`` has neither, fits no rule and is allowed. Repeated rows are
judged each; an empty table returns an empty table; result columns replace
columns of the same name. A training table with one class only makes every
unruled URL that class.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
NGRAMS = (3, 4, 5)
BUCKETS = 1 << 16
BLOCK_FROM = 0.5


def host_of(url: Column) -> Column:
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The fitting rule with the longest text as struct<rule, verdict>, or null."""
    choice = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        choice = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(choice)
    return choice


def ngrams(host: Column, path: Column) -> Column:
    """All character n-grams of host and path, each marked with its part."""

    def grams(mark: str, text: Column) -> Column:
        whole = F.concat(F.lit("^"), text, F.lit("$"))
        return F.flatten(F.array(*[
            F.transform(
                F.sequence(F.lit(1), F.greatest(F.length(whole) - n + 1, F.lit(1))),
                lambda i, n=n: F.concat(F.lit(mark), F.substring(whole, i, F.lit(n))),
            )
            for n in NGRAMS
        ]))

    return F.concat(grams("h", host), grams("p", path))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The labelled URL table that comes with the library: url, label (1: block)."""
    rows = [line.split("\t") for line in Path(__file__).with_name("labelled_urls.tsv").read_text().splitlines()[1:]]
    return spark.createDataFrame([(url, float(label == "block")) for label, url in rows], "url string, label double").coalesce(1)


def train(labelled: DataFrame) -> PipelineModel:
    """Fit the n-gram model on rows of url and label (1: block)."""
    features = HashingTF(inputCol="url_grams", outputCol="url_features", numFeatures=BUCKETS, binary=True)
    regression = LogisticRegression(
        featuresCol="url_features", labelCol="label", probabilityCol="url_odds", predictionCol="url_guess",
        rawPredictionCol="url_raw", regParam=0.01, maxIter=50, standardization=False,
    )
    rows = labelled.select("label", ngrams(host_of(F.col("url")), path_of(F.col("url"))).alias("url_grams"))
    return Pipeline(stages=[features, regression]).fit(rows)


def filter_urls(
    pages: DataFrame, model: PipelineModel, url_column: str = "url", rules=RULES, keep: list[str] | None = None
) -> DataFrame:
    """The pages (columns ``keep``, default all) with ``host``, ``path``, ``rule``
    (null without one), ``verdict`` (allow or block) and ``block_score``, the
    model's probability of a block."""
    new = ("host", "path", "rule", "verdict", "block_score")
    kept = [c for c in (pages.columns if keep is None else keep) if c.lower() not in new]
    host, path = F.col("url_parts.host"), F.col("url_parts.path")
    parts = F.struct(host_of(pages[url_column]).alias("host"), path_of(pages[url_column]).alias("path"))
    rows = pages.select(F.struct(*[pages[f"`{c}`"] for c in kept]).alias("url_row"), parts.alias("url_parts")).select(
        "*", longest_rule(host, path, rules).alias("url_rule"), ngrams(host, path).alias("url_grams")
    )
    score = F.element_at(vector_to_array("url_odds"), -1)
    guess = F.when((score >= BLOCK_FROM) & (host != ""), "block").otherwise("allow")
    return model.transform(rows).select(
        "url_row.*", host.alias("host"), path.alias("path"), F.col("url_rule.rule").alias("rule"),
        F.coalesce("url_rule.verdict", guess).alias("verdict"), score.alias("block_score"),
    )
