"""From raw documents to training shards.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with
the columns of ``documents``; the last one adds the shard. Between stages the
documents are written once and read again, so a lost executor costs one stage
at most.

1. quality: documents that the quality discriminant rejects go.
2. near duplicates: of each group of linked documents the smallest id stays.
3. decontamination: documents with a benchmark passage go.
4. source mix: documents are drawn by source for a more even mix; a document of
   a small source may be drawn more than once.
5. shards: every row gets the shard that it is to be stored in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from spendlake.llm import decontaminate, mixing, quality, set_join, sharding
from spendlake.session import materialize


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    model = quality.fit(quality.with_statistics(docs, keep=["doc_id"]).join(labels, "doc_id"), "quality")
    scored = quality.score(docs.withColumnRenamed("score", "own_score"), model)
    accepted = scored.where((F.col("score") >= quality.ACCEPT) | F.lit(model is None)).drop("score")
    return accepted.withColumnRenamed("own_score", "score")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return set_join.keep_one_per_group(docs, set_join.shingle_links(docs))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontaminate.clean_documents(decontaminate.mark_contamination(docs, benchmark))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.mix_sources(docs).drop("draw")


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return sharding.assign_shards(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
