"""The training-data operators over whole tables, each a function of
(spark, folder), where the folder holds the tables as Parquet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from spendlake.llm import (
    decontaminate, licenses, middle_filling, mixing, quality, set_join, sharding, url_filter,
    vector_graph, warc,
)
from spendlake.session import materialize, scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _remainder(column: str, divisor: int) -> Column:
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels of three quarters of
    them (``held_out`` marks the others)."""
    held_out = F.coalesce(_remainder("doc_id", 4) == 2, F.lit(False))
    described = materialize(
        quality.with_statistics(_table(spark, folder, "documents"), keep=["doc_id"]), "quality-statistics"
    )
    labels = _table(spark, folder, "labels").select("doc_id", "quality")
    model = quality.fit(described.where(~held_out).join(labels, "doc_id"), "quality")
    scored = quality.score_statistics(described, model, keep=["doc_id"])
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= quality.ACCEPT).cast("int").alias("predicted")
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    found = licenses.scan_licenses(_table(spark, folder, "documents"), keep=["doc_id"])
    places = F.col("licence.base_places")
    return found.select(
        "doc_id",
        F.col("licence.n_words").alias("n_words"),
        F.size(places).cast("long").alias("n_base"),
        F.get(places, F.lit(0)).cast("long").alias("first_word"),
        F.get(places, F.size(places) - 1).cast("long").alias("last_word"),
        F.array_join("licence.base_labels", ",").alias("base_labels"),
        F.array_join("licence.labels", ",").alias("labels"),
        F.col("licence.score").alias("score"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark windows of ten words in every document."""
    marked = decontaminate.mark_contamination(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark"), keep=["doc_id"]
    )
    items = F.col("contamination.items")
    listed = F.array_join(F.array_sort(F.transform(items, lambda i: i.cast("string"))), ",")
    return marked.select(
        "doc_id",
        F.col("contamination.n_words").alias("n_words"),
        F.col("contamination.n_hit").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(listed.cast("binary"), 256).alias("items_sha256"),
        (F.col("contamination.n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents drawn for a more even mix of sources, one row per copy."""
    drawn = mixing.mix_sources(_table(spark, folder, "documents"), keep=["doc_id", "source"])
    return drawn.select("doc_id", "source", "draw.tokens", "draw.epoch", "draw.place")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or else by the model."""
    model = url_filter.train(url_filter.labelled_urls(spark))
    judged = url_filter.filter_urls(_table(spark, folder, "pages"), model, keep=["page_id"])
    return judged.select("page_id", "host", "path", "rule", "verdict", "block_score")


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives and list the records read back."""
    records = warc.with_revisits(_table(spark, folder, "pages"))
    files = materialize(warc.write_archives(warc.in_chunks(records), scratch_path(spark, "warc")), "warc-files")
    return warc.read_archives(files).where("last").select(
        F.col("record_id").alias("page_id"),
        F.col("bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    return sharding.assign_shards(_table(spark, folder, "documents"), keep=["doc_id"])


def near_duplicate_links(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents by links of shingle sets."""
    return set_join.shingle_links(_table(spark, folder, "documents"))


def middle_filling_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training: its form, the
    digest of the output and that of the text restored from it."""
    documents = _table(spark, folder, "documents")
    found = middle_filling.digests(middle_filling.arranged_pieces(documents))
    return found.withColumn("doc_id", F.col("doc_id").cast(documents.schema["doc_id"].dataType)).withColumnRenamed(
        "n_units", "n"
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings by links of a cosine of 0.95 or more; the first vector
    of each group is kept."""
    found = vector_graph.near_duplicates(_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
