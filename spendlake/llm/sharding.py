"""Shards documents by extendible hashing, so that every shard fits a byte limit.

A shard is a prefix of the bits of a 64-bit hash of the document's key. The
directory starts with one shard for everything; only shards over the limit are
split on their next bit, so hot regions get longer prefixes and others stay
whole. Byte counts are summed once per fine cell of the hash range and all
splits are decided on those sums; cells that are still too large are counted
again on more bits. Rows of one key cannot be told apart by its hash: if they
exceed the limit alone, they are cut by running totals of their bytes.

The work is expressed with built-in functions only. A row's bytes are those of
its text in UTF-8 (null: 0) plus ``ROW_BYTES``. A single row above the limit is
a shard above the limit. Null keys are one key. An empty table returns an empty
table. A document column named ``shard``, in any letter case, is replaced by the
result.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F

from spendlake.session import materialize

ROW_BYTES = 64
SHARD_BYTES = 16 << 20
SPARE_BITS = 4
STEP_BITS = 8
ALL_BITS = 60
# Shards' worth of bytes of one key that one task cuts up.
SHARDS_PER_LANE = 16


def assign_shards(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_bytes: int = SHARD_BYTES,
    keep: list[str] | None = None,
) -> DataFrame:
    """The documents (columns ``keep``, default all) with ``shard``: the bits
    of the shard's prefix, then ``-`` and numbers where one key needs several
    parts. A table that fits one shard has the shard ``*``."""
    kept = [docs[f"`{c}`"] for c in (docs.columns if keep is None else keep) if c.lower() != "shard"]
    key = F.xxhash64(docs[id_column])
    size = F.coalesce(F.octet_length(docs[text_column]), F.lit(0)).cast("long") + ROW_BYTES
    sized = materialize(docs.select(key.alias("shard_key"), size.alias("bytes")), "shard-sizes")
    total = sized.agg(F.sum("bytes")).first()[0] or 0
    if total <= max_bytes:
        return docs.select(*kept, F.lit("*").alias("shard"))

    found = docs.select(
        F.struct(*kept).alias("shard_doc"), key.alias("shard_key"), size.alias("shard_bytes"),
        F.monotonically_increasing_id().alias("shard_row"), F.lit(None).cast("string").alias("shard"),
        F.lit(0).cast("long").alias("shard_lanes"),
    )
    above, bits, cut = 0, math.ceil(math.log2(total / max_bytes)) + SPARE_BITS, False
    while True:
        bits = min(bits, ALL_BITS)
        directory = materialize(_split(sized, above, bits, max_bytes), "shard-directory")
        cell = F.shiftrightunsigned("shard_key", 64 - bits)
        found = (
            found.withColumn("shard_cell", cell).join(directory, "shard_cell", "left")
            .withColumn("shard", F.coalesce("shard", "shard_bits"))
            .withColumn("shard_lanes", F.greatest("shard_lanes", "lanes"))
            .drop("shard_cell", "shard_bits", "lanes")
        )
        cut = cut or not directory.where("lanes > 0").isEmpty()
        crowded = directory.where("shard_bits is null").select("shard_cell")
        if crowded.isEmpty():
            break
        sized = materialize(
            sized.withColumn("shard_cell", cell).join(crowded, "shard_cell").select("shard_key", "bytes"), "shard-sizes"
        )
        above, bits = bits, bits + STEP_BITS
    if cut:
        whole = found.where("shard_lanes = 0").select("shard_doc", "shard")
        found = whole.unionByName(_cut_keys(found.where("shard_lanes > 0"), max_bytes))
    return found.select("shard_doc.*", "shard")


def _cut_keys(rows: DataFrame, max_bytes: int) -> DataFrame:
    """Cut the rows of keys over the limit. Rows are dealt over lanes, and a new part
    begins whenever a lane's running total passes another half of the limit, so a
    part and the row that ends it fit the limit. Rows above half of it stand alone."""
    half = max_bytes // 2
    small = F.when(F.col("shard_bytes") <= half, F.col("shard_bytes")).otherwise(0)
    lane = F.pmod(F.xxhash64("shard_row"), "shard_lanes")
    before = F.sum(small).over(Window.partitionBy("shard", "shard_lane").orderBy("shard_row")) - small
    part = F.concat_ws("-", "shard", "shard_lane", F.floor(before / max(half, 1)))
    alone = F.concat_ws("-", "shard", "shard_lane", F.lit("row"), "shard_row")
    return rows.withColumn("shard_lane", lane).select(
        "shard_doc", F.when(F.col("shard_bytes") <= half, part).otherwise(alone).alias("shard")
    )


def _split(sized: DataFrame, above: int, bits: int, max_bytes: int) -> DataFrame:
    """The directory for hash prefixes longer than ``above`` and up to
    ``bits``: per cell of ``bits`` bits the shard it falls into, which is the
    shortest prefix within the limit. ``shard_bits`` is null for cells that
    need more bits; ``lanes`` is above 0 for a key that no bits can split."""
    cells = materialize(
        sized.groupBy(F.shiftrightunsigned("shard_key", 64 - bits).alias("shard_cell")).agg(
            F.sum("bytes").alias("bytes"), (F.min("shard_key") == F.max("shard_key")).alias("one_key")
        ),
        "shard-cells",
    )
    depths = F.sequence(F.lit(above + 1 if above else 0), F.lit(bits))
    levels = cells.withColumn("depth", F.explode(depths)).withColumn(
        "prefix", F.expr(f"shiftrightunsigned(shard_cell, {bits} - depth)")
    )
    fitting = levels.groupBy("depth", "prefix").agg(F.sum("bytes").alias("held")).where(F.col("held") <= max_bytes)
    shards = levels.join(fitting, ["depth", "prefix"]).groupBy("shard_cell").agg(F.min("depth").alias("depth"))
    final = F.col("one_key") | F.lit(bits >= ALL_BITS)
    depth = F.coalesce("depth", F.when(final, F.lit(bits)))
    return cells.join(shards, "shard_cell", "left").select(
        "shard_cell",
        F.lpad(F.bin(F.expr(f"shiftrightunsigned(shard_cell, {bits} - coalesce(depth, {bits}))")),
               depth, F.lit("0")).alias("shard_bits"),
        F.when(F.col("depth").isNull() & final, F.ceil(F.col("bytes") / (SHARDS_PER_LANE * max_bytes)))
        .otherwise(0).alias("lanes"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to its own folder of Parquet files under ``path``."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
