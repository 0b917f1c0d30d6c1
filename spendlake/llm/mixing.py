"""Temperature mixing of sources under a token budget.

A source's weight is its token share to the power of an exponent, normalised.
The exponent is found by bisection: the largest one up to 1 whose mix reaches
the target entropy, then raised if a source would repeat more than allowed.

The weights are realised as block permutations. In each epoch the documents of
a source lie in an order given by a hash of the epoch and the document, cut
into ``BLOCKS`` blocks. A source contributes whole epochs and then the first
blocks of one more, the last of them document by document, until its tokens
reach its share of the budget. The document that passes it is drawn if that
lands closer to the share, or if the source would have no token otherwise.

Tokens are white-space separated words; null and empty texts have none and
come along in every epoch that holds their place. A null source is a source
of its own. Repeated rows are drawn each. An empty table, or one without any
token, returns an empty table. A document column named ``draw``, in any letter
case, is replaced by the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Window, functions as F

from spendlake.session import materialize

BLOCKS = 4096
STEPS = 40
TARGET_EVENNESS = 0.9
MAX_EPOCHS = 4.0


def mix_sources(
    docs: DataFrame,
    source_column: str = "source",
    text_column: str = "text",
    id_column: str = "doc_id",
    evenness: float = TARGET_EVENNESS,
    max_epochs: float = MAX_EPOCHS,
    budget: int | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """The drawn documents (columns ``keep``, default all), one row per copy,
    with ``draw`` (tokens, epoch, and place: 0 to 1 through its source's share,
    so that sorting by place mixes the sources). ``evenness`` is the target
    entropy as a share of the entropy of equal weights; ``budget`` is in
    tokens (default: as many as the documents have)."""
    kept = [docs[f"`{c}`"] for c in (docs.columns if keep is None else keep) if c.lower() != "draw"]
    tokens = F.coalesce(F.regexp_count(docs[text_column], F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")
    key = F.coalesce(F.concat(F.lit("="), docs[source_column].cast("string")), F.lit(""))
    sized = materialize(
        docs.select(key.alias("mix_source"), docs[id_column].alias("mix_id"), tokens.alias("mix_tokens")), "mix-tokens"
    )
    totals = materialize(
        sized.groupBy("mix_source").agg(F.sum("mix_tokens").alias("tokens")).where("tokens > 0"), "mix-sources"
    )
    plan = materialize(_shares(totals, evenness, max_epochs, budget), "mix-shares")
    plan = materialize(_with_last_place(sized, plan), "mix-plan")

    drawn = docs.select(F.struct(*kept).alias("mix_doc"), key.alias("mix_source"), docs[id_column].alias("mix_id"),
                        tokens.alias("mix_tokens")).join(plan, "mix_source")
    partial = _place("epochs", "mix_id") <= F.col("last_place")
    copies = F.sequence(F.lit(0), F.col("epochs"))
    chosen = F.filter(copies, lambda e: (e < F.col("epochs")) | partial)
    place = (F.col("mix_epoch") + _place("mix_epoch", "mix_id") / float(2**32)) / F.greatest("repeats", F.lit(1e-9))
    return drawn.withColumn("mix_epoch", F.explode(chosen)).select(
        "mix_doc.*",
        F.struct(F.col("mix_tokens").alias("tokens"), F.col("mix_epoch").alias("epoch"),
                 F.least(place, F.lit(1.0)).alias("place")).alias("draw"),
    )


def _place(epoch: str, document: str):
    """The document's place in the epoch's permutation, from 0 to 2^32 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.col(epoch).cast("int"), F.col(document)), 32)


def bisect(holds: Callable[[float], bool], low: float, high: float) -> float:
    """The largest value that holds, for a condition that holds up to a point."""
    if holds(high):
        return high
    for _ in range(STEPS):
        middle = (low + high) / 2
        low, high = (middle, high) if holds(middle) else (low, middle)
    return low


def _shares(totals: DataFrame, evenness: float, max_epochs: float, budget: int | None) -> DataFrame:
    """Tokens to draw from each source (quota), and how often it repeats."""
    # Sources of equal size have equal weights, so one row per size will do.
    sizes = [(float(r[0]), int(r[1])) for r in totals.groupBy("tokens").count().orderBy("tokens").collect()]
    exponent = mixing_exponent(sizes, evenness, max_epochs, budget)
    whole = sum(size * times for size, times in sizes)
    norm = sum(times * (size / whole) ** exponent for size, times in sizes)
    weight = F.pow(F.col("tokens") / F.lit(whole or 1.0), F.lit(exponent)) / F.lit(norm or 1.0)
    repeats = F.least(weight * float(whole if budget is None else budget) / F.col("tokens"), F.lit(float(max_epochs)))
    return (
        totals.withColumn("repeats", F.round(repeats, 9))
        .withColumn("epochs", F.floor("repeats").cast("int"))
        .withColumn("rest", F.floor((F.col("repeats") - F.col("epochs")) * F.col("tokens")))
    )


def mixing_exponent(
    sizes: list[tuple[float, int]], evenness: float, max_epochs: float, budget: int | None = None
) -> float:
    """The exponent for sources given as (tokens, number of such sources)."""
    whole = sum(size * times for size, times in sizes)
    if not whole:
        return 1.0
    wanted = evenness * math.log(sum(times for _, times in sizes))

    def weights(exponent: float) -> list[float]:
        powers = [(size / whole) ** exponent for size, _ in sizes]
        norm = sum(p * times for p, (_, times) in zip(powers, sizes))
        return [p / norm for p in powers]

    def even_enough(exponent: float) -> bool:
        return -sum(t * w * math.log(w) for w, (_, t) in zip(weights(exponent), sizes) if w) >= wanted - 1e-12

    def repeats_too_much(exponent: float) -> bool:
        tokens = whole if budget is None else budget
        return max(w * tokens / size for w, (size, _) in zip(weights(exponent), sizes)) > max_epochs

    exponent = bisect(even_enough, 0.0, 1.0)
    if repeats_too_much(exponent):
        low = bisect(repeats_too_much, exponent, 1.0)
        exponent = min(1.0, low + 2.0**-STEPS)
    return exponent


def _with_last_place(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds ``last_place``: how far the last, partial epoch of a source goes."""
    partial = (F.col("rest") > 0) | ((F.col("epochs") == 0) & (F.col("repeats") > 0))
    last = sized.join(plan.where(partial), "mix_source").withColumn("at", _place("epochs", "mix_id"))
    last = last.withColumn("block", F.floor(F.col("at") / (2**32 // BLOCKS)))
    blocks = last.groupBy("mix_source", "rest", "block").agg(F.sum("mix_tokens").alias("held"))
    before = F.sum("held").over(Window.partitionBy("mix_source").orderBy("block"))
    edge = (
        blocks.withColumn("upto", before).where("upto > rest").groupBy("mix_source")
        .agg(F.min("block").alias("block"),
             F.min_by(F.col("rest") - F.col("upto") + F.col("held"), "block").alias("left"))
        .select("mix_source", "block", "left")
    )
    inside = last.select("mix_source", "block", "at", "mix_tokens").join(edge, ["mix_source", "block"])
    run = F.sum("mix_tokens").over(Window.partitionBy("mix_source", "block").orderBy("at"))
    fits = F.col("upto") <= F.col("left")
    ends = inside.withColumn("upto", run).groupBy("mix_source").agg(
        F.first("left").alias("left"),
        F.max(F.when(fits, F.col("at"))).alias("inner"),
        F.coalesce(F.max(F.when(fits, F.col("upto"))), F.lit(0)).alias("held"),
        F.min(F.when(~fits, F.struct("at", "upto"))).alias("passing"),
    )
    closer = F.col("passing.upto") - F.col("left") < F.col("left") - F.col("held")
    empty = (F.col("epochs") == 0) & (F.col("left") == F.col("rest")) & (F.col("held") == 0)
    end = F.when(closer | empty, F.col("passing.at")).otherwise(F.coalesce("inner", "start"))
    start = edge.select("mix_source", (F.col("block") * (2**32 // BLOCKS) - 1).alias("start"))
    return (
        plan.join(start, "mix_source", "left").join(ends, "mix_source", "left")
        .withColumn("last_place", F.when(partial, F.coalesce(end, F.lit(2**32))).otherwise(-1))
        .select("mix_source", "epochs", "repeats", F.col("last_place").cast("long").alias("last_place"))
    )
