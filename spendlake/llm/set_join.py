"""Exact Jaccard join of documents on their word shingles.

Two documents link when their shingle sets overlap by the threshold share of
their union. The result is the components of the links: copies are not expanded into
pairs, so a group of thousands of copies costs a row for each of them.

1. Documents with equal sets are one node, named by a hash of the set.
2. Each set is indexed under its prefix: the first tokens of an order with frequent
   shingles last. Linked sets share a token of their prefixes. An entry is skipped if no
   other one in its list has a size and position that it could link with.
3. Each list is headed by the set that most others are close to. Sets with a list of
   the same head form a group; as copies and versions of a text share the head of nearly
   all their lists, a set is in few groups, and linked sets are in a common one.
4. In each group, sets are first compared by parity bits, which bound how much two sets
   differ; those that can link with no other one leave the group.
5. Each group's whole sets are brought together once. There a set's overlaps with all
   others are derived from those of a similar set that was answered before: only lists
   of the shingles in which the two differ are read. Sets that are in the component of
   the group's head already need no answer.
6. A group with many shingles is dealt into parts, and each pair of parts is a task.
   Tasks return links that join components, at most one for each set.

Nulls and texts without words have no shingles and link with nothing. A row without an
id has the component of an equal text, but joins no other ones. Repeated rows each return
one row. An empty table returns an empty table. Shingles and sets are compared by 64-bit
hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from spendlake.llm.texts import WordHasher, most_frequent, shingles
from spendlake.operators.components import connected_components
from spendlake.session import materialize

MAX_ORDERED = 1 << 20
FREQUENT = 32
MAX_BROADCAST_ROWS = 500_000  # of an id and the groups of a set
PART_TOKENS = 2_000_000  # shingles of one part of a group
PART_SETS = 8192
SLICE_BYTES = 1 << 22


def shingle_links(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``, the
    smallest id reachable by links."""
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    summary = materialize(_summaries(texts, shingle_words), "shingle-sets")
    nodes = materialize(
        summary.where("n_shingles > 0").groupBy("set_key").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("n_shingles").alias("n"),
            F.first("mark").alias("mark"),
        ),
        "shingle-nodes",
    )
    order = _frequent_shingles(texts, shingle_words)
    index = materialize(_shared_index(texts, shingle_words, percent, order), "shingle-index")
    cells = materialize(_that_can_link(_cells(index, nodes), nodes, percent), "shingle-groups")
    links = materialize(_links(cells, nodes, texts, shingle_words, percent), "shingle-links")
    groups = connected_components(links)
    rooted = nodes.join(groups, nodes.set_key == groups.node, "left").select(
        "set_key", "doc_id", F.coalesce("root", "set_key").alias("root")
    )
    first = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    components = rooted.join(first, "root").select("set_key", "component_id")
    return summary.drop("mark").join(components, "set_key", "left").select(
        F.col("doc_id").alias(id_column),
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def keep_one_per_group(docs: DataFrame, links: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents that are the first of their component. Rows without an
    id are kept."""
    others = links.where(F.col("component_id") != F.col(id_column)).select(id_column).distinct()
    return docs.join(others, id_column, "left_anti").select(docs.columns)


def _set_key(tokens: np.ndarray) -> int:
    with np.errstate(over="ignore"):
        total = np.add.reduce(tokens * (tokens | np.uint64(1))) + np.uint64(len(tokens))
    return int(np.int64(np.uint64(total)))


def _sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of batches with a ``text`` in slices of about SLICE_BYTES of text."""
    for batch in batches:
        start = size = 0
        for i, length in enumerate(pc.binary_length(batch["text"]).to_pylist()):
            size += length or 0
            if size >= SLICE_BYTES:
                yield batch.slice(start, i + 1 - start)
                start, size = i + 1, 0
        if start < len(batch):
            yield batch.slice(start)


def _summaries(texts: DataFrame, size: int) -> DataFrame:
    def run(batches):
        hasher = WordHasher()
        for batch in _sliced(batches):
            sets = (shingles(hasher.words(t), size) for t in batch["text"].to_pylist())
            rows = [(len(s), _set_key(s), parity_bits(s)) for s in sets]
            values = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *values], ["doc_id", "n_shingles", "set_key", "mark"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {id_type}, n_shingles long, set_key long, mark binary")


def parity_bits(tokens: np.ndarray) -> bytes:
    """For each remainder of the tokens, by the first power of two from 64 on that is
    at least their number, whether it occurs an odd number of times. Two sets differ in
    at least as many tokens as these bits differ."""
    bits = max(64, 1 << (len(tokens) - 1).bit_length())
    odd = np.bincount((tokens & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _frequent_shingles(texts: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles and their counts, to order prefixes by.

    A task reports the shingles it meets at least four times; the
    ``MAX_ORDERED`` most frequent ones are kept. The order decides only how
    many candidates arise, not which documents link.
    """

    def count(batches):
        hasher = WordHasher()
        pending, held = [], 0
        for batch in _sliced(batches):
            for text in batch["text"].to_pylist():
                pending.append(shingles(hasher.words(text), size))
                held += len(pending[-1])
                if held >= 4_000_000:
                    yield report(pending)
                    pending, held = [], 0
        if pending:
            yield report(pending)

    def report(sets):
        values = np.concatenate(sets)
        values.sort()
        starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.empty(0, int)
        counts = np.diff(starts, append=len(values))
        often = counts >= 4
        return pa.RecordBatch.from_arrays(
            [pa.array(values[starts[often]].view(np.int64)), pa.array(counts[often], pa.int64())], ["shingle", "times"]
        )

    counted = texts.select("text").mapInArrow(count, "shingle long, times long")
    often = counted.groupBy("shingle").agg(F.sum("times").alias("times")).where(F.col("times") >= FREQUENT)
    return most_frequent(materialize(often, "shingle-counts"), "shingle", "times", MAX_ORDERED)


def _shared_index(texts: DataFrame, size: int, percent: int, frequent) -> DataFrame:
    """The index entries (shingle, set_key, n, position) of every set's
    prefix, once a set. Lists are ordered by set size, and an entry is skipped
    if no other one has a size and position that it could link with. A task indexes
    a set once, so thousands of copies do not meet in one list."""
    known = texts.sparkSession.sparkContext.broadcast(frequent)

    def entries(batches):
        hasher = WordHasher()
        values, times = known.value
        indexed = set()
        for batch in _sliced(batches):
            rows = []
            for text in batch["text"].to_pylist():
                tokens = shingles(hasher.words(text), size)
                n, key = len(tokens), _set_key(tokens)
                if not n or key in indexed:
                    continue
                indexed.add(key)
                length = n - -(-percent * n // 100) + 1
                if len(values):
                    at = np.minimum(np.searchsorted(values, tokens), len(values) - 1)
                    weight = np.where(values[at] == tokens, times[at], 0)
                    prefix = tokens[np.argsort(weight, kind="stable")[:length]]
                else:
                    prefix = tokens[:length]
                rows.append((prefix, key, n))
            if rows:
                lengths = [len(r[0]) for r in rows]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([r[0] for r in rows]).view(np.int64)),
                        pa.array(np.repeat(np.array([r[1] for r in rows], np.int64), lengths)),
                        pa.array(np.repeat(np.array([r[2] for r in rows], np.int32), lengths)),
                        pa.array(np.concatenate([np.arange(k, dtype=np.int32) for k in lengths])),
                    ],
                    ["shingle", "set_key", "n", "position"],
                )

    index = texts.select("text").mapInArrow(
        entries, "shingle long, set_key long, n int, position int"
    )
    of_list = Window.partitionBy("shingle").orderBy("n", "set_key")
    once = index.withColumn("copy", F.lag("set_key").over(of_list).eqNullSafe(F.col("set_key"))).where("not copy")
    early = _is_early(F.col("n"), F.col("position"), percent)
    smaller = F.max(F.when(early, F.col("n"))).over(of_list.rowsBetween(Window.unboundedPreceding, -1))
    larger = F.lead("n").over(of_list)
    near = (100 * smaller >= percent * F.col("n")) | (early & (100 * F.col("n") >= percent * larger))
    return once.withColumn("near", near).where("near").drop("copy", "near")


def _is_early(n: Column, position: Column, percent: int) -> Column:
    """Whether a position can hold the first token that a set shares with a
    linked set of its size or larger."""
    return (100 + percent) * (n - position) >= 2 * percent * n


def _cells(index: DataFrame, nodes: DataFrame) -> DataFrame:
    """(set_key, head, low, high): the groups of each set. Parts ``low`` and ``high``
    of a group meet in one cell."""
    close = index.groupBy("set_key").agg((F.count("*") / F.first("n")).alias("part")).join(nodes, "set_key").select(
        "set_key", (F.col("part") * F.col("copies")).alias("close")
    )
    heads = index.select("shingle", "set_key").join(close, "set_key").groupBy("shingle").agg(
        F.max_by("set_key", F.struct("close", "set_key")).alias("head")
    )
    members = index.join(heads, "shingle").groupBy("head", "set_key").agg(F.first("n").cast("long").alias("n"))
    parts = F.ceil(F.greatest(F.sum("n") / PART_TOKENS, F.count("*") / PART_SETS))
    sizes = members.groupBy("head").agg(F.count("*").alias("sets"), parts.alias("parts"))
    placed = members.join(sizes.where("sets > 1"), "head").withColumn("part", F.pmod(F.xxhash64("set_key"), F.col("parts")))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    return met.select("set_key", "head", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))


def _that_can_link(cells: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The cells without sets whose parity bits rule out a link with any other one."""

    def choose(table: pa.Table) -> pa.Table:
        return table.select(["set_key", "head", "low", "high"]).filter(
            pa.array(possible_links(table["mark"].to_pylist(), table["n"].to_numpy(), percent))
        )

    marked = cells.join(nodes.select("set_key", "n", "mark"), "set_key")
    return marked.groupBy("head", "low", "high").applyInArrow(choose, "set_key long, head long, low long, high long")


def possible_links(marks: list[bytes], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which sets may link with another one, by sizes and :func:`parity_bits`."""
    possible = np.zeros(len(marks), bool)
    lengths = np.array([len(m) for m in marks])
    for length in np.unique(lengths):
        own, double = np.flatnonzero(lengths == length), np.flatnonzero(lengths == 2 * length)
        bits = np.frombuffer(b"".join(marks[i] for i in own), np.uint64).reshape(len(own), -1)
        # The halves of a mark of twice the length laid over each other.
        longer = np.frombuffer(b"".join(marks[i] for i in double), np.uint64).reshape(-1, 2, length // 8)
        others, all_bits = np.append(own, double), np.concatenate([bits, longer[:, 0] ^ longer[:, 1]])
        rows = max(1, (1 << 21) // all_bits.size)
        for start in range(0, len(own), rows):
            some = own[start : start + rows]
            apart = np.bitwise_count(bits[start : start + rows, None] ^ all_bits).sum(axis=2, dtype=np.int64)
            total = sizes[some][:, None] + sizes[others]
            near = (100 + percent) * apart <= (100 - percent) * total
            near &= (100 + percent) * np.minimum(sizes[some][:, None], sizes[others]) >= percent * total
            near &= some[:, None] != others
            possible[some] |= near.any(axis=1)
            possible[others] |= near.any(axis=0)
    return possible


def _links(cells: DataFrame, nodes: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that join the sets of each group into components."""
    wanted = materialize(
        cells.groupBy("set_key").agg(F.collect_list(F.struct("head", "low", "high")).alias("cells"))
        .join(nodes.select("set_key", "doc_id"), "set_key"),
        "shingle-members",
    )
    if wanted.count() <= MAX_BROADCAST_ROWS:
        wanted = F.broadcast(wanted)

    def read(batches):
        hasher = WordHasher()
        for batch in _sliced(batches):
            sets = [shingles(hasher.words(t), size) for t in batch["text"].to_pylist()]
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            tokens = np.concatenate([*sets, np.empty(0, np.uint64)]).view(np.int64)
            keys = pa.array([_set_key(s) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["set_key"], batch["cells"], keys, pa.ListArray.from_arrays(pa.array(offsets), pa.array(tokens))],
                ["set_key", "cells", "own_key", "tokens"],
            )

    cell_type = "array<struct<head: long, low: long, high: long>>"
    sets = texts.join(wanted, "doc_id").select("text", "set_key", "cells").mapInArrow(
        read, f"set_key long, cells {cell_type}, own_key long, tokens array<long>"
    )

    def link(table: pa.Table) -> pa.Table:
        tokens = table["tokens"].combine_chunks()
        pairs = joining_links(tokens.flatten().to_numpy(), np.diff(tokens.offsets.to_numpy()), percent)
        keys = table["set_key"].to_numpy()
        return pa.table({"a": keys[pairs[:, 0]], "b": keys[pairs[:, 1]]})

    # An id that repeats may bring another text than that of the set.
    in_cells = sets.where("own_key = set_key").select("set_key", "tokens", F.inline("cells"))
    return in_cells.groupBy("head", "low", "high").applyInArrow(link, "a long, b long")


def joining_links(tokens: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Pairs of positions of linked sets, enough to join all components. The sets'
    distinct tokens follow each other in ``tokens``."""
    count = len(sizes)
    _, names = np.unique(tokens, return_inverse=True)
    owners = np.repeat(np.arange(count), sizes)
    order = np.argsort(names, kind="stable")
    listed, held = owners[order], np.bincount(names, minlength=1)
    starts = np.cumsum(held) - held
    ends = np.cumsum(sizes)
    shared = [np.sort(own[held[own] > 1]) for own in np.split(names, ends[:-1])]

    def overlaps(some: np.ndarray) -> np.ndarray:
        """How many of some tokens each set has."""
        lengths = held[some]
        before = np.cumsum(lengths) - lengths
        at = np.arange(lengths.sum()) + np.repeat(starts[some] - before, lengths)
        return np.bincount(listed[at], minlength=count)

    # The set with the most shared tokens first, then similar ones, which have the same
    # smallest tokens, after each other.
    weight = np.array([held[s].sum() for s in shared])
    main = int(np.argmax(weight))
    near = sorted(range(count), key=lambda i: (i != main, shared[i][:2].tolist()))
    label, pairs = np.arange(count), []
    answered, common = np.empty(0, np.int64), np.zeros(count, np.int64)
    for one in near:
        if not len(shared[one]) or (one != main and label[one] == label[main]):
            continue
        new = np.setdiff1d(shared[one], answered, assume_unique=True)
        old = np.setdiff1d(answered, shared[one], assume_unique=True)
        if held[new].sum() + held[old].sum() < weight[one]:
            common = common + overlaps(new) - overlaps(old)
        else:
            common = overlaps(shared[one])
        answered = shared[one]
        linked = np.flatnonzero((100 + percent) * common >= percent * (sizes + sizes[one]))
        labels, first = np.unique(label[linked], return_index=True)
        others = labels != label[one]
        if others.any():
            pairs += [(one, other) for other in linked[first[others]]]
            labels = np.append(labels, label[one])
            label[np.isin(label, labels)] = label[main] if label[main] in labels else label[one]
    return np.array(pairs, np.int64).reshape(-1, 2)
