"""Near-duplicate vectors by search in a flat robust-pruned graph.

1. Cluster centres are fitted on a bounded sample. Every vector goes to the shards of
   its ``OVERLAP`` nearest centres; neighbouring shards form a region.
2. In each shard a vector gets edges to near vectors, pruned robustly: a candidate is
   passed over if a nearer neighbour already leads to it. The adjacency lists of all
   shards of a vector are united.
3. In each region every vector is searched for: a greedy search from the shards'
   medoids, and from the vector itself, finds the way into its range, and the range is
   then expanded along the graph as long as it holds new vectors.
4. Cosines close to the threshold are verified in double precision, so no pair below it
   links. A pair is decided in one region only, by the search of its smaller id.

A region that holds many vectors, say thousands of near copies, is dealt into parts with
graphs of their own. Each pair of parts is searched by a task of its own, so no task
grows with the region. Tasks return a number of links for each vector and the links
that join components, never all pairs. :func:`recall` compares links with all pairs.

Defined results: equal vectors are one node, whose copies link with each other. Null
and zero vectors, those with a null, NaN or infinite component, and those of another
length than most link with nothing. Rows without an id are counted as one vector
each and may not head a component. Further columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from spendlake.operators.components import connected_components
from spendlake.session import materialize

SHARD_ROWS = 256  # vectors with the same nearest centre, on average
REGION_SHARDS = 8
REGION_ROWS = 12_000  # beyond that a region is dealt into parts
MAX_CENTRES = 16_384
SAMPLE_PER_CENTRE = 8
OVERLAP = 3
DEGREE = 16
WAYS_BACK = 2
CANDIDATES = 64
BEAM = 8
BLOCK = 256  # vectors searched for at once
PRUNE = 1.2


def _nodes(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, vector) of all rows; the vector is null if it cannot link."""
    vector = F.col(vector_column).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)) & F.exists(
        vector, lambda x: x != 0
    )
    rows = vectors.select(F.col(id_column).alias("id"), F.when(usable, vector).alias("vector"))
    length = rows.where("vector is not null").groupBy(F.size("vector").alias("n")).count()
    usual = length.orderBy(F.desc("count"), "n").first()
    if usual is None:
        return rows
    return rows.withColumn("vector", F.when(F.size("vector") == usual["n"], F.col("vector")))


def near_duplicates(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", threshold: float = 0.95
) -> DataFrame:
    """One row per vector: its id, ``n_links``, the number of other vectors found with
    a cosine of ``threshold`` or more, and ``component_id``, the smallest id reachable
    by links."""
    rows = _nodes(vectors, id_column, vector_column)
    nodes = materialize(
        rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .withColumn("node", F.xxhash64("vector")),
        "vector-nodes",
    )
    found = materialize(_links(nodes, threshold), "vector-links")
    counted = found.where("other is null").groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b")))
    rooted = nodes.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    known = rooted.join(first, "root").join(counted, "node", "left").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    return rows.select("id", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")).alias("node")).join(
        known, "node", "left"
    ).select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; scaled first, so that no square overflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def fit_centres(vectors: np.ndarray, count: int, rounds: int = 5) -> np.ndarray:
    """Centres of ``count`` clusters of unit vectors."""
    centres = vectors[:: max(1, len(vectors) // count)][:count].copy()
    for _ in range(rounds):
        nearest = np.concatenate(
            [np.argmax(vectors[i : i + 4096] @ centres.T, axis=1) for i in range(0, len(vectors), 4096)]
        )
        total = np.zeros_like(centres)
        np.add.at(total, nearest, vectors)
        length = np.linalg.norm(total, axis=1, keepdims=True)
        centres = np.where(length > 1e-6, total / np.maximum(length, 1e-6), centres)
    return centres


def _assigned(nodes: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """The nodes with ``places``, the shards they are in with their regions, and
    ``regions``; and into how many parts each large region is dealt."""
    total = nodes.count()
    count = min(MAX_CENTRES, max(1, total // SHARD_ROWS))
    sample = nodes.select("vector").where(
        F.pmod("node", F.lit(max(1, total // (count * SAMPLE_PER_CENTRE)))) == 0
    ).limit(2 * count * SAMPLE_PER_CENTRE).toArrow()
    drawn = _unit(_matrix(sample["vector"].combine_chunks())) if len(sample) else np.ones((1, 1))
    centres = fit_centres(drawn, count)
    regions = max(1, len(centres) // REGION_SHARDS)
    around = fit_centres(centres, regions)
    region_of = np.argmax(centres @ around.T, axis=1)
    shared = nodes.sparkSession.sparkContext.broadcast((centres.astype(np.float32), region_of))

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres, region_of = shared.value
        taken = min(OVERLAP, len(centres))
        for batch in batches:
            if len(batch):
                near = _unit(_matrix(batch["vector"])).astype(np.float32) @ centres.T
                shards = np.sort(np.argpartition(-near, taken - 1, axis=1)[:, :taken], axis=1)
                columns = [pa.array(list(x.astype(np.int64))) for x in (shards, region_of[shards])]
                names = [*batch.schema.names, "shard", "region"]
                yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=names)

    id_type = nodes.schema["id"].dataType.simpleString()
    placed = nodes.select("node", "vector", "id", "copies").mapInArrow(
        nearest, f"node long, vector array<double>, id {id_type}, copies long, shard array<long>, region array<long>"
    ).select("node", "vector", "copies", F.arrays_zip("shard", "region").alias("places"),
             F.array_distinct("region").alias("regions"))
    placed = materialize(placed, "vector-shards")
    sizes = placed.select(F.explode("regions").alias("region")).groupBy("region").count()
    parts = {r["region"]: -(-r["count"] // REGION_ROWS) for r in sizes.where(F.col("count") > REGION_ROWS).collect()}
    return placed, parts


def _part_of(region: Column, parts: dict[int, int]) -> Column:
    """Into how many parts a region is dealt."""
    found = F.lit(1)
    for name, count in parts.items():
        found = F.when(region == name, count).otherwise(found)
    return found


def _adjacency(placed: DataFrame, parts: dict[int, int]) -> DataFrame:
    """(node, region, neighbours, medoid): the united edges of each node in a region."""
    in_shards = placed.select("node", "vector", F.inline("places"))
    in_shards = in_shards.withColumn("part", F.pmod("node", _part_of(F.col("region"), parts)))

    def build(table: pa.Table) -> pa.Table:
        vectors = _unit(_matrix(table["vector"].combine_chunks())).astype(np.float32)
        names = table["node"].to_numpy()
        edges = [names[e] for e in with_ways_back(pruned_edges(vectors))]
        medoid = np.arange(len(names)) == np.argmax(vectors @ vectors.mean(axis=0))
        return pa.table({
            "node": table["node"], "region": table["region"], "edges": pa.array(edges, pa.list_(pa.int64())),
            "medoid": pa.array(medoid),
        })

    lists = in_shards.groupBy("shard", "part").applyInArrow(
        build, "node long, region long, edges array<long>, medoid boolean"
    )
    return lists.groupBy("node", "region").agg(
        F.array_distinct(F.flatten(F.collect_list("edges"))).alias("edges"), F.max("medoid").alias("medoid")
    )


def pruned_edges(vectors: np.ndarray) -> list[np.ndarray]:
    """Up to ``DEGREE`` neighbours of each unit vector. From the nearest on, a
    candidate becomes one unless a neighbour is nearer to it by the factor ``PRUNE``."""
    n = len(vectors)
    width = min(CANDIDATES, n - 1)
    edges: list[np.ndarray] = []
    if width < 1:
        return [np.empty(0, np.int64)] * n
    for start in range(0, n, BLOCK):
        near = vectors[start : start + BLOCK] @ vectors.T
        near[np.arange(len(near)), np.arange(start, start + len(near))] = -2
        found = np.argpartition(-near, width - 1, axis=1)[:, :width]
        found = np.take_along_axis(found, np.argsort(-np.take_along_axis(near, found, 1), axis=1), 1)
        distance = 1 - np.take_along_axis(near, found, 1)
        among = 1 - np.einsum("qcd,qed->qce", vectors[found], vectors[found])
        open_, kept = np.ones(found.shape, bool), np.zeros(found.shape, bool)
        for c in range(width):
            take = open_[:, c] & (kept.sum(axis=1) < DEGREE)
            kept[:, c] = take
            open_ &= ~(take[:, None] & (PRUNE**2 * among[:, c] <= distance))
        edges += [row[keep] for row, keep in zip(found, kept)]
    return edges


def with_ways_back(edges: list[np.ndarray]) -> list[np.ndarray]:
    """The edges, and from each node's nearest neighbours edges back to it, as a
    vector to which no edge leads is not found."""
    heads = np.concatenate([e[:WAYS_BACK] for e in edges])
    tails = np.repeat(np.arange(len(edges)), [len(e[:WAYS_BACK]) for e in edges])
    order = np.argsort(heads, kind="stable")
    back = np.split(tails[order], np.cumsum(np.bincount(heads, minlength=len(edges)))[:-1])
    return [np.union1d(e, b) for e, b in zip(edges, back)]


def _links(nodes: DataFrame, threshold: float) -> DataFrame:
    """Rows (node, links, null) with numbers of links to add up, and (node, null, other)
    with links that join all components."""
    empty = "node long, links long, other long"
    if nodes.isEmpty():
        return nodes.sparkSession.createDataFrame([], empty)
    placed, parts = _assigned(nodes)
    lists = _adjacency(placed, parts)
    members = placed.select("node", "vector", "copies", "regions", F.explode("regions").alias("region"))
    members = members.join(lists, ["node", "region"])
    # Parts i and j of a region meet in cell (i, j); each part meets itself in (i, i).
    count = _part_of(F.col("region"), parts)
    members = members.withColumn("part", F.pmod("node", count)).withColumn(
        "meets", F.explode(F.sequence(F.lit(0), (count - 1).cast("int")))
    )
    members = members.withColumn("low", F.least("part", "meets")).withColumn("high", F.greatest("part", "meets"))

    def search(key: tuple, table: pa.Table) -> pa.Table:
        region, low, high = (k.as_py() for k in key)
        return search_region(table, region, low != high, threshold)

    columns = ["region", "low", "high", "part", "node", "vector", "copies", "regions", "edges", "medoid"]
    return members.select(columns).groupBy("region", "low", "high").applyInArrow(search, empty)


def search_region(table: pa.Table, region: int, across: bool, threshold: float) -> pa.Table:
    """Searches for each vector of a region; ``across`` tells that only pairs of its
    two parts count."""
    table = table.sort_by("node")
    names, copies, part = (table[c].to_numpy() for c in ("node", "copies", "part"))
    exact = _unit(_matrix(table["vector"].combine_chunks()))
    vectors = exact.astype(np.float32)
    n = len(names)
    edges = _edge_table(names, table["edges"].combine_chunks())
    medoids = np.flatnonzero(table["medoid"].to_numpy(zero_copy_only=False))
    homes = _padded(table["regions"].combine_chunks())
    links, label, joined = np.zeros(n, np.int64), np.arange(n), []
    for start in range(0, n, BLOCK):
        block = np.arange(start, min(n, start + BLOCK))
        inside = in_range(vectors, edges, medoids, block, threshold)
        inside &= np.arange(n) > block[:, None]
        if across:
            inside &= part[block][:, None] != part
        a, b = np.nonzero(inside)
        a = block[a]
        # The smallest region that two vectors share decides on them.
        same = (homes[a][:, :, None] == homes[b][:, None, :]) & (homes[a] >= 0)[:, :, None]
        owner = np.where(same.any(axis=2), homes[a], np.iinfo(np.int64).max).min(axis=1)
        near = np.einsum("ij,ij->i", vectors[a], vectors[b])
        keep = owner == region
        close = np.flatnonzero(keep & (np.abs(near - threshold) < 1e-4))
        keep[close] = np.einsum("ij,ij->i", exact[a[close]], exact[b[close]]) >= threshold
        a, b = a[keep], b[keep]
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        for one in np.unique(a):
            group = np.append(b[a == one], one)
            labels, at = np.unique(label[group], return_index=True)
            if len(labels) > 1:
                joined += [(names[group[at[0]]], names[other]) for other in group[at[1:]]]
                label[np.isin(label, labels)] = labels[0]
    some = np.flatnonzero(links)
    pairs = np.array(joined, np.int64).reshape(-1, 2)
    return pa.table({
        "node": pa.array(np.concatenate([names[some], pairs[:, 0]])),
        "links": pa.concat_arrays([pa.array(links[some]), pa.nulls(len(pairs), pa.int64())]),
        "other": pa.concat_arrays([pa.nulls(len(some), pa.int64()), pa.array(pairs[:, 1])]),
    })


def _padded(lists: pa.ListArray, fill: int = -1) -> np.ndarray:
    """Lists as the rows of a table, filled up at the end."""
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.full((len(lists), max(1, sizes.max(initial=0))), fill, np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _edge_table(names: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    """Positions of each node's neighbours that are present; -1 stands for none."""
    wanted = _padded(lists)
    at = np.minimum(np.searchsorted(names, wanted), len(names) - 1)
    return np.where(names[at] == wanted, at, -1)


def in_range(
    vectors: np.ndarray, edges: np.ndarray, medoids: np.ndarray, block: np.ndarray, threshold: float
) -> np.ndarray:
    """For each vector of the block, which vectors the search finds in its range."""
    wanted, rows = vectors[block], np.arange(len(block))[:, None]
    seen = np.zeros((len(block), len(vectors) + 1), bool)  # the last column stands for no vector
    seen[:, -1] = True
    inside = np.zeros_like(seen)
    least = threshold - 1e-4

    def look_at(found: np.ndarray) -> np.ndarray:
        """Cosines of vectors not seen before; -2 for others."""
        new = ~seen[rows, found]
        seen[rows, found] = True
        near = np.full(found.shape, -2, np.float32)
        q, c = np.nonzero(new)
        near[q, c] = np.einsum("ij,ij->i", wanted[q], vectors[found[q, c]])
        return near

    start = wanted @ vectors[medoids].T
    first = medoids[np.argsort(-start, axis=1)[:, :BEAM]]
    beam = np.concatenate([first, block[:, None]], axis=1)
    near = look_at(beam)
    done = near < -1.5
    while not done.all():
        best = np.argmax(np.where(done, -3, near), axis=1)[:, None]
        active = ~np.take_along_axis(done, best, 1)
        done[rows, best] = True
        inside[rows, np.where(near >= least, beam, -1)] = True
        found = np.where(active, edges[np.take_along_axis(beam, best, 1)[:, 0]], -1)
        beam, near = np.concatenate([beam, found], axis=1), np.concatenate([near, look_at(found)], axis=1)
        inside[rows, np.where(near >= least, beam, -1)] = True
        done = np.concatenate([done, near[:, done.shape[1]:] < -1.5], axis=1)
        order = np.argsort(-near, axis=1, kind="stable")[:, : BEAM + 1]
        beam, near, done = (np.take_along_axis(x, order, 1) for x in (beam, near, done))

    inside[:, -1] = False
    fresh = inside.copy()
    while fresh.any():
        q, node = np.nonzero(fresh)
        fresh[:] = False
        for i in range(0, len(q), 1 << 16):
            fresh[np.repeat(q[i : i + (1 << 16)], edges.shape[1]), edges[node[i : i + (1 << 16)]].ravel()] = True
        fresh &= ~seen
        seen |= fresh
        q, node = np.nonzero(fresh)
        for i in range(0, len(q), 1 << 16):
            some, at = q[i : i + (1 << 16)], node[i : i + (1 << 16)]
            fresh[some, at] = np.einsum("ij,ij->i", wanted[some], vectors[at]) >= least
        inside |= fresh
    return inside[:, :-1]


def recall(
    vectors: DataFrame, found: DataFrame, every: int = 20, id_column: str = "vec_id", vector_column: str = "embedding",
    threshold: float = 0.95,
) -> float:
    """Share of the links of every ``every``-th id, counted against all vectors in
    blocks, that ``found`` holds."""
    rows = _nodes(vectors, id_column, vector_column).where("vector is not null")
    queries = rows.where(F.col("id") % every == 0)
    total = linked = 0
    size = 4096
    blocks = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(max(1, queries.count() // size))))
    for block in range(max(1, queries.count() // size)):
        wanted = blocks.where(F.col("block") == block).select("id", "vector").toArrow()
        if not len(wanted):
            continue
        shared = rows.sparkSession.sparkContext.broadcast(_unit(_matrix(wanted["vector"].combine_chunks())))

        def count(batches):
            times = np.zeros(len(shared.value), np.int64)
            for batch in batches:
                if len(batch):
                    times += (_unit(_matrix(batch["vector"])) @ shared.value.T >= threshold).sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(times))), pa.array(times)], ["at", "times"])

        sums = rows.select("vector").mapInArrow(count, "at long, times long").groupBy("at").agg(F.sum("times").alias("n"))
        have = dict(found.join(F.broadcast(blocks.where(F.col("block") == block).select(F.col("id").alias(id_column))),
                               id_column).select(id_column, "n_links").collect())
        for row in sums.collect():
            total += row["n"] - 1
            linked += min(row["n"] - 1, have[wanted["id"][row["at"]].as_py()])
    return linked / total if total else 1.0
