"""Finds benchmark passages in documents with a prefix-filtered set join.

A window is ``size`` consecutive words of a benchmark item (a shorter item is
one window). A document contains a window only if it contains the window's
rarest word, so windows are indexed under that word alone, by its frequency
in all documents. Each occurrence of such a word is compared with the windows
indexed under it, at the place the word has in the window and where the whole
window fits into the document, and the words are then compared exactly.

Benchmarks are small against the documents. Their windows travel to the tasks
in parts of at most ``MAX_PART_WORDS`` words; each part is one pass over the
documents, and almost always there is one part.

Null or empty texts and texts without words are never hit; items without
words have no windows. Repeated items and rows count by id and stay separate
rows. An empty table of documents returns an empty table, an empty benchmark
leaves every document clean. A document column named like the result column
is replaced by it.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from spendlake.llm.texts import annotate, plain_words, word_frequencies
from spendlake.session import materialize

MAX_PART_WORDS = 200_000
RESULT = "contamination"
_SCHEMA = f"{RESULT} struct<n_words: long, n_hit: long, items: array<long>, hits: array<int>>"
_TYPE = pa.struct(
    [("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.int64())), ("hits", pa.list_(pa.int32()))]
)


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    size: int = 10,
    keep: list[str] | None = None,
) -> DataFrame:
    """The documents (columns ``keep``, default all) with ``contamination``:
    ``n_words``, ``n_hit`` (words inside any occurrence of a window), ``items``
    (ids of the items with occurring windows) and ``hits`` (the hit stretches
    as start, end, start, end, ...; words counted from 0)."""
    items = benchmark.select(F.col(item_column).cast("long").alias("item"), F.col(item_text_column).alias("text"))
    words = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + words // (6 * MAX_PART_WORDS)
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() != RESULT]
    found = docs
    for part in range(parts):
        some = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part)
        columns = kept if part == parts - 1 else list(dict.fromkeys([*kept, text_column]))
        found = _mark(found, [(r[0], plain_words(r[1].encode())) for r in some.collect() if r[1]],
                      text_column, size, columns, merge=part > 0)
        if part < parts - 1:
            found = materialize(found, "contamination")
    return found


def _mark(docs, items, text_column, size, keep, merge):
    frequency = word_frequencies(docs, text_column, {w for _, words in items for w in words})
    index: dict[bytes, dict] = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
    for item, words in items:
        for start in range(max(1, len(words) - size + 1) if words else 0):
            window = tuple(words[start : start + size])
            place = min(range(len(window)), key=lambda i: (frequency[window[i]], window[i], i))
            index[window[place]][place, len(window)][window].add(item)
    plain = {word: [(*at, dict(windows)) for at, windows in places.items()] for word, places in index.items()}
    shared = docs.sparkSession.sparkContext.broadcast(plain)

    def prepare():
        windows_of = shared.value

        def search(text, before):
            words = plain_words(text)
            spans = list(zip(before["hits"][::2], before["hits"][1::2])) if before else []
            items = set(before["items"]) if before else set()
            for i, word in enumerate(words):
                if word not in windows_of:
                    continue
                for place, length, windows in windows_of[word]:
                    start = i - place
                    if start < 0 or start + length > len(words):
                        continue
                    owners = windows.get(tuple(words[start : start + length]))
                    if owners:
                        items |= owners
                        spans.append((start, start + length))
            hits: list[int] = []
            for start, end in sorted(spans):
                if hits and start <= hits[-1]:
                    hits[-1] = max(hits[-1], end)
                else:
                    hits += [start, end]
            return {
                "n_words": len(words),
                "n_hit": sum(hits[1::2]) - sum(hits[::2]),
                "items": sorted(i for i in items if i is not None),
                "hits": hits,
            }

        return lambda texts, earlier=None: [
            pa.array([search(t, e) for t, e in zip(texts, earlier or [None] * len(texts))], _TYPE)
        ]

    return annotate(docs, text_column, _SCHEMA, prepare, keep, earlier=RESULT if merge else None)


def clean_documents(marked: DataFrame) -> DataFrame:
    """The documents without any benchmark window, without the result column."""
    return marked.where(F.col(f"{RESULT}.n_hit") == 0).drop(RESULT)
