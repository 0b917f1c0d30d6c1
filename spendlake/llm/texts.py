"""Helpers shared by the text operators: running a function over whole texts
in Arrow batches, and 64-bit hashes of words and word shingles."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

RAW_TEXT = "__raw_text"
EARLIER = "__earlier"
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def annotate(
    docs: DataFrame,
    text_column: str,
    schema: str,
    prepare: Callable[[], Callable[..., list[pa.Array]]],
    keep: list[str] | None = None,
    earlier: str | None = None,
) -> DataFrame:
    """Add the columns of ``schema``, computed from each whole text.

    ``prepare`` runs once per task and returns the function that turns a
    batch of UTF-8 texts (null stays None) into one Arrow array per column.
    ``keep`` names the columns of ``docs`` to carry along (default: all); a
    kept column with the name of a new one is replaced by it. ``earlier``
    names a column whose values go to the function as a second argument.
    """
    added = T._parse_datatype_string(schema)
    names = {name.lower() for name in added.names}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in names]
    more = [docs[f"`{earlier}`"].alias(EARLIER)] if earlier else []
    text = docs[f"`{text_column}`"].cast("binary").alias(RAW_TEXT)
    source = docs.select(*[docs[f"`{c}`"] for c in kept], text, *more)
    result = T.StructType(source.schema.fields[: len(kept)] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            columns = batch.columns
            arrays = compute(*[c.to_pylist() for c in columns[len(kept) :]])
            yield pa.RecordBatch.from_arrays(columns[: len(kept)] + arrays, names=result.names)

    return source.mapInArrow(run, result)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_CODE = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * MULTIPLIER)
_BYTE_CODE[_SPACE] = 0


class WordHasher:
    """Hashes the white-space separated words of a text, A-Z lower-cased."""

    def __init__(self) -> None:
        self._powers = self._power_table(64)

    @staticmethod
    def _power_table(size: int) -> np.ndarray:
        factors = np.full(size, MULTIPLIER, np.uint64)
        factors[0] = 1
        return np.cumprod(factors, dtype=np.uint64)

    def words(self, text: bytes | None) -> np.ndarray:
        """One 64-bit hash per word, in text order."""
        data = np.frombuffer((text or b"").lower(), np.uint8)
        inside = ~_SPACE[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        starts = np.flatnonzero(first)
        if not len(starts):
            return np.empty(0, np.uint64)
        data = data[starts[0]:]
        starts = starts - starts[0]
        spans = np.diff(starts, append=len(data))
        longest = int(spans.max())
        if longest > len(self._powers):
            self._powers = self._power_table(max(longest, 2 * len(self._powers)))
        offsets = np.arange(len(data)) - np.repeat(starts, spans)
        return mix(np.add.reduceat(_BYTE_CODE[data] * self._powers[offsets], starts))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text
    is one shingle, a text without words has none."""
    size = min(size, len(words))
    if not size:
        return words
    count = len(words) - size + 1
    total = np.full(count, size, np.uint64)
    for i in range(size):
        total = total * MULTIPLIER + words[i : i + count]
    total = mix(total)
    total.sort()
    if count > 1:
        distinct = np.empty(count, bool)
        distinct[0] = True
        np.not_equal(total[1:], total[:-1], out=distinct[1:])
        total = total[distinct]
    return total


def without_nulls(column: str):
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


# Bytes of a word map to themselves (A-Z to a-z), all others to a blank.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def plain_words(text: bytes | None) -> list[bytes]:
    """Words of ASCII letters, digits and all non-ASCII characters, A-Z lower-cased."""
    return (text or b"").translate(_WORD_BYTES).split()


def word_frequencies(docs: DataFrame, text_column: str, vocabulary: set[bytes]) -> Counter:
    """How often each word of the vocabulary occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        wanted, times = shared.value, Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                times.update(w for w in plain_words(text) if w in wanted)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(times), pa.binary()), pa.array(list(times.values()), pa.int64())], ["word", "times"]
        )

    counted = docs.select(docs[f"`{text_column}`"].cast("binary")).mapInArrow(count, "word binary, times long")
    return Counter({bytes(w): n for w, n in counted.groupBy("word").agg(F.sum("times")).collect()})


def most_frequent(counted: DataFrame, key: str, times: str, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys (64-bit hashes, sorted) and counts of all rows from a count on,
    the smallest one that at most ``limit`` rows reach."""
    left, least = limit, None
    for count, rows in counted.groupBy(times).count().orderBy(F.desc(times)).toLocalIterator():
        left -= rows
        if left < 0:
            break
        least = count
    if least is None:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    kept = counted.where(F.col(times) >= least).select(key, times).toArrow()
    values = kept[key].to_numpy().view(np.uint64)
    order = np.argsort(values)
    return values[order], kept[times].to_numpy()[order]
