"""Fill-in-the-middle rearrangement of texts by a secondary sort.

A text is cut into units (white space with the word behind it) and split into
prefix, middle and suffix at two units drawn from a hash of its id, so every run
cuts alike. The parts are written as ``<P>``prefix``<S>``suffix``<M>``middle or, more
often, ``<S>``suffix``<P>``prefix``<M>``middle; a share of the texts stays plain.

No task holds a rearranged text: :func:`arranged_pieces` emits pieces of some
units keyed by document and place, and one shuffle brings each document's pieces
together in order. :func:`digests` reads that stream, hashes the output as it
passes, finds the parts again by their marks alone, sorts the pieces back within
the partition and hashes the restored text.

Defined results: a null text counts as empty and stays plain, as does a text that
contains a mark itself. A null id is hashed as an empty one. Repeated rows are kept
apart, each with its own result. An empty table gives an empty table, and further
columns of any name are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKS = (PREFIX, MIDDLE, SUFFIX)  # in the order of the parts in the text
PIECE_UNITS = 4096
PIECE_BYTES = 1 << 16

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def unit_ends(text: bytes) -> np.ndarray:
    """End offset of each unit: white space and the word behind it. White space
    at the end of the text is a unit of its own."""
    space = np.append(_SPACE[np.frombuffer(text, np.uint8)], True)
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    return np.append(ends, len(text)) if len(text) and space[-2] else ends


def choose_form(text: bytes, draw: int, spm_draw: int, rate: int, spm_rate: int) -> str:
    """plain, psm or spm, by two draws compared with percentages."""
    if not text or any(mark in text for mark in MARKS) or draw % 100 >= rate:
        return "plain"
    return "spm" if spm_draw % 100 < spm_rate else "psm"


def cut_pieces(text: bytes, ends: np.ndarray, start: int, stop: int) -> Iterator[bytes]:
    """text[start:stop] in pieces of whole units; a piece beyond PIECE_BYTES is
    cut again, between characters."""
    inner = ends[np.searchsorted(ends, start, "right") : np.searchsorted(ends, stop)]
    bounds = [start, *inner[PIECE_UNITS - 1 :: PIECE_UNITS].tolist(), stop]
    for low, high in zip(bounds, bounds[1:]):
        while high - low > PIECE_BYTES:
            cut = low + PIECE_BYTES
            while text[cut] & 0xC0 == 0x80:
                cut -= 1
            yield text[low:cut]
            low = cut
        yield text[low:high]


def _arrange(text: bytes, key: str, rate: int, spm_rate: int) -> tuple[int, str, Iterator[bytes]]:
    """Number of units, form and output pieces of one text."""
    ends = unit_ends(text)
    digest = hashlib.sha256(key.encode()).hexdigest()
    first, second, draw, spm_draw = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    form = choose_form(text, draw, spm_draw, rate, spm_rate)
    if form == "plain":
        return len(ends), form, cut_pieces(text, ends, 0, len(text))
    offsets = np.append(0, ends)
    a, b = sorted(int(offsets[h % len(offsets)]) for h in (first, second))
    parts = {PREFIX: (0, a), MIDDLE: (a, b), SUFFIX: (b, len(text))}
    order = (SUFFIX, PREFIX, MIDDLE) if form == "spm" else (PREFIX, SUFFIX, MIDDLE)

    def pieces():
        for mark in order:
            yield mark
            yield from cut_pieces(text, ends, *parts[mark])

    return len(ends), form, pieces()


PIECES = "row long, doc_id string, n_units long, form string, place long, piece binary"


def _batches(rows: Iterator[tuple], schema: pa.Schema, piece_at: int) -> Iterator[pa.RecordBatch]:
    """Arrow batches of about 4 MB of pieces."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + len(row[piece_at] or b"")
        if size > 1 << 22:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def arranged_pieces(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    seed: int = 42,
    rate: int = 50,
    spm_rate: int = 80,
) -> DataFrame:
    """The rearranged texts as pieces: ``row`` tells input rows apart, ``place``
    orders a row's pieces, which joined give its output. ``rate`` is the percentage
    of texts to rearrange, ``spm_rate`` that of these with the suffix first.

    All pieces of a row lie in one partition, in order.
    """
    schema = pa.schema([
        ("row", pa.int64()), ("doc_id", pa.string()), ("n_units", pa.int64()), ("form", pa.string()),
        ("place", pa.int64()), ("piece", pa.binary()),
    ])

    def emit(batches):
        def rows():
            for batch in batches:
                for row, name, text in zip(*(c.to_pylist() for c in batch.columns)):
                    n, form, pieces = _arrange(text or b"", f"{seed}:{name or ''}", rate, spm_rate)
                    empty = True
                    for place, piece in enumerate(pieces):
                        yield row, name, n, form, place, piece
                        empty = False
                    if empty:
                        yield row, name, n, form, 0, b""

        return _batches(rows(), schema, 5)

    texts = docs.select(
        F.monotonically_increasing_id().alias("row"),
        docs[f"`{id_column}`"].cast("string"),
        docs[f"`{text_column}`"].cast("binary"),
    )
    return texts.mapInArrow(emit, PIECES).repartition("row").sortWithinPartitions("row", "place")


def arranged_texts(pieces: DataFrame) -> DataFrame:
    """One row per document with its whole output (doc_id, form, text)."""
    in_order = F.array_sort(F.collect_list(F.struct("place", F.col("piece").cast("string").alias("piece"))))
    return pieces.groupBy("row", "doc_id", "form").agg(
        F.array_join(F.transform(in_order, lambda p: p.piece), "").alias("text")
    ).drop("row")


def _rows(batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _characters(piece: bytes) -> int:
    return len(piece.translate(None, bytes(range(0x80, 0xC0))))  # without continuation bytes


def digests(pieces: DataFrame) -> DataFrame:
    """One row per document, from :func:`arranged_pieces`: doc_id, n_units, form,
    prefix_chars and middle_chars (null if plain), and the SHA-256 of the output and
    of the text restored from it."""
    last = 1 << 62
    found = pa.schema([
        ("row", pa.int64()), ("doc_id", pa.string()), ("n_units", pa.int64()), ("form", pa.string()),
        ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output_sha256", pa.string()),
        ("place", pa.int64()), ("piece", pa.binary()),
    ])

    def read_output(batches):
        """Pieces with their place in the original text, and one row behind each
        document's pieces that says what is known of it."""

        def rows():
            current = None
            for row, name, n, form, _, piece in _rows(batches):
                if row != current:
                    if current is not None:
                        yield closing()
                    current, digest, part, count, chars = row, hashlib.sha256(), 0, 0, [0, 0, 0]

                    def closing(row=row, name=name, n=n, form=form, digest=digest, chars=chars):
                        prefix, middle = (None, None) if form == "plain" else chars[:2]
                        return row, name, n, form, prefix, middle, digest.hexdigest(), last, None

                digest.update(piece)
                if form != "plain" and piece in MARKS:
                    part = MARKS.index(piece)
                    continue
                chars[part] += _characters(piece)
                count += 1
                yield row, None, None, None, None, None, None, (part << 40) + count, piece
            if current is not None:
                yield closing()

        return _batches(rows(), found, 8)

    def restore(batches):
        def rows():
            digest = hashlib.sha256()
            for _, name, n, form, prefix, middle, output, place, piece in _rows(batches):
                if place < last:
                    digest.update(piece)
                else:
                    yield name, n, form, prefix, middle, output, digest.hexdigest(), None
                    digest = hashlib.sha256()

        schema = pa.schema([*list(found)[1:7], ("restored_sha256", pa.string()), ("piece", pa.binary())])
        return _batches(rows(), schema, 7)

    summary = "doc_id string, n_units long, form string, prefix_chars long, middle_chars long, output_sha256 string"
    # Rows stay in their partitions, so the second sort needs no shuffle.
    back = pieces.mapInArrow(read_output, f"row long, {summary}, place long, piece binary")
    restored = back.sortWithinPartitions("row", "place")
    return restored.mapInArrow(restore, f"{summary}, restored_sha256 string, piece binary").drop("piece")
