"""Cheapest repair of conversations by weighted interval parsing.

A sound conversation is empty, or an optional system turn followed by pairs of a
user's and an assistant's turn. Each turn may be kept (K, cost 0), given the role
user or assistant (R, 1) or deleted (D, 2); an empty turn of either role may be
inserted anywhere (I, 5). Blank turns and repetitions must be deleted, and a
truncated turn that stays costs 5 more. Of all cheapest repairs the one whose edit
letters come first in ASCII order is taken.

The repair grammar is in Chomsky normal form. Its symbols name what is expected
before and after a span of turns, its rules join two neighbouring spans, and its
terminal cells are the edits of one turn, closed under insertion. A cell holds the
least (cost, letters) of its symbol. As symbols name both ends, every split of a span
gives the same cells; so spans are joined from the bottom up in halves, and a long
conversation can be parsed in blocks that different tasks hold:

1. turns are grouped into blocks of ``BLOCK_TURNS`` turn numbers, and each block is
   parsed to its cells;
2. a conversation's block cells, without texts, are joined, which settles each block's
   letters;
3. each block applies its letters, and the repaired turns are hashed in order.

Defined results: a null role or text is read as one blank, turns are ordered by
number with nulls first, then by role and text. Rows without a conversation id form
one conversation. Conversations without turns do not appear. Further columns of any
name are ignored.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from spendlake.session import materialize

BLOCK_TURNS = 64
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5

# What may come next: the start, after a system, a user's, an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
RULES = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
ACCEPTED = (START, ASSISTANT)
SOUND_PAIRS = ("su", "ua", "au")

Cells = dict[tuple[int, int], tuple[int, str]]


def _cheapest(options) -> Cells:
    cells: Cells = {}
    for symbol, cost, letters in options:
        if symbol not in cells or (cost, letters) < cells[symbol]:
            cells[symbol] = cost, letters
    return cells


def join_cells(left: Cells, right: Cells) -> Cells:
    """Cells of two neighbouring spans together."""
    return _cheapest(
        ((p, r), cost + more, letters + further)
        for (p, q), (cost, letters) in left.items()
        for (start, r), (more, further) in right.items()
        if q == start
    )


def _insertions() -> Cells:
    """Cells of an empty span: the cheapest insertions between any two states."""
    step = _cheapest(
        [((p, p), 0, "") for p in range(4)]
        + [((p, q), INSERT, "I") for role in "ua" for p, q in RULES[role].items()]
    )
    return join_cells(join_cells(step, step), step)


INSERTIONS = _insertions()


@functools.cache
def turn_cells(kind: str) -> Cells:
    """Cells of one turn. Its kind is the role's initial, in upper case if the turn
    is truncated, or ``-`` if it must be deleted."""
    edits = [((p, p), DELETE, "D") for p in range(4)]
    if kind != "-":
        extra = TRUNCATED if kind.isupper() else 0
        edits += [((p, q), KEEP + extra, "K") for p, q in RULES.get(kind.lower(), {}).items()]
        edits += [((p, q), REROLE + extra, "R") for role in "ua" for p, q in RULES[role].items()]
    return join_cells(join_cells(INSERTIONS, _cheapest(edits)), INSERTIONS)


@functools.lru_cache(1 << 14)
def _short_span(kinds: str) -> Cells:
    return turn_cells(kinds) if len(kinds) == 1 else join_halves([turn_cells(k) for k in kinds])


def join_halves(spans: list[Cells]) -> Cells:
    """Cells of neighbouring spans, joined in pairs until one is left."""
    while len(spans) > 1:
        pairs = [join_cells(a, b) for a, b in zip(spans[::2], spans[1::2])]
        spans = pairs + spans[len(pairs) * 2 :]
    return spans[0] if spans else INSERTIONS


def parse(kinds: str) -> Cells:
    """Cells of a span of turns, each given by its kind."""
    return join_halves([_short_span(kinds[i : i + 8]) for i in range(0, len(kinds), 8)])


def best_repair(cells: Cells) -> tuple[int, str]:
    """Least cost and its letters for a whole conversation."""
    return min(cells[START, end] for end in ACCEPTED)


def apply_letters(letters: str, turns: Iterator[tuple[str, str]], state: int) -> Iterator[tuple[str, str]]:
    """The repaired turns (role, text) of a block that starts in ``state``."""
    for letter in letters:
        role, text = ("", "") if letter == "I" else next(turns)
        if letter == "D":
            continue
        if letter != "K":
            role = "assistant" if state == USER else "user"
        state = RULES[role[0]][state]
        yield role, text


def state_after(letters: str, kinds: str, state: int) -> int:
    """What has been read once a block's letters are applied."""
    turns = iter(kinds)
    for letter in letters:
        kind = "" if letter == "I" else next(turns)
        if letter != "D":
            role = kind.lower() if letter == "K" else "a" if state == USER else "u"
            state = RULES[role][state]
    return state


_BLANK = re.compile(r"[\x20\x09-\x0D]*")


def _kind(role: str, text: str, repeated: bool) -> tuple[str, str]:
    """(fault, kind) of a turn; the fault is empty for a sound one."""
    seen = text.rstrip(" \t\n\v\f\r")
    if not seen:
        return "blank", "-"
    if repeated:
        return "duplicate", "-"
    initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
    return ("", initial) if seen[-1] in ".!?" else ("truncated", initial.upper())


def _stream(batches, keys: int) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Groups of neighbouring rows with equal first columns."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    return groupby(rows, key=lambda row: row[:keys])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 512) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _in_blocks(turns: DataFrame, *first: str) -> DataFrame:
    """Turns in order, each block in one partition."""
    order = ["conv", "block", *first, "turn", "role", "text"]
    return turns.repartition("conv", "block").sortWithinPartitions(*order)


def repair_conversations(
    conversations: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """The repaired turns and a report.

    Turns: conv, block, part and turns, an array of (role, text); a conversation's
    arrays in order of block and part are its repaired turns. Report, one row per
    conversation: conv, gaps (turn numbers missing), blank, duplicate, truncated (turns
    by their first fault), illegal (neighbouring turns whose roles do not follow each
    other), cost and audit (the letters).
    """

    def text_of(name: str) -> Column:
        return F.coalesce(conversations[f"`{name}`"].cast("string"), F.lit(" "))

    turn = conversations[f"`{turn_column}`"].cast("long")
    turns = conversations.select(
        conversations[f"`{id_column}`"].alias("conv"),
        F.floor(turn / BLOCK_TURNS).alias("block"),
        turn.alias("turn"),
        text_of(role_column).alias("role"),
        text_of(text_column).alias("text"),
    )
    turns = turns.withColumn("said", F.unhex(F.md5(F.concat_ws("\0", "role", "text").cast("binary"))))
    again = turns.groupBy("conv", "said").agg(
        F.count("*").alias("times"), F.min(F.struct("turn")).alias("first")
    ).where("times > 1").select(F.col("conv").alias("conv_again"), F.col("said").alias("said_again"), "first")
    again = materialize(again, "repeated-turns")
    turns = turns.join(
        again, F.col("conv").eqNullSafe(F.col("conv_again")) & (F.col("said") == F.col("said_again")), "left"
    ).withColumn("later", F.col("first").isNotNull() & ~F.col("first.turn").eqNullSafe(F.col("turn"))).select(
        "conv", "block", "turn", "role", "text", "later"
    )

    parsed = materialize(_parse_blocks(turns), "parsed-blocks")
    settled = materialize(_settle(parsed), "settled-blocks")
    return _apply(turns, settled), _report(parsed, settled)


def _parse_blocks(turns: DataFrame) -> DataFrame:
    """One row per block: its turns' kinds, its cells, and what the report adds up."""
    conv_type = turns.schema["conv"].dataType.simpleString()
    counts = ["blank", "duplicate", "truncated", "illegal", "numbers"]
    schema = (
        f"conv {conv_type}, block long, kinds string, cells array<string>, opening string, closing string, "
        f"least long, most long, {', '.join(f'{c} long' for c in counts)}"
    )

    def run(batches):
        def rows():
            for (conv, block), group in _stream(batches, 2):
                kinds, before, opening, number = [], None, None, None
                found = dict.fromkeys(["", *counts], 0)
                least = most = None
                for _, _, turn, role, text, later in group:
                    fault, kind = _kind(role, text, later or before == (turn, role, text))
                    found[fault] += 1
                    kinds.append(kind)
                    initial = role[:1]
                    if before is None:
                        opening = initial
                    elif before[1][:1] + initial not in SOUND_PAIRS:
                        found["illegal"] += 1
                    if turn is not None:
                        least = turn if least is None else least
                        found["numbers"] += turn != number
                        number = most = turn
                    before = turn, role, text
                kinds = "".join(kinds)
                cells = [f"{p}{q}{cost} {letters}" for (p, q), (cost, letters) in parse(kinds).items()]
                yield (conv, block, kinds, cells, opening, initial, least, most, *(found[c] for c in counts))

        return _batches(rows(), arrow)

    conv = pa.field("conv", _arrow_type(turns, "conv"))
    arrow = pa.schema([
        conv, ("block", pa.int64()), ("kinds", pa.string()), ("cells", pa.list_(pa.string())), ("opening", pa.string()),
        ("closing", pa.string()), ("least", pa.int64()), ("most", pa.int64()), *((c, pa.int64()) for c in counts),
    ])
    return _in_blocks(turns).mapInArrow(run, schema)


def _arrow_type(frame: DataFrame, column: str) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(frame.schema[column].dataType)


def _read_cells(cells: list[str]) -> Cells:
    found = {}
    for cell in cells:
        cost, letters = cell[2:].split(" ")
        found[int(cell[0]), int(cell[1])] = int(cost), letters
    return found


def _settle(parsed: DataFrame) -> DataFrame:
    """The letters of each block in its conversation's cheapest repair, with the
    state that the block starts in and the repair's cost."""
    conv_type = parsed.schema["conv"].dataType.simpleString()
    arrow = pa.schema([
        pa.field("conv", _arrow_type(parsed, "conv")), ("block", pa.int64()), ("letters", pa.string()),
        ("state", pa.int64()), ("cost", pa.int64()),
    ])

    def run(batches):
        def rows():
            for (conv,), group in _stream(batches, 1):
                blocks = [(block, kinds, _read_cells(cells)) for _, block, kinds, cells in group]
                cost, letters = best_repair(join_halves([cells for *_, cells in blocks]))
                at, state = 0, START
                for block, kinds, _ in blocks:
                    start, left = at, len(kinds)
                    while left:
                        left -= letters[at] != "I"
                        at += 1
                    if block == blocks[-1][0]:
                        at = len(letters)
                    yield conv, block, letters[start:at], state, cost
                    state = state_after(letters[start:at], kinds, state)

        return _batches(rows(), arrow)

    blocks = parsed.select("conv", "block", "kinds", "cells").repartition("conv").sortWithinPartitions("conv", "block")
    return blocks.mapInArrow(run, f"conv {conv_type}, block long, letters string, state long, cost long")


def _apply(turns: DataFrame, settled: DataFrame) -> DataFrame:
    """The repaired turns of each block, in parts of about a megabyte. A block's
    letters come as one more row before its turns."""
    conv_type = turns.schema["conv"].dataType.simpleString()
    turn_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    arrow = pa.schema([
        pa.field("conv", _arrow_type(turns, "conv")), ("block", pa.int64()), ("part", pa.int64()), ("turns", turn_type),
    ])

    def run(batches):
        def rows():
            for (conv, block), group in _stream(batches, 2):
                letters, state = next(group)[2:4]
                given = (row[5:7] for row in group)
                part, held, size = 0, [], 0
                for role, text in apply_letters(letters, given, state):
                    held.append({"role": role, "text": text})
                    size += len(text)
                    if size > 1 << 20:
                        yield conv, block, part, held
                        part, held, size = part + 1, [], 0
                yield conv, block, part, held

        return _batches(rows(), arrow, 64)

    columns = ["conv", "block", "letters", "state", "turn", "role", "text"]
    edited = settled.select(columns[:4]).unionByName(turns.select("conv", "block", *columns[4:]), allowMissingColumns=True)
    ordered = _in_blocks(edited.withColumn("is_turn", F.col("letters").isNull()), "is_turn").select(columns)
    return ordered.mapInArrow(
        run, f"conv {conv_type}, block long, part long, turns array<struct<role string, text string>>"
    )


def _report(parsed: DataFrame, settled: DataFrame) -> DataFrame:
    at_borders = F.aggregate(
        F.array_sort(F.collect_list(F.struct("block", "opening", "closing"))),
        F.struct(F.lit(None).cast("string").alias("last"), F.lit(0).cast("long").alias("n")),
        lambda seen, b: F.struct(
            b.closing.alias("last"),
            (seen.n + F.when(F.concat(seen.last, b.opening).isin(*SOUND_PAIRS), 0).when(seen.last.isNull(), 0).otherwise(1))
            .cast("long").alias("n"),
        ),
        lambda seen: seen.n,
    )
    counted = parsed.groupBy("conv").agg(
        F.coalesce(F.max("most") - F.min("least") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"),
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")],
        (F.sum("illegal") + at_borders).alias("illegal"),
    )
    audits = settled.groupBy(F.col("conv").alias("conv_of")).agg(
        F.max("cost").alias("cost"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "letters"))), lambda b: b.letters), "")
        .alias("audit"),
    )
    return counted.join(audits, F.col("conv").eqNullSafe(F.col("conv_of"))).drop("conv_of")


def repaired_digests(turns: DataFrame) -> DataFrame:
    """conv and the SHA-256 of its repaired turns, each as ``role:text``, joined by
    line feeds. The parts of a conversation pass in order; none is held whole."""
    conv_type = turns.schema["conv"].dataType.simpleString()
    arrow = pa.schema([pa.field("conv", _arrow_type(turns, "conv")), ("repaired_sha256", pa.string())])

    def run(batches):
        def rows():
            for (conv,), group in _stream(batches, 1):
                digest, separator = hashlib.sha256(), ""
                for _, part in group:
                    for turn in part:
                        digest.update(f"{separator}{turn['role']}:{turn['text']}".encode())
                        separator = "\n"
                yield conv, digest.hexdigest()

        return _batches(rows(), arrow)

    in_order = turns.repartition("conv").sortWithinPartitions("conv", "block", "part").select("conv", "turns")
    return in_order.mapInArrow(run, f"conv {conv_type}, repaired_sha256 string")
