"""Conversation repair, fill-in-the-middle and vector links against plain versions."""

from __future__ import annotations

import hashlib
import itertools
import math
import re

import numpy as np
import pytest

from spendlake.llm import conversation_repair as repair
from spendlake.llm import middle_filling, vector_graph

TURNS = "conv_id long, turn long, role string, text string, CONV string, block int"
SOUND = re.compile("(s?(ua)+)?")


def cheapest_by_trying_all(turns: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Least (cost, letters) and the repaired turns, over every list of edits with
    up to three insertions."""
    seen, kinds = set(), []
    for role, text in turns:
        body = text.strip(" \t\n\v\f\r")
        kinds.append("gone" if not body or (role, text) in seen else "cut" if body[-1] not in ".!?" else "whole")
        seen.add((role, text))
    found = []
    inserted = [[r for r in combo if r] for combo in itertools.product((None, "user", "assistant"), repeat=2)]
    gaps = [g for g in itertools.product(range(len(inserted)), repeat=len(turns) + 1)
            if sum(len(inserted[i]) for i in g) <= 3]
    choices = [["D"] if k == "gone" else ["D", "K", "user", "assistant"] for k in kinds]
    for edits in itertools.product(*choices):
        for gap in gaps:
            cost, letters, result = 0, "", []
            for i in range(len(turns) + 1):
                for role in inserted[gap[i]]:
                    cost, letters = cost + 5, letters + "I"
                    result.append((role, ""))
                if i == len(turns):
                    break
                edit, (role, text) = edits[i], turns[i]
                letters += edit if edit in "DK" else "R"
                cost += {"D": 2, "K": 0}.get(edit, 1) + (5 if edit != "D" and kinds[i] == "cut" else 0)
                if edit != "D":
                    result.append((role if edit == "K" else edit, text))
            if SOUND.fullmatch("".join(role[:1] or "-" for role, _ in result)):
                found.append((cost, letters, "\n".join(f"{r}:{t}" for r, t in result)))
    return min(found)


# Made-up chat turns.
CONVERSATIONS = {
    1: [("user", "Hi."), ("assistant", "Hello!")],
    2: [("assistant", "Hello!"), ("user", "Hi.")],
    3: [("system", "Be kind."), ("user", "Why?"), ("user", "Why?"), ("assistant", "Because")],
    4: [("tool", "42."), ("user", " \t"), ("assistant", "Yes.")],
    5: [("", "No role."), ("user", "cut off")],
    6: [("user", "One."), ("system", "Two."), ("assistant", "Three.")],
    7: [("user", "Alone?")],
}


def test_repairs_are_the_cheapest(spark):
    rows = [(c, 100 * i, role, text, "x", 1) for c, turns in CONVERSATIONS.items() for i, (role, text) in enumerate(turns)]
    turns, report = repair.repair_conversations(spark.createDataFrame(rows[::-1], TURNS))
    texts = {r.conv: r.repaired_sha256 for r in repair.repaired_digests(turns).collect()}
    found = {r.conv: (r.cost, r.audit, texts[r.conv]) for r in report.collect()}
    for conv, given in CONVERSATIONS.items():
        cost, letters, text = cheapest_by_trying_all(given)
        assert found[conv] == (cost, letters, hashlib.sha256(text.encode()).hexdigest()), conv


def test_faults_are_counted_across_blocks(spark):
    # Made-up chat turns; numbers far apart fall into different blocks.
    rows = [
        (1, None, None, None, "", 0), (1, 0, "user", "A.", "", 0), (1, 500, "user", "A.", "", 0),
        (1, 500, "user", "A.", "", 0), (1, 503, "assistant", "B", "", 0), (1, 504, "user", "C.", "", 0),
    ]
    _, report = repair.repair_conversations(spark.createDataFrame(rows, TURNS))
    (row,) = report.collect()
    assert (row.blank, row.duplicate, row.truncated, row.gaps, row.illegal) == (1, 2, 1, 505 - 4, 3)


def test_long_conversations_parse_alike_in_any_blocks(spark, monkeypatch):
    rows = [(1, i, ("user", "assistant", "system")[i * i % 7 % 3], f"t{i % 37}" + ".," [i % 5 == 0], "", 0) for i in range(300)]
    frame = spark.createDataFrame(rows, TURNS)
    whole = {}
    for size in (1000, 64, 3):
        monkeypatch.setattr(repair, "BLOCK_TURNS", size)
        turns, report = repair.repair_conversations(frame)
        whole[size] = [tuple(r) for r in report.collect()] + [tuple(r) for r in repair.repaired_digests(turns).collect()]
    assert whole[1000] == whole[64] == whole[3]


def test_no_conversations(spark):
    turns, report = repair.repair_conversations(spark.createDataFrame([], TURNS))
    assert turns.count() == report.count() == repair.repaired_digests(turns).count() == 0


TEXTS = [
    None, "", " ", "word", " two words\n", "tail  \t", "é" * 70_000 + " ü " * 9_000, "a <P> b c", "x y z",
    *[f"number {i} of some texts,\nwith ümlauts and  gaps {i}" for i in range(60)],
]


def test_middle_filling_restores_every_text(spark):
    rows = [(i, text, "x", "x", 1) for i, text in enumerate(TEXTS)] + [(3, "word", "x", "x", 1), (None, "no id at all", "", "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ROW string, piece string, place int")
    pieces = middle_filling.arranged_pieces(docs, rate=80)
    found = middle_filling.digests(pieces).collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert sorted(r.restored_sha256 for r in found) == sorted(sha(r[1] or "") for r in rows)
    outputs = {r.doc_id: (r.form, r.text) for r in middle_filling.arranged_texts(pieces).collect()}
    forms = set()
    for row in found:
        form, text = outputs[row.doc_id]
        whole = TEXTS[int(row.doc_id)] or "" if row.doc_id else "no id at all"
        units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", whole)
        assert (row.form, row.output_sha256, row.n_units) == (form, sha(text), len(units))
        forms.add(form)
        if form == "plain":
            assert text == whole and row.prefix_chars is None
            continue
        parts = re.fullmatch(
            "<P>(?P<p>.*)<S>(?P<s>.*)<M>(?P<m>.*)" if form == "psm" else "<S>(?P<s>.*)<P>(?P<p>.*)<M>(?P<m>.*)", text, re.S
        )
        assert parts["p"] + parts["m"] + parts["s"] == whole
        assert (row.prefix_chars, row.middle_chars) == (len(parts["p"]), len(parts["m"]))
    assert forms == {"plain", "psm", "spm"}


def test_no_texts_to_fill(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert middle_filling.digests(middle_filling.arranged_pieces(docs)).count() == 0


def groups_by_all_pairs(vectors: dict[int, list], threshold: float) -> dict[int, tuple[int, int]]:
    usable = {
        i: np.array(v, float) / math.hypot(*v)
        for i, v in vectors.items()
        if v and all(x is not None and math.isfinite(x) for x in v) and any(v)
    }
    near = {i: {j for j in usable if j != i and usable[i] @ usable[j] >= threshold} for i in usable}
    found = {}
    for i in vectors:
        reached, todo = {i}, [i]
        while todo:
            new = near.get(todo.pop(), set()) - reached
            reached |= new
            todo += new
        found[i] = len(near.get(i, ())), min(reached)
    return found


@pytest.mark.parametrize("region_rows", [12_000, 150])
def test_vector_links_match_all_pairs(spark, monkeypatch, region_rows):
    monkeypatch.setattr(vector_graph, "SHARD_ROWS", 50)
    monkeypatch.setattr(vector_graph, "REGION_ROWS", region_rows)
    random = np.random.default_rng(5)
    centres = random.normal(size=(30, 16))
    near = centres[random.integers(0, 30, 300)] + random.normal(size=(300, 16)) * 0.12
    large = centres[0] + random.normal(size=(250, 16)) * 0.1
    rows = np.concatenate([near, large, random.normal(size=(300, 16))]).tolist()
    rows += [rows[0], rows[0], [2 * x for x in rows[1]], None, [0.0] * 16, [None] * 16, [math.nan] * 16, [math.inf] * 16, []]
    vectors = dict(enumerate(rows, 7))
    frame = spark.createDataFrame(
        [(i, v, "x", 0) for i, v in vectors.items()], "vec_id long, embedding array<double>, NODE string, links int"
    )
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_graph.near_duplicates(frame).collect()}
    wanted = groups_by_all_pairs(vectors, 0.95)
    assert found.keys() == wanted.keys()
    assert all(found[i][0] <= wanted[i][0] for i in wanted)
    assert sum(n for n, _ in found.values()) >= 0.98 * sum(n for n, _ in wanted.values())
    assert sum(found[i][1] == wanted[i][1] for i in wanted) >= 0.98 * len(wanted)


def test_vector_recall_is_measured_against_all_pairs(spark):
    rows = [(i, [1.0, i / 100]) for i in range(60)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert vector_graph.recall(frame, vector_graph.near_duplicates(frame)) >= 0.95
    nothing = frame.selectExpr("vec_id", "0L as n_links")
    assert vector_graph.recall(frame, nothing) == 0


def test_no_vectors(spark):
    frame = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_graph.near_duplicates(frame).count() == 0
