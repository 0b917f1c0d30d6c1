"""The training-data operators against plain Python versions on small rows.
All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlake.llm import (
    bit_model, decontaminate, licenses, mixing, quality, set_join, sharding, url_filter, warc,
    winnowing,
)
from spendlake.session import materialize, scratch_path

DOCS = "doc_id long, text string, source string, score string, contamination string"


def made_up(count: int, seed: int, length: int = 60) -> list[str]:
    words = [a + b for a in ("ka", "lo", "mi", "tu", "re") for b in ("s", "n", "to", "ra", "vel", "dim")]
    rng = random.Random(seed)
    return [" ".join(rng.choice(words) for _ in range(rng.randint(1, length))) for _ in range(count)]


@pytest.fixture(scope="module")
def docs(spark):
    """Plain texts, near copies, exact copies, nulls, blanks, a long text and
    columns named like results."""
    texts = made_up(40, 1)
    long = made_up(1, 2, 1)[0] + " " + " ".join(made_up(60, 3))
    texts += [long, long + " end", long, None, "", " \n", "One", "one", "x" * 5000]
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "own", "own") for i, t in enumerate(texts)]
    return materialize(spark.createDataFrame(rows, DOCS), "texts")


def empty(spark):
    return spark.createDataFrame([], DOCS)


def shingle_set(text: str | None) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_links_equal_all_pairs(spark, docs):
    base = made_up(1, 9, 1)[0] + " " + " ".join(made_up(8, 8))
    rng, edited = random.Random(5), []
    for _ in range(40):
        words = base.split()
        for _ in range(rng.randint(0, 8)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
        edited.append(" ".join(words))
    more = spark.createDataFrame([(100 + i, t) for i, t in enumerate(edited)], "doc_id long, text string")
    both = materialize(docs.select("doc_id", "text").union(more), "texts")
    sets = {r.doc_id: shingle_set(r.text) for r in both.collect()}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) > 0:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    links = set_join.shingle_links(both)
    assert {tuple(r) for r in links.collect()} == {(i, len(s), find(i)) for i, s in sets.items()}
    kept = {r.doc_id for r in set_join.keep_one_per_group(both, links).collect()}
    assert kept == {find(i) for i in sets}
    assert set_join.shingle_links(empty(spark)).count() == 0


def test_contamination_in_one_or_more_parts(spark, docs, monkeypatch):
    texts = {r.doc_id: r.text for r in docs.collect()}
    items = [(1, texts[40][50:250]), (2, "one"), (3, None), (4, "not in any text at all"), (5, texts[3])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def expected(text):
        words, hit, found = (text or "").lower().split(), set(), set()
        for item, passage in items:
            wanted = (passage or "").lower().split()
            for start in range(max(1, len(wanted) - 9) if wanted else 0):
                window = wanted[start : start + 10]
                for i in range(len(words) - len(window) + 1):
                    if words[i : i + len(window)] == window:
                        hit |= set(range(i, i + len(window)))
                        found.add(item)
        return len(words), len(hit), sorted(found)

    for limit in (decontaminate.MAX_PART_WORDS, 10):
        monkeypatch.setattr(decontaminate, "MAX_PART_WORDS", limit)
        marked = decontaminate.mark_contamination(docs, benchmark)
        got = {r.doc_id: (r.contamination.n_words, r.contamination.n_hit, r.contamination["items"]) for r in marked.collect()}
        assert got == {i: expected(t) for i, t in texts.items()}
    assert decontaminate.mark_contamination(empty(spark), benchmark).count() == 0
    assert decontaminate.clean_documents(decontaminate.mark_contamination(docs, benchmark.limit(0))).count() == len(texts)


def test_licenses(spark):
    texts = [
        "Released under the MIT License. mit-license!",
        "Licensed under the Apache License, Version 2.0",
        "GNU General Public License",
        "permission is hereby granted, free of charge, to any person obtaining a copy",
        "the license of mit", None, "",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.licence for r in licenses.scan_licenses(rows).collect()}
    assert [found[i].base_places for i in range(7)] == [[3, 5], [3], [1], [], [], [], []]
    assert [found[i].labels for i in range(7)] == [["mit"], ["apache"], ["gpl"], ["mit"], [], [], []]
    assert found[6].score == 0.0 and found[0].score == 1.0


def test_quality_tells_noise_from_prose(spark):
    prose = [(i, t, 1) for i, t in enumerate(made_up(150, 4))]
    noise = [(1000 + i, "$$ " * (5 + i % 40) + "AB!! AB!! " * 8, 0) for i in range(150)]
    rows = materialize(spark.createDataFrame(prose + noise, "doc_id long, text string, quality int"), "texts")
    model = quality.fit(quality.with_statistics(rows.where("doc_id % 2 = 0")), "quality")
    scored = quality.score(rows.where("doc_id % 2 = 1"), model).collect()
    assert sum((r.score >= 0.7) == (r.quality == 1) for r in scored) / len(scored) > 0.95
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in quality.score(odd, model).collect())
    assert quality.fit(quality.with_statistics(rows.where("quality = 1")), "quality") is None


def test_quality_reads_repetition_everywhere():
    at = quality.STATISTICS.index("distinct_nearby")
    varied, same = b" ".join(b"w%d" % i for i in range(100)), b"again " * 100
    opening, ending = (quality.text_statistics(t)[at] for t in (same + varied, varied + b" " + same))
    assert opening == pytest.approx(ending)
    assert quality.text_statistics(same)[at] < ending < quality.text_statistics(varied)[at]


def test_fingerprints(spark, docs):
    fp = winnowing.fingerprint(F.col("text"))
    rows = docs.select("doc_id", "text", fp.alias("fp")).collect()
    by_text: dict = {}
    for r in rows:
        assert by_text.setdefault(r.text or "", r.fp) == r.fp
        tokens = sum(-(-len(w) // 12) for w in (r.text or "").split())
        places = [p.position for p in r.fp]
        assert places == sorted(places)
        if tokens >= winnowing.WINDOW + winnowing.GRAM - 1:  # no window of grams without a kept one
            ends = [-1, *places, tokens - winnowing.GRAM + 1]
            assert max(b - a for a, b in zip(ends, ends[1:])) <= winnowing.WINDOW
    shared = " ".join(f"w{i}" for i in range(winnowing.WINDOW + winnowing.GRAM - 1))
    pair = spark.createDataFrame([("a b c " + shared + " d e f", "x " + shared + " y z")], "a string, b string")
    like = winnowing.likeness(winnowing.fingerprint(F.col("a"))["hash"], winnowing.fingerprint(F.col("b"))["hash"])
    assert pair.select(like).first()[0] > 0


def test_shards_fit(spark, docs):
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + sharding.ROW_BYTES
    largest = docs.agg(F.max(size)).first()[0]
    shards = sharding.assign_shards(docs, max_bytes=largest).groupBy("shard").agg(F.sum(size).alias("b"), F.count("*").alias("n"))
    rows = shards.collect()
    assert max(r.b for r in rows) <= largest and sum(r.n for r in rows) == docs.count() and len(rows) > 2
    names = [r.shard.split("-")[0] for r in rows]
    assert not any(a != b and b.startswith(a) for a in names for b in names)
    hot = spark.range(3000).select(F.lit(7).alias("doc_id"), F.lit("x" * 36).alias("text"))
    parts = sharding.assign_shards(hot, max_bytes=20_000).groupBy("shard").count().collect()
    assert max(r["count"] for r in parts) <= 200 and sum(r["count"] for r in parts) == 3000
    assert sharding.assign_shards(empty(spark)).count() == 0


def test_one_key_of_uneven_rows_fits_its_shards(spark):
    texts = F.when(F.col("id") % 4 == 0, F.repeat(F.lit("x"), 900)).when(F.col("id") == 5, F.repeat(F.lit("y"), 15_000))
    hot = spark.range(0, 4000, 1, 3).select(F.lit(7).alias("doc_id"), texts.alias("text"), "id", F.lit(1).alias("shard_key"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + sharding.ROW_BYTES
    sharded = materialize(sharding.assign_shards(hot, max_bytes=20_000), "sharded")
    assert sharded.columns == ["doc_id", "text", "id", "shard_key", "shard"]
    assert sharded.select("id").distinct().count() == sharded.count() == 4000
    held = [r.b for r in sharded.groupBy("shard").agg(F.sum(size).alias("b")).collect()]
    assert max(held) <= 20_000 and len(held) <= 3 * sum(held) / 20_000


def test_result_columns_replace_others_in_any_case(spark):
    rows = [(i, f"word{i} " * 9, "s", "own") for i in range(40)]
    schema = "doc_id long, text string, source string, {} string"
    assert sharding.assign_shards(spark.createDataFrame(rows, schema.format("SHARD")), max_bytes=500).where("shard = 'own'").count() == 0
    drawn = mixing.mix_sources(spark.createDataFrame(rows, schema.format("DRAW")))
    assert drawn.columns == ["doc_id", "text", "source", "draw"] and drawn.where("draw.tokens = 9").count() == 40
    marked = decontaminate.mark_contamination(
        spark.createDataFrame(rows, schema.format("Contamination")), spark.createDataFrame([(1, "word3 word3")], "item_id long, text string")
    )
    assert [r.doc_id for r in marked.where("contamination.n_hit > 0").collect()] == [3]
    model = url_filter.train(url_filter.labelled_urls(spark))
    judged = url_filter.filter_urls(spark.createDataFrame([(1, "http://a.com/", "own")], "page_id long, url string, HOST string"), model)
    assert judged.first().host == "a.com"


def test_mix_reaches_entropy_and_budget(spark):
    rows = [(i, "a b c d", "big" if i < 900 else f"small{i % 2}") for i in range(1000)]
    docs = materialize(spark.createDataFrame(rows, "doc_id long, text string, source string"), "texts")
    drawn = mixing.mix_sources(docs, max_epochs=3.0).groupBy("source").agg(F.sum("draw.tokens").alias("t"), F.max("draw.epoch").alias("e"))
    tokens = {r.source: r.t for r in drawn.collect()}
    assert all(t <= 3 * 4 * 50 for s, t in tokens.items() if s != "big")
    assert tokens["small0"] > 2.9 * 4 * 50 and tokens["big"] < 3600
    sizes = [(3600.0, 1), (200.0, 2)]
    exponent = mixing.mixing_exponent(sizes, 0.9, 1e9)
    weights = [s**exponent for s, n in sizes for _ in range(n)]
    shares = [w / sum(weights) for w in weights]
    assert abs(-sum(p * math.log(p) for p in shares) - 0.9 * math.log(3)) < 1e-6
    assert mixing.mix_sources(empty(spark)).count() == 0


def test_mix_lands_near_every_share(spark):
    # One source is a single text, one has a text as long as all its others.
    sizes = [("many", 10)] * 300 + [("one", 900)] + [("long", 400)] + [("long", 10)] * 40
    rows = [(i, "word " * n, source) for i, (source, n) in enumerate(sizes)]
    docs = materialize(spark.createDataFrame(rows, "doc_id long, text string, source string"), "texts")
    for budget in (40, 1000, 2000, 3000):
        drawn = mixing.mix_sources(docs, evenness=0.0, budget=budget).groupBy("source").agg(F.sum("draw.tokens"))
        got = dict(map(tuple, drawn.collect()))
        for source, whole, longest in (("many", 3000, 10), ("one", 900, 900), ("long", 800, 400)):
            share = budget * whole / 4700
            assert got[source] > 0
            assert abs(got[source] - share) <= longest / 2 + 1 or got[source] <= longest


def test_url_rules_and_model(spark):
    model = url_filter.train(url_filter.labelled_urls(spark))
    urls = ["http://a.example.com/x", "http://example.com/en/1", "https://WWW.example.com/en/1?q", "x://a.net/es/", None,
            "no scheme", "http://free-porn-casino.example.org/xxx/porn", "http://library.example.org/articles/2020"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(pages, model).collect()}
    assert got[0] == ("a.example.com", "/x", "com/", "allow")
    assert got[1][2:] == ("example.com/en/", "block") and got[2][2:] == ("www.example.com/en/", "allow")
    assert got[3][2:] == ("net/es/", "block") and got[4] == got[5] == ("", "", None, "allow")
    assert got[6][2:] == (None, "block") and got[7][2:] == (None, "allow")


def test_archives_round_trip(spark):
    big = "é" * 60_000
    html = {1: big, 2: big, 3: "short", 4: "short", 5: None, 6: "", 7: "WARC/1.1\r\n\r\n" * 200, 8: big}
    pages = spark.createDataFrame([(i, f"http://a/ {i}" if i % 2 else None, h) for i, h in html.items()],
                                  "page_id long, url string, html string")
    chunks = warc.in_chunks(warc.with_revisits(pages))
    files = materialize(warc.write_archives(chunks, scratch_path(spark, "warc")), "warc-files")
    read = warc.read_archives(files).orderBy("record_id", "chunk").collect()
    for i, text in html.items():
        mine, data = [r for r in read if r.record_id == i], (text or "").encode()
        assert [r.last for r in mine] == [False] * (len(mine) - 1) + [True]
        assert (mine[-1].bytes, mine[-1].digest) == (len(data), hashlib.sha1(data).hexdigest())
        revisit = i in (1, 2)
        assert (mine[0].record_type, mine[0].refers_to) == (("revisit", 8) if revisit else ("response", None))
        assert b"".join(bytes(r.data) for r in mine) == (b"" if revisit else data)


def test_language_model_tables_grow():
    codes = np.unique(np.random.default_rng(1).integers(1, 257, (500_000, 5)) @ (1 << 9 * np.arange(5)))
    model = bit_model.Model.train(codes, np.ones(len(codes), np.int64))
    assert model.tables.shape[1] >= bit_model.SLOTS_PER_CHARACTER * len(codes) > 1 << bit_model.LEAST_TABLE_BITS


def test_language_model_reads_over_word_borders():
    # Made-up texts in which the word before decides how the next one begins.
    texts = [[b"red", b"ab"], [b"sun", b"cd"]] * 50
    codes, _ = bit_model.characters([w for text in texts for w in (*text, bit_model.END)])
    model = bit_model.Model.train(*np.unique(codes, return_counts=True))
    words = [bit_model.END, b"red", b"sun", b"ab", b"cd"]
    fits, not_so = bit_model.spell([np.array([1, 3, 0]), np.array([2, 3, 0])], words, model)
    assert fits[1] > not_so[1] + 1
    # What stands before a text does not count, nor does where a block ends.
    alone = bit_model.characters([b"red", bit_model.END])[0]
    assert np.array_equal(bit_model.characters([b"sun", bit_model.END, b"red", bit_model.END])[0][-5:], alone)


def test_language_model_reads_on_over_blocks(monkeypatch):
    words = [bit_model.END, *sorted({w.encode() for t in made_up(50, 8) for w in t.split()}), b"a", b"b"]
    model = bit_model.Model.train(*np.unique(bit_model.characters(words[1:])[0], return_counts=True))
    text = np.r_[np.random.default_rng(3).integers(1, len(words), 900), 0]
    monkeypatch.setattr(bit_model, "RATE", 0.0)
    parts = bit_model.spell([text, text[:300], text[:0]], words, model)
    monkeypatch.setattr(bit_model, "BLOCK_WORDS", 10_000)
    whole = bit_model.spell([text], words, model)[0]
    assert np.allclose(parts[0], whole) and np.allclose(parts[1], whole[:300]) and not len(parts[2])


def test_language_model_refines_weights(monkeypatch):
    # Made-up words; the text spells in a way that the training words do not.
    known = sorted({w.encode() for t in made_up(50, 8) for w in t.split()})
    codes, _ = bit_model.characters(known)
    model = bit_model.Model.train(*np.unique(codes, return_counts=True))
    rng = random.Random(9)
    words = [bit_model.END, *("".join(rng.choices("kaslot", k=6)).encode() for _ in range(2000))]
    text = np.arange(1, len(words))
    refined, short = bit_model.spell([text, text[:100]], words, model)
    monkeypatch.setattr(bit_model, "RATE", 0.0)
    fixed = bit_model.spell([text], words, model)[0]
    size = bit_model.BLOCK_WORDS
    assert np.allclose(refined[:size], fixed[:size]) and np.allclose(short, fixed[:100])
    assert refined[size:].sum() > 0.98 * fixed[size:].sum()
