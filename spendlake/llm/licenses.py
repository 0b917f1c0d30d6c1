"""Licence scans with a positional index of rare licence words.

Templates are licence phrases and notices as word sequences. Every template
is posted under its rarest words, by their frequency in all scanned texts,
together with their positions. A text's licence words are looked up from the
rarest on; an occurrence fixes where the template would start, the postings of
the other rare words must agree with that start, and the template's mandatory
words are then checked one by one at their places.

Exact phrases (``BASE_PHRASES``) must match in full, so all their places are
found. A notice (``NOTICES``) matches where its key phrase stands in full and
at least ``NOTICE_SHARE`` of its other words stand at their places.

Null and empty texts have no words and no licence. Repeated rows are scanned
each. A text column of any length is read whole. A document column named like
the result column is replaced by it.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from spendlake.llm.texts import annotate, plain_words, word_frequencies

# Label, phrase: places of these phrases are reported as base matches.
BASE_PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)

# Label, key phrase, notice text around it (the key phrase is part of it).
NOTICES = (
    ("mit", "permission is hereby granted free of charge",
     "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache", "licensed under the apache license", "licensed under the apache license version 2 0"),
    ("gpl", "gnu general public license", "under the terms of the gnu general public license"),
    ("lgpl", "gnu lesser general public license", "gnu lesser general public license"),
    ("agpl", "gnu affero general public license", "gnu affero general public license"),
    ("bsd", "redistribution and use in source and binary forms",
     "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd", "bsd license", "bsd license"),
    ("mpl", "mozilla public license", "mozilla public license"),
    ("epl", "eclipse public license", "eclipse public license"),
    ("isc", "isc license", "isc license"),
    ("unlicense", "released into the public domain",
     "this is free and unencumbered software released into the public domain"),
    ("cc0", "cc0 1 0", "cc0 1 0"),
    ("cc-by", "cc by 4 0", "cc by 4 0"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc"),
    ("cc-by-nd", "cc by nd", "licensed under cc by nd"),
    ("cc-by", "creative commons attribution", "creative commons attribution license"),
    ("proprietary", "all rights reserved", "all rights reserved"),
)
NOTICE_SHARE = 0.6
RARE_WORDS = 2

RESULT = "licence"
_SCHEMA = (
    f"{RESULT} struct<n_words: long, base_places: array<int>, base_labels: array<string>, "
    "labels: array<string>, score: double>"
)
_TYPE = pa.struct([
    ("n_words", pa.int64()), ("base_places", pa.list_(pa.int32())), ("base_labels", pa.list_(pa.string())),
    ("labels", pa.list_(pa.string())), ("score", pa.float64()),
])


class Template(NamedTuple):
    label: str
    words: tuple[bytes, ...]
    key_start: int
    key_length: int
    base: bool


def templates() -> list[Template]:
    """The base phrases and the notices, as words with their mandatory part."""
    found = [
        Template(label, tuple(plain_words(phrase.encode())), 0, len(phrase.split()), True)
        for label, phrase in BASE_PHRASES
    ]
    for label, key, notice in NOTICES:
        words, needed = plain_words(notice.encode()), plain_words(key.encode())
        start = next(i for i in range(len(words)) if words[i : i + len(needed)] == needed)
        found.append(Template(label, tuple(words), start, len(needed), False))
    return found


def scan_licenses(docs: DataFrame, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The documents (columns ``keep``, default all) with ``licence``:
    ``n_words``, ``base_places`` (first word of every base phrase match, words
    from 0, ascending), ``base_labels``, ``labels`` (base ones included) and
    ``score``, the largest share of a template's words found at their places
    (0 without a match)."""
    known = templates()
    frequency = word_frequencies(docs, text_column, {w for t in known for w in t.words})
    postings = _rare_word_postings(known, frequency)

    def prepare():
        return lambda texts: [pa.array([_scan(plain_words(t), known, postings) for t in texts], _TYPE)]

    return annotate(docs, text_column, _SCHEMA, prepare, keep)


def _rare_word_postings(known: list[Template], frequency: Counter) -> dict[bytes, list[tuple[int, int, tuple]]]:
    """Rarest key word -> (template, its position, the next rare words with theirs)."""
    postings: dict[bytes, list] = defaultdict(list)
    for number, template in enumerate(known):
        places = range(template.key_start, template.key_start + template.key_length)
        rare = sorted(places, key=lambda i: (frequency[template.words[i]], i))[:RARE_WORDS]
        others = tuple((i, template.words[i]) for i in rare[1:])
        postings[template.words[rare[0]]].append((number, rare[0], others))
    return dict(postings)


def _scan(words: list[bytes], known: list[Template], postings: dict) -> dict:
    places, base_labels, labels, score = [], set(), set(), 0.0
    last = len(words)
    for i, word in enumerate(words):
        if word not in postings:
            continue
        for number, position, others in postings[word]:
            start = i - position
            if any(not 0 <= start + p < last or words[start + p] != w for p, w in others):
                continue
            template = known[number]
            key, end = start + template.key_start, start + template.key_start + template.key_length
            if key < 0 or tuple(words[key:end]) != template.words[template.key_start :][: template.key_length]:
                continue
            there = sum(0 <= start + p < last and words[start + p] == w for p, w in enumerate(template.words))
            share = there / len(template.words)
            if share < NOTICE_SHARE:
                continue
            score = max(score, share)
            labels.add(template.label)
            if template.base:
                places.append(start)
                base_labels.add(template.label)
    return {
        "n_words": last, "base_places": sorted(places), "base_labels": sorted(base_labels),
        "labels": sorted(labels), "score": score,
    }
