"""Document fingerprints by winnowing, in built-in functions only.

A text is cut into tokens: single ideographs, and runs of other non-blank
characters, of at most twelve each so that text without blanks has tokens too.
Each token is hashed once, and a run of ``GRAM`` tokens has the polynomial of its
tokens' hashes as its own, as a rolling hash does; of each ``WINDOW`` consecutive hashes the
smallest is kept, the rightmost one on ties, with its position. Two texts that
share ``WINDOW + GRAM - 1`` tokens in a row therefore share a kept hash, and no
match shorter than ``GRAM`` tokens is ever reported.

Letter case counts. Equal texts have equal fingerprints. Null and empty texts
and texts of blanks alone have an empty fingerprint; two empty ones are alike
(1.0), an empty and another one are not (0.0). Texts are read whole.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, functions as F

GRAM = 5
WINDOW = 16
TOKEN = r"\p{IsIdeographic}|[^\s\p{IsIdeographic}]{1,12}"
_LAST = (1 << 32) - 1
_BASE = 1_000_003
_POWERS = [pow(_BASE, GRAM - 1 - i, (1 << 28) - 57) for i in range(GRAM)]


def fingerprint(text: Column) -> Column:
    """array<struct<hash: int, position: int>>, by position (token of the text,
    from 0) of the k-gram's first token."""
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), F.lit(0))
    return _let(tokens, lambda t: _let(_gram_hashes(t), lambda h: F.transform(_window_minima(h), _unpack)))


def likeness(a: Column, b: Column) -> Column:
    """Share of the kept hashes of two fingerprints that both have, 0 to 1.
    Takes the hashes alone (``fingerprint(text)["hash"]``)."""
    common, union = F.size(F.array_intersect(a, b)), F.size(F.array_union(a, b))
    return F.when(union == 0, F.lit(1.0)).otherwise(common / union)


def as_text(prints: Column) -> Column:
    """A fingerprint as text: hash@position, separated by blanks."""
    return F.array_join(F.transform(prints, lambda p: F.concat(F.hex(p["hash"]), F.lit("@"), p["position"])), " ")


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _gram_hashes(tokens: Column) -> Column:
    """One number per k-gram: 31 bits of hash above 32 bits that fall with the
    position, so that the smallest number is the rightmost smallest hash."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(tokens) - GRAM, F.lit(0)))

    # 31 bits times 28 bits, five times, stays below 63 bits.
    once = F.transform(tokens, lambda t: F.shiftrightunsigned(F.xxhash64(t), 33))

    def pack(hashes: Column, start: Column) -> Column:
        terms = [F.coalesce(F.get(hashes, start + i), F.lit(0)) * power for i, power in enumerate(_POWERS)]
        gram = F.xxhash64(functools.reduce(lambda a, b: a + b, terms))
        return F.shiftleft(F.shiftrightunsigned(gram, 33), 32) + (F.lit(_LAST) - start)

    grams = _let(once, lambda hashes: F.transform(starts, lambda start: pack(hashes, start)))
    return F.when(F.size(tokens) == 0, F.array().cast("array<bigint>")).otherwise(grams)


def _window_minima(hashes: Column) -> Column:
    """Distinct minima of all windows, by doubling the window's length."""
    minima, length = hashes, 1
    while length < WINDOW:
        shift = min(length, WINDOW - length)
        minima = _let(minima, lambda m: F.zip_with(
            m, F.slice(m, F.lit(shift + 1), F.greatest(F.size(m) - shift, F.lit(0))), lambda x, y: F.least(x, y)
        ))
        length += shift
    return F.array_distinct(F.slice(minima, F.lit(1), F.greatest(F.size(hashes) - WINDOW + 1, F.lit(1))))


def _unpack(packed: Column) -> Column:
    position = F.lit(_LAST) - packed.bitwiseAND(F.lit(_LAST))
    return F.struct(F.shiftright(packed, 32).cast("int").alias("hash"), position.cast("int").alias("position"))
