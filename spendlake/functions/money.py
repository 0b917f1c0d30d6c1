"""Money parsing and exact rounding, as JVM-side column expressions.

All arithmetic is decimal, so sums do not depend on row order and a line total
such as 0.145 x 3 rounds to 0.44 (binary floating point would give 0.43).
Rounding is half away from zero throughout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlake.config import COST_TYPE, LINE_TOTAL_TYPE, SPEND_TYPE

# A plain decimal number with optional edge spaces, sign, fraction and
# exponent: " 12.5 ", "-4.25", "1e3", ".5". Anything else is not a number.
NUMBER_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"

# Characters removed from a unit price before it is read.
CURRENCY_CHARS = ("$", ",")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(text: Column | str) -> Column:
    """Read text as a decimal(18,4), rounding half away from zero; null if
    it is not a plain number or does not fit."""
    t = _col(text)
    return F.when(t.rlike(NUMBER_PATTERN), F.trim(t).try_cast(COST_TYPE))


def strip_currency(text: Column | str) -> Column:
    """Delete every '$' and ',' (so '1,50' reads as 150, as the files mean)."""
    out = _col(text)
    for ch in CURRENCY_CHARS:
        out = F.replace(out, F.lit(ch), F.lit(""))
    return out


def parse_cost(text: Column | str) -> Column:
    """Unit price text to decimal(18,4): strip '$' and ',', then read."""
    return parse_decimal(strip_currency(text))


def parse_quantity(text: Column | str) -> Column:
    """Quantity text to decimal(18,4); fractions are kept."""
    return parse_decimal(text)


def quantity_as_int(quantity: Column | str) -> Column:
    """Whole-number quantity: truncated toward zero, null if out of int range."""
    return _col(quantity).try_cast("int")


def line_total(cost: Column | str, quantity: Column | str) -> Column:
    """Exact cost x quantity rounded to cents; null if either side is null."""
    return F.round(_col(cost) * _col(quantity), 2).cast(LINE_TOTAL_TYPE)


def cents(total: Column | str) -> Column:
    """A decimal sum rounded half away from zero to cents."""
    return F.round(_col(total), 2).cast(SPEND_TYPE)


def mean_in_cents(amount_sum: Column | str, count: Column | str) -> Column:
    """Exact mean of four-place amounts, rounded half away from zero to cents.

    The mean is computed from the sum in units of 1/10000 and the count with
    integer division, so no intermediate rounding can move a value across a
    half-cent boundary however large the group. Null when the count is 0.
    """
    s = _col(amount_sum)
    n = _col(count).cast("decimal(20,0)")
    units = (s * F.lit(10000)).cast("decimal(38,0)")
    halves = F.abs(units) * F.lit(2) + n * F.lit(100)
    divisor = n * F.lit(200)
    # Exact integer quotient: subtract the remainder before dividing.
    q = ((halves - F.pmod(halves, divisor)) / divisor).cast("decimal(38,0)")
    signed = F.when(units < 0, -q).otherwise(q)
    return F.when(n > 0, (signed / F.lit(100)).cast(SPEND_TYPE))
