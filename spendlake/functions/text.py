"""Text cleaning and CSV field splitting, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field after a leading comma: either a quoted field that ends at the
# next comma or at the end of the line (doubled quotes inside), or any run of
# non-comma characters. Matching against "," + line makes every match
# non-empty, so empty fields are never skipped. The quantifiers inside quotes are
# possessive: they never step back, so a field of any length needs no stack.
CSV_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*)'

# A whole token that is a well-formed quoted field.
QUOTED_FIELD_PATTERN = r'^"[^"]*+(?:""[^"]*+)*+"$'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_category(text: Column | str) -> Column:
    """Strip edge U+0020 spaces, then upper-case the first letter of each
    word and lower-case the rest; a word starts at the beginning or after a
    space, so 'food/drink' gives 'Food/drink' and a leading tab stays."""
    return F.initcap(_plain_sigma(F.trim(_col(text))))


def _plain_sigma(text: Column) -> Column:
    """Capital sigma as the small letter it has inside a word, so that letter
    case changes go letter by letter, at the end of a word too."""
    return F.replace(text, F.lit("\u03a3"), F.lit("\u03c3"))


def vendor_key(text: Column | str) -> Column:
    """Vendor name with edge spaces removed and letters lower-cased, used to
    find spellings of one supplier that differ only in case or padding."""
    return F.lower(F.translate(F.trim(_col(text)), "\u03a3\u0130", "\u03c3i"))


def csv_tokens(line: Column | str) -> Column:
    """Split one CSV line into raw tokens, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(CSV_FIELD_PATTERN), 1)


def csv_value(token: Column) -> Column:
    """One CSV token to its value: an empty unquoted field is null, a quoted
    field loses its wrapping quotes and has doubled quotes halved, and every
    other field is kept verbatim, spaces included."""
    inner = F.substring(token, 2, F.length(token) - 2)
    return (
        F.when(token == "", F.lit(None).cast("string"))
        .when(token.rlike(QUOTED_FIELD_PATTERN), F.replace(inner, F.lit('""'), F.lit('"')))
        .otherwise(token)
    )


def csv_fields(line: Column | str) -> Column:
    """Split one CSV line into its field values (array<string>)."""
    return F.transform(csv_tokens(line), csv_value)


def file_name(path: Column | str) -> Column:
    """The part of a path after its last '/', byte for byte; a path without
    '/' is its own file name."""
    return F.substring_index(_col(path), "/", -1)
