"""Read text-delivered report files, binding fields by each file's header.

Files that arrive in a non-standard layout are stored one physical line per
row. Line 1 of each file is its header; every later line is one record. The
header names each column, so reordered columns, a correctly spelled
``Quantity`` and extra columns such as ``ApprovedBy`` all bind correctly: a
value is looked up by the position of its name in that file's header, never
by its position in the standard layout.

The header of each file is joined back to its records on ``file_id``. The
header side has one row per file; Spark broadcasts it when its size estimate
is small and otherwise shuffles, with adaptive execution splitting a file
that holds most of the lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.config import HEADER_ALIASES, RAW_FIELDS
from spendlake.functions.text import csv_fields


def _position(header: Column, name: str) -> Column:
    """1-based position of a column name in a header, trying aliases when
    the name itself is absent; 0 when neither appears."""
    pos = F.array_position(header, name)
    for alias in HEADER_ALIASES.get(name, ()):
        pos = F.when(pos > 0, pos).otherwise(F.array_position(header, alias))
    return pos


def bind_by_header(records: DataFrame, headers: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Records (file_id, line_no, values, *keep) with headers (file_id,
    header) to the eight raw fields; a column the header lacks is null."""
    joined = records.join(headers, "file_id")
    h = F.col("header")
    v = F.col("values")
    return joined.select(
        "file_id",
        "line_no",
        *[F.get(v, (_position(h, name) - 1).cast("int")).alias(name) for name in RAW_FIELDS],
        *keep,
    )


def csv_scan(text_lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rows of every text-delivered file: file_id, line_no and the eight raw
    fields, as text, plus the ``keep`` columns of the input lines. A file
    holding only a header gives no rows."""
    split = text_lines.select("file_id", "line_no", csv_fields("line").alias("values"), *keep)
    headers = split.where(F.col("line_no") == 1).select("file_id", F.col("values").alias("header"))
    records = split.where(F.col("line_no") > 1)
    return bind_by_header(records, headers, keep)
