"""Infer each report file's column types from its values.

The optional typed load of a raw report guesses a type per column from the
file's values. Here one aggregation per file tests, for each column,
whether every non-null value reads as each candidate type. The
narrowest type all values satisfy wins, in the order int, bigint, double,
boolean, date, timestamp, else string; a column with no values is string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.config import RAW_FIELDS

INT_PATTERN = r"^[+-]?[0-9]+$"
DOUBLE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
BOOLEAN_PATTERN = r"^(?i)(true|false)$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?$"

CANDIDATES = (
    ("int", lambda v: v.rlike(INT_PATTERN) & v.try_cast("int").isNotNull()),
    ("bigint", lambda v: v.rlike(INT_PATTERN) & v.try_cast("bigint").isNotNull()),
    ("double", lambda v: v.rlike(DOUBLE_PATTERN)),
    ("boolean", lambda v: v.rlike(BOOLEAN_PATTERN)),
    ("date", lambda v: v.rlike(DATE_PATTERN) & v.try_cast("date").isNotNull()),
    (
        "timestamp",
        lambda v: (v.rlike(DATE_PATTERN) & v.try_cast("date").isNotNull())
        | (v.rlike(TIMESTAMP_PATTERN) & v.try_cast("timestamp").isNotNull()),
    ),
)


def infer_column_types(lines: DataFrame) -> DataFrame:
    """One row per file_id and raw column: position, inferred_type and how
    many non-null values the guess rests on."""
    # One aggregation over all columns per file, then its single row is unpivoted.
    def misses(name: str, test) -> Column:
        value = F.col(name)
        return F.count(F.when(value.isNotNull() & ~F.coalesce(test(value), F.lit(False)), 1))

    measures = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("position"),
            F.count(name).alias("non_null_values"),
            *[misses(name, test).alias(f"_not_{kind}") for kind, test in CANDIDATES],
        ).alias(f"_{position}")
        for position, name in enumerate(RAW_FIELDS, start=1)
    ]
    per_file = lines.groupBy("file_id").agg(*measures)
    stats = per_file.select("file_id", F.inline(F.array(*[f"_{i}" for i in range(1, len(RAW_FIELDS) + 1)])))
    choice = F.lit("string")
    for name, _ in reversed(CANDIDATES):
        choice = F.when(F.col(f"_not_{name}") == 0, F.lit(name)).otherwise(choice)
    choice = F.when(F.col("non_null_values") == 0, F.lit("string")).otherwise(choice)
    return stats.select("file_id", "column_name", "position", choice.alias("inferred_type"), "non_null_values")
