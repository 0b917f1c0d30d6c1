"""The three raw tables the load jobs receive.

* ``expense_files``: one row per landing of a report file (the manifest).
* ``expense_lines``: data lines of standard-layout files, already split into
  their eight CSV fields, all still text.
* ``report_text_lines``: raw CSV text of files delivered in another layout,
  one row per physical line; line 1 is the header.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

FILES = "expense_files"
LINES = "expense_lines"
TEXT_LINES = "report_text_lines"


@dataclass(frozen=True)
class RawTables:
    files: DataFrame
    lines: DataFrame
    text_lines: DataFrame

    def only_files(self, files: DataFrame) -> RawTables:
        """The same lines with another manifest (a subset of landings)."""
        return RawTables(files, self.lines, self.text_lines)


def read_raw(spark: SparkSession, folder: str) -> RawTables:
    """Read the three raw tables stored as Parquet under ``folder``."""
    return RawTables(
        files=spark.read.parquet(f"{folder}/{FILES}.parquet"),
        lines=spark.read.parquet(f"{folder}/{LINES}.parquet"),
        text_lines=spark.read.parquet(f"{folder}/{TEXT_LINES}.parquet"),
    )
