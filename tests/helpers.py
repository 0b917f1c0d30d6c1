"""Build small raw tables in a test: a manifest, pre-split lines and raw
CSV text, from CSV text written in the test itself."""

from __future__ import annotations

import csv
import datetime as dt
import io

from pyspark.sql import SparkSession

from spendlake.config import RAW_FIELDS
from spendlake.sources.raw import RawTables

FILES_SCHEMA = (
    "file_id bigint, path string, report_year int, unit_code string, landed_at timestamp, "
    "header string, parsed boolean"
)
LINES_SCHEMA = "file_id bigint, " + ", ".join(f"{c} string" for c in RAW_FIELDS)
TEXT_SCHEMA = "file_id bigint, line_no int, line string"


def utc(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=dt.timezone.utc)


class RawBuilder:
    """Collects landings; ``add`` takes the CSV text of one file."""

    def __init__(self) -> None:
        self.files: list[tuple] = []
        self.lines: list[tuple] = []
        self.text: list[tuple] = []

    def add(self, file_id: int, path: str, year: int, landed: dt.datetime, text: str, parsed: bool) -> RawBuilder:
        physical = text.strip("\n").split("\n")
        header = physical[0]
        self.files.append((file_id, path, year, "u1", landed, header, parsed))
        if parsed:
            reader = csv.reader(io.StringIO("\n".join(physical)))
            names = next(reader)
            for fields in reader:
                values = dict(zip(names, fields))
                self.lines.append((file_id, *[values.get(c) or None for c in RAW_FIELDS]))
        else:
            for i, line in enumerate(physical, start=1):
                self.text.append((file_id, i, line))
        return self

    def build(self, spark: SparkSession) -> RawTables:
        return RawTables(
            spark.createDataFrame(self.files, FILES_SCHEMA),
            spark.createDataFrame(self.lines, LINES_SCHEMA),
            spark.createDataFrame(self.text, TEXT_SCHEMA),
        )

    def write(self, spark: SparkSession, folder: str) -> str:
        raw = self.build(spark)
        raw.files.coalesce(1).write.parquet(f"{folder}/expense_files.parquet")
        raw.lines.coalesce(1).write.parquet(f"{folder}/expense_lines.parquet")
        raw.text_lines.coalesce(1).write.parquet(f"{folder}/report_text_lines.parquet")
        return folder
