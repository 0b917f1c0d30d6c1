"""Load expense reports from CSV files, given each file's path and report year.

One job reads the header lines of all files. Files with the same header are then
read together by Spark's CSV reader, as text. Columns are bound by name, so their
order, a correctly spelled ``Quantity`` and further columns do not matter; a column
that a file lacks is null. Quoted fields may hold commas, doubled quotes and line
breaks. Files without any line give no rows.
"""

from __future__ import annotations

import datetime as dt
import functools
import re
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.config import BRONZE_COLUMNS, BRONZE_DDL, HEADER_ALIASES, RAW_FIELDS
from spendlake.functions.text import csv_fields, file_name

# With a null text that no report holds, "" stays empty text and an empty field is null.
CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True, "nullValue": "\u0000", "emptyValue": ""}


def exact_path(path: str) -> str:
    """A path whose brackets, braces and stars stand for themselves when Spark reads it."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def _location(path: str) -> str:
    """A path without scheme and host, which Spark may add or drop."""
    return re.sub("/+", "/", re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", path))


def _file_location(file: str) -> Column:
    """The location of a file that Spark names percent-encoded, except for '+'."""
    encoded = F.regexp_replace(file, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return F.regexp_replace(F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B"))), "/+", "/")


def _headers(spark: SparkSession, paths: list[str]) -> dict[str, tuple[str, tuple[str, ...]]]:
    """Spark's name and the column names of each file that has a line, by location. The
    number of each first line is found first, so that no text is sorted."""
    lines = spark.read.text([exact_path(p) for p in paths]).where("_metadata.file_block_start = 0").select(
        F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("n")
    )
    first = lines.join(F.broadcast(lines.groupBy("file").agg(F.min("n").alias("n"))), ["file", "n"])
    found = first.select("file", _file_location("file").alias("path"), csv_fields("value").alias("names"))
    return {r["path"]: (r["file"], tuple(r["names"])) for r in found.collect()}


def read_report_files(spark: SparkSession, reports: Iterable[tuple[str, int]], load_ts: dt.datetime) -> DataFrame:
    """Bronze rows of the files in ``reports`` (path, report year)."""
    return with_source_paths(spark, reports, load_ts).select(*BRONZE_COLUMNS)


def with_source_paths(spark: SparkSession, reports: Iterable[tuple[str, int]], load_ts: dt.datetime) -> DataFrame:
    """Bronze rows with the ``path`` of their file. The list of files is sent to all tasks,
    so the lines stay where they are read."""
    reports = {_location(path): (path, int(year)) for path, year in reports}
    layouts: dict[tuple, list[str]] = defaultdict(list)
    files = []
    if reports:
        for location, (file, header) in _headers(spark, [path for path, _ in reports.values()]).items():
            layouts[header].append(reports[location][0])
            files.append((file, location, reports[location][1]))
    empty = spark.createDataFrame([], f"path string, {BRONZE_DDL}")
    known = F.broadcast(spark.createDataFrame(files, "file string, path string, report_year int"))
    rows = [_read(spark, header, paths).join(known, "file").drop("file") for header, paths in layouts.items()]
    stamped = [
        df.withColumns({"source_file": file_name("path"), "ingestion_timestamp": F.lit(load_ts).cast("timestamp")}) for df in rows
    ]
    return functools.reduce(DataFrame.unionByName, stamped, empty)


def _read(spark: SparkSession, header: tuple, paths: list[str]) -> DataFrame:
    names = [f"_{i}" for i in range(len(header))]
    rows = spark.read.schema(", ".join(f"{n} string" for n in names)).options(**CSV_OPTIONS).csv([exact_path(p) for p in paths])

    def field(name: str) -> Column:
        at = next((header.index(n) for n in (name, *HEADER_ALIASES.get(name, ())) if n in header), None)
        return (F.lit(None).cast("string") if at is None else F.col(names[at])).alias(name)

    return rows.select(*[field(name) for name in RAW_FIELDS], F.col("_metadata.file_path").alias("file"))
