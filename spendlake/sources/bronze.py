"""Bronze rows: every data line of every current landing, raw, with lineage.

Standard-layout files contribute their pre-split ``expense_lines`` rows and
text-delivered files their CSV records. Earlier landings of a path are
replaced, never added. Nothing is cleaned, typed or deduplicated.

The manifest of current landings is tiny next to the lines (one row per
file), so the join that filters lines to current landings and attaches
``source_file`` and ``report_year`` is a broadcast hash join whenever Spark's
size estimate of the manifest is under the broadcast threshold, and a
shuffle join (skew-split by adaptive execution) beyond it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.config import BRONZE_COLUMNS, RAW_FIELDS
from spendlake.functions.text import file_name
from spendlake.sources.csv_text import csv_scan
from spendlake.sources.landings import current_files
from spendlake.sources.raw import RawTables


def lines_of_landings(raw: RawTables, landings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Data lines of the given landings (file_id, parsed, source_file,
    report_year): file_id, the eight raw fields, source_file, report_year and the
    ``keep`` columns of the landings."""
    lineage = ["file_id", "source_file", "report_year", *keep]
    parsed = raw.lines.join(landings.where(F.col("parsed")).select(*lineage), "file_id")
    text_files = landings.where(~F.col("parsed")).select(*lineage)
    text = csv_scan(raw.text_lines.join(text_files, "file_id"), keep=lineage[1:])
    columns = ["file_id", *RAW_FIELDS, *lineage[1:]]
    return parsed.select(*columns).unionByName(text.select(*columns))


def every_landing(files: DataFrame) -> DataFrame:
    """Every landing, current or superseded, with its lineage."""
    return files.select("file_id", "parsed", file_name("path").alias("source_file"), "report_year")


def landed_lines(raw: RawTables, years: Iterable[int] | None = None) -> DataFrame:
    """Data lines of current landings with file_id, the eight raw fields,
    source_file and report_year. ``years`` limits the report years loaded."""
    current = current_files(raw.files)
    if years is not None:
        current = current.where(F.col("report_year").isin([int(y) for y in years]))
    return lines_of_landings(raw, current)


def with_load_time(lines: DataFrame, load_ts: dt.datetime, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bronze layout: the raw fields, source_file, report_year and the run's
    load time on every row, then the ``keep`` columns of the lines."""
    return lines.select(
        *RAW_FIELDS,
        "source_file",
        "report_year",
        F.lit(load_ts).cast("timestamp").alias("ingestion_timestamp"),
        *keep,
    ).select(*BRONZE_COLUMNS, *keep)


def bronze_rows(raw: RawTables, load_ts: dt.datetime, years: Iterable[int] | None = None) -> DataFrame:
    """The rows bronze holds after loading every current landing."""
    return with_load_time(landed_lines(raw, years), load_ts)
