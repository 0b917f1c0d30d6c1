"""The landing manifest: which landing of each path counts, and lineage.

A path can land several times (an amended report replaces the earlier one).
The landing that counts is the one with the latest ``landed_at``, ties going
to the larger ``file_id``. It is found with one aggregation per path
(``max`` of a struct), which Spark splits into partial and final steps, so a
path that lands very often does not load one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.functions.text import file_name


def tag_source_file(files: DataFrame) -> DataFrame:
    """file_id and the file name each landing contributes as lineage."""
    return files.select("file_id", file_name("path").alias("source_file"))


def current_files(files: DataFrame) -> DataFrame:
    """One row per distinct path with the landing that currently counts.

    Columns: path, file_id, report_year, landed_at, parsed, unit_code,
    source_file, landings (how many landings share the path).
    """
    latest = F.max(F.struct("landed_at", "file_id", "report_year", "parsed", "unit_code"))
    return (
        files.groupBy("path")
        .agg(latest.alias("cur"), F.count(F.lit(1)).alias("landings"))
        .select(
            "path",
            F.col("cur.file_id").alias("file_id"),
            F.col("cur.report_year").alias("report_year"),
            F.col("cur.landed_at").alias("landed_at"),
            F.col("cur.parsed").alias("parsed"),
            F.col("cur.unit_code").alias("unit_code"),
            file_name("path").alias("source_file"),
            "landings",
        )
    )


def current_report_files(files: DataFrame) -> DataFrame:
    """For every landed path: its current landing and how often it landed."""
    return current_files(files).select("path", "file_id", "report_year", "landed_at", "landings")


def years_to_reload(files: DataFrame, since: dt.datetime) -> DataFrame:
    """Report years with landings after ``since``: how many, and the newest.

    A report that lands years after its report year still names that year.
    """
    return (
        files.where(F.col("landed_at") > F.lit(since))
        .groupBy("report_year")
        .agg(
            F.count(F.lit(1)).alias("new_landings"),
            F.max("landed_at").alias("newest_landed_at"),
        )
    )
