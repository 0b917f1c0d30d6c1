"""Every version of every report line, with the time it counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.config import RAW_FIELDS
from spendlake.functions.text import file_name
from spendlake.sources.bronze import lines_of_landings
from spendlake.sources.raw import RawTables


def counted_spans(files: DataFrame) -> DataFrame:
    """Landings that ever counted, with the span in which they did (``valid_to`` is
    null for the current one) and their ``turn`` among those of their path. A landing
    replaced at the moment it landed never counted. ``amended`` tells whether its path has
    several that did."""
    in_order = Window.partitionBy("path").orderBy("landed_at", "file_id")
    spans = files.select(
        "file_id", "parsed", "path", "report_year", file_name("path").alias("source_file"),
        F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(in_order).alias("valid_to"),
    ).where("valid_to is null or valid_to > valid_from")
    path = Window.partitionBy("path")
    return spans.withColumns({"turn": F.row_number().over(path.orderBy("valid_from")), "amended": F.count("*").over(path) > 1})


def expense_line_history(raw: RawTables) -> DataFrame:
    """One row per path, report year, line and unbroken span with the same number of
    ``copies`` of that line. The rows with ``valid_from`` up to a moment and no
    ``valid_to`` up to it are the lines that counted then.

    Copies are counted within each landing first, so a line that is repeated very often
    moves as one row per task. That is all for the lines of reports that were never
    amended, which move once. For the others, landings in a row with equally many copies
    have the same difference between their turn and their place among such landings.
    """
    line = ["path", "report_year", *RAW_FIELDS]
    spans = counted_spans(raw.files)

    def versions(landings: DataFrame) -> DataFrame:
        span = ["turn", "valid_from", "valid_to"]
        return lines_of_landings(raw, landings, keep=("path", *span)).groupBy(*line, *span).agg(F.count(F.lit(1)).alias("copies"))

    place = F.row_number().over(Window.partitionBy(*line, "copies").orderBy("turn"))
    amended = (
        versions(spans.where("amended")).withColumn("stay", F.col("turn") - place)
        .groupBy(*line, "copies", "stay")
        .agg(F.min("valid_from").alias("valid_from"), F.max_by("valid_to", "turn").alias("valid_to"))
        .drop("stay")
    )
    return versions(spans.where("not amended")).select(*amended.columns).unionByName(amended)


def lines_at(history: DataFrame, moment) -> DataFrame:
    """The report lines that counted at a moment: path, report year and raw fields,
    each as often as the reports then held it."""
    at = F.lit(moment).cast("timestamp")
    held = history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    copies = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return held.select("path", "report_year", *RAW_FIELDS, copies.alias("copy")).drop("copy")
