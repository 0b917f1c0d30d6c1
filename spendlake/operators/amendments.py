"""What changed when an amended report replaced an earlier one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.config import RAW_FIELDS
from spendlake.functions.text import file_name
from spendlake.sources.bronze import lines_of_landings
from spendlake.sources.raw import RawTables


def report_amendment_diff(raw: RawTables) -> DataFrame:
    """Lines whose number of copies differs between a landing and the one before it
    on the same path, with both numbers. Order of lines and columns does not matter.

    A landing's lines count once as the new state of its path and once as the old
    state for the landing after it; one aggregation adds both up. Only lines of paths
    that landed more than once are read on.
    """
    in_order = Window.partitionBy("path").orderBy("landed_at", "file_id")
    landings = raw.files.select(
        "file_id", "parsed", "report_year", file_name("path").alias("source_file"),
        F.lag("file_id").over(in_order).alias("previous"), F.lead("file_id").over(in_order).alias("next"),
    ).where("previous is not null or next is not null")
    lines = lines_of_landings(raw, landings, keep=("previous", "next"))
    later = F.struct(F.col("next").alias("file_id"), F.col("file_id").alias("previous_file_id"), F.lit(1).alias("before"), F.lit(0).alias("after"))
    own = F.struct("file_id", F.col("previous").alias("previous_file_id"), F.lit(0).alias("before"), F.lit(1).alias("after"))
    counted = (
        lines.select(*RAW_FIELDS, F.explode(F.array(own, later)).alias("as"))
        .select("as.*", *RAW_FIELDS)
        .where("file_id is not null and previous_file_id is not null")
        .groupBy("file_id", "previous_file_id", *RAW_FIELDS)
        .agg(F.sum("before").alias("copies_before"), F.sum("after").alias("copies_after"))
    )
    return counted.where("copies_before != copies_after")
