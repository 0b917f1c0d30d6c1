"""Expense lines set aside because a value in them cannot be read."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spendlake.config import RAW_FIELDS, Lakehouse
from spendlake.functions.dates import parse_date
from spendlake.functions.money import parse_cost, parse_quantity
from spendlake.operators.cleaning import clean_expenses
from spendlake.plans import tables
from spendlake.sources.bronze import lines_of_landings, with_load_time
from spendlake.sources.landings import current_files
from spendlake.sources.raw import RawTables

READERS = {"Cost": parse_cost, "Quanitity": parse_quantity, "Date": parse_date}


def problems() -> Column:
    """Names of the raw columns that hold a value which cleaning cannot read."""
    unread = [F.when(F.col(c).isNotNull() & read(c).isNull(), F.lit(c)) for c, read in READERS.items()]
    return F.array_compact(F.array(*unread))


def quarantine_table(lake: Lakehouse) -> str:
    return f"{lake.silver_db}.expense_quarantine"


def accepted_table(lake: Lakehouse) -> str:
    return f"{lake.silver_db}.accepted_expenses"


def split_expenses(spark: SparkSession, raw: RawTables, lake: Lakehouse, load_ts: dt.datetime) -> DataFrame:
    """Write the current lines with unreadable values to one table, raw and with their
    ``problems``, and the cleaned rows of all others to a second one. Returns the first.
    Fails if the tables together do not hold every line once."""
    lines = lines_of_landings(raw, current_files(raw.files), keep=("unit_code",)).withColumn("problems", problems())
    read = Observation()
    aside = lines.observe(read, F.count(F.lit(1)).alias("lines")).where(F.size("problems") > 0)
    set_aside = tables.overwrite_table(
        aside.select("file_id", "unit_code", *RAW_FIELDS, "problems"), quarantine_table(lake), lake.table_format
    )
    others = clean_expenses(with_load_time(lines.where(F.size("problems") == 0), load_ts))
    accepted = tables.overwrite_table(others, accepted_table(lake), lake.table_format, ["report_year"])
    if set_aside + accepted != read.get["lines"]:
        raise RuntimeError(f"{read.get['lines']} lines became {set_aside} set aside and {accepted} accepted")
    return spark.table(quarantine_table(lake))
