"""Data-quality reports over raw and cleaned expense rows.

These only report; no layer drops or repairs anything because of them. All
are grouped aggregations (partial, then final), so a file or vendor holding
a large share of the rows is combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.config import RAW_FIELDS
from spendlake.functions.dates import parse_date
from spendlake.functions.money import cents, parse_cost, parse_quantity
from spendlake.functions.text import clean_category, vendor_key

# Header names a standard expense report carries; Quantity is accepted for
# the misspelled Quanitity.
EXPECTED_HEADER = ("ExpenseID", "Items", "Category", "Cost", "Date", "Remarks", "Vendor")
QUANTITY_NAMES = ("Quanitity", "Quantity")


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def parse_failure_report(lines: DataFrame, current: DataFrame) -> DataFrame:
    """Per current landing: data lines and, for cost, quantity and date, how
    many raw values are missing and how many fail to parse.

    ``lines`` are landed lines with file_id; ``current`` the current
    landings (file_id, source_file, report_year). Landings without data
    lines get zeros.
    """
    checks = {
        "cost": ("Cost", parse_cost("Cost")),
        "quantity": ("Quanitity", parse_quantity("Quanitity")),
        "date": ("Date", parse_date("Date")),
    }
    aggs = [F.count(F.lit(1)).alias("data_lines")]
    for name, (raw, parsed) in checks.items():
        aggs.append(_count_if(F.col(raw).isNull()).alias(f"null_{name}"))
        aggs.append(_count_if(F.col(raw).isNotNull() & parsed.isNull()).alias(f"bad_{name}"))
    counts = lines.groupBy("file_id").agg(*aggs)
    columns = ["data_lines"] + [f"{k}_{n}" for n in checks for k in ("null", "bad")]
    return current.select("file_id", "source_file", "report_year").join(counts, "file_id", "left").select(
        "file_id",
        "source_file",
        "report_year",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in columns],
    )


def line_copies(lines: DataFrame) -> DataFrame:
    """How many lines of each landing carry each exact combination of the
    eight raw fields (null equal to null)."""
    return lines.groupBy("file_id", *RAW_FIELDS).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_line_report(lines: DataFrame) -> DataFrame:
    """Raw lines that occur at least twice within the same landing."""
    return line_copies(lines).where(F.col("copies") >= 2)


def line_digest() -> F.Column:
    """SHA-256 of the eight raw fields, each led by its length, so that only equal lines
    share it (null equal to null)."""
    fields = [F.coalesce(F.concat(F.octet_length(c), F.lit(":"), c), F.lit("-")) for c in RAW_FIELDS]
    return F.unhex(F.sha2(F.concat(*fields), 256))


def repeated_expense_ids(lines: DataFrame) -> DataFrame:
    """Expense numbers on at least two lines of the same landing, with how
    many distinct lines carry them (1 means exact copies). Digests of the lines
    are shuffled, not their text."""
    numbered = lines.where(F.col("ExpenseID").isNotNull()).select("file_id", "ExpenseID", line_digest().alias("line"))
    copies = numbered.groupBy("file_id", "ExpenseID", "line").agg(F.count(F.lit(1)).alias("copies"))
    return (
        copies.groupBy("file_id", "ExpenseID")
        .agg(
            F.sum("copies").cast("bigint").alias("occurrences"),
            F.count(F.lit(1)).alias("distinct_lines"),
        )
        .where(F.col("occurrences") >= 2)
    )


def category_spelling_variants(bronze: DataFrame) -> DataFrame:
    """For each cleaned category: how many distinct raw spellings feed it
    and how many lines. Raw text is grouped first, so only distinct
    spellings reach the second aggregation."""
    spellings = bronze.groupBy("Category").agg(F.count(F.lit(1)).alias("_lines"))
    return (
        spellings.where(F.col("Category").isNotNull())
        .withColumn("category", clean_category("Category"))
        .groupBy("category")
        .agg(F.count("Category").alias("spellings"), F.sum("_lines").cast("bigint").alias("lines"))
    )


def vendor_case_variants(silver: DataFrame) -> DataFrame:
    """Vendor names that differ only in letter case or edge spaces: the
    spellings (sorted by code point), their lines and spend."""
    by_vendor = (
        silver.where(F.col("vendor").isNotNull())
        .groupBy("vendor")
        .agg(F.count(F.lit(1)).alias("_lines"), F.sum("total_cost").alias("_spend"))
    )
    return (
        by_vendor.withColumn("vendor_key", vendor_key("vendor"))
        .groupBy("vendor_key")
        .agg(
            F.sort_array(F.collect_list("vendor")).alias("spellings"),
            F.sum("_lines").cast("bigint").alias("lines"),
            cents(F.sum("_spend")).alias("total_spend"),
        )
        .where(F.size("spellings") >= 2)
    )


def data_line_counts(lines: DataFrame, text_lines: DataFrame, files: DataFrame) -> DataFrame:
    """Data lines of every landing: its expense_lines rows when parsed, else
    its text lines after the header."""
    parsed_counts = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("_parsed_lines"))
    text_counts = (
        text_lines.where(F.col("line_no") > 1).groupBy("file_id").agg(F.count(F.lit(1)).alias("_text_lines"))
    )
    return (
        files.select("file_id", "parsed")
        .join(parsed_counts, "file_id", "left")
        .join(text_counts, "file_id", "left")
        .select(
            "file_id",
            F.coalesce(
                F.when(F.col("parsed"), F.col("_parsed_lines")).otherwise(F.col("_text_lines")), F.lit(0)
            )
            .cast("bigint")
            .alias("data_lines"),
        )
    )


def validate_report_headers(files: DataFrame, lines: DataFrame, text_lines: DataFrame) -> DataFrame:
    """Per landing: whether its header names each expected column exactly
    once (and exactly one of Quanitity/Quantity), the other names in header
    order, and its data-line count."""
    names = F.split(F.col("header"), ",", -1)

    def times(name: str) -> F.Column:
        return F.size(F.filter(names, lambda x: x == F.lit(name)))

    expected_once = [times(n) == 1 for n in EXPECTED_HEADER]
    quantity_once = (times(QUANTITY_NAMES[0]) + times(QUANTITY_NAMES[1])) == 1
    ok = expected_once[0]
    for cond in expected_once[1:]:
        ok = ok & cond
    ok = ok & quantity_once
    known = F.array(*[F.lit(n) for n in EXPECTED_HEADER + QUANTITY_NAMES])
    extra = F.filter(names, lambda x: ~F.array_contains(known, x))
    checked = files.select(
        "file_id",
        F.when(F.col("header").isNull(), F.lit(False)).otherwise(ok).alias("header_ok"),
        F.when(F.col("header").isNull(), F.array().cast("array<string>")).otherwise(extra).alias("extra_columns"),
    )
    return checked.join(data_line_counts(lines, text_lines, files), "file_id", "left")
