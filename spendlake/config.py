"""Names, layouts and defaults shared by every layer.

The raw report layout, the cleaned layout and the published table names live
here so that a new report year, a new database or another storage format needs
no code change: callers pass a :class:`Lakehouse` describing where tables go.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from dataclasses import dataclass

# The eight business columns of a raw expense report, in the standard header
# order. "Quanitity" is misspelled in the standard files and is kept that way
# in the raw layer.
RAW_FIELDS = (
    "ExpenseID",
    "Items",
    "Category",
    "Cost",
    "Quanitity",
    "Date",
    "Remarks",
    "Vendor",
)

# Header spellings that fill a raw column when the canonical name is absent.
HEADER_ALIASES = {"Quanitity": ("Quantity",)}

# Lineage columns added when a file is landed.
LINEAGE_FIELDS = ("source_file", "report_year", "ingestion_timestamp")

BRONZE_COLUMNS = RAW_FIELDS + LINEAGE_FIELDS

# Bronze column types: the raw fields stay text.
BRONZE_DDL = ", ".join(f"{c} string" for c in RAW_FIELDS + ("source_file",)) + (
    ", report_year int, ingestion_timestamp timestamp"
)

# Stored bronze and silver tables are split by a hash of the report's path, so that
# an amended report rewrites one bucket of its year. Bronze also keeps the landing.
PATH_BUCKET = "path_bucket"
STORED_BRONZE_COLUMNS = BRONZE_COLUMNS + ("file_id", PATH_BUCKET)

# Cleaned expense layout, in stored order.
SILVER_COLUMNS = (
    "expenseid",
    "items",
    "category",
    "cost",
    "quantity",
    "total_cost",
    "date",
    "remarks",
    "vendor",
    "source_file",
    "report_year",
    "ingestion_timestamp",
)

# Money types: unit prices and quantities keep four places, line totals cents,
# and sums widen to the largest decimal.
COST_TYPE = "decimal(18,4)"
LINE_TOTAL_TYPE = "decimal(32,2)"
SPEND_TYPE = "decimal(38,2)"

# Text written for a missing remark.
MISSING_REMARK = "N/A"

# Load time used when a caller wants a repeatable run.
DEFAULT_LOAD_TS = dt.datetime(2026, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)

# The landed_at up to which an earlier run is taken to have loaded.
DEFAULT_SINCE = dt.datetime(2025, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)

# Names of the five published gold marts.
MART_NAMES = (
    "gold_spend_by_category",
    "gold_spend_by_vendor",
    "gold_spend_by_month",
    "gold_total_spend_by_year",
    "gold_top_spending_category",
)

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check_ident(name: str) -> str:
    if not _IDENT.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


@dataclass(frozen=True)
class Lakehouse:
    """Where the three layers are stored.

    Each layer is one database of the session catalog. Bronze keeps one table
    per report year, silver one table partitioned by report year, gold one
    table per report (the combined report, one per-year report for each year,
    and the five marts). ``path_buckets`` is the number of parts that a year's
    reports are stored in.
    """

    bronze_db: str = "bronze"
    silver_db: str = "silver"
    gold_db: str = "gold"
    table_format: str = "parquet"
    path_buckets: int = 8

    def __post_init__(self) -> None:
        for name in (self.bronze_db, self.silver_db, self.gold_db):
            _check_ident(name)

    @classmethod
    def fresh(cls, prefix: str = "spend", table_format: str = "parquet") -> Lakehouse:
        """A lakehouse with database names no earlier run has used."""
        tag = uuid.uuid4().hex[:12]
        return cls(
            bronze_db=f"{prefix}_{tag}_bronze",
            silver_db=f"{prefix}_{tag}_silver",
            gold_db=f"{prefix}_{tag}_gold",
            table_format=table_format,
        )

    def bronze_table(self, year: int) -> str:
        return f"{self.bronze_db}.expenses_{int(year)}"

    @property
    def bronze_prefix(self) -> str:
        return "expenses_"

    @property
    def silver_table(self) -> str:
        return f"{self.silver_db}.expenses"

    @property
    def combined_report_table(self) -> str:
        return f"{self.gold_db}.expense_summary"

    def year_report_table(self, year: int) -> str:
        return f"{self.gold_db}.spend_by_category_{int(year)}"

    def mart_table(self, mart: str) -> str:
        if mart not in MART_NAMES:
            raise ValueError(f"unknown mart {mart!r}")
        return f"{self.gold_db}.{mart}"

    @property
    def rollups_table(self) -> str:
        return f"{self.gold_db}.spend_rollups"

    @property
    def load_log_table(self) -> str:
        return f"{self.bronze_db}.load_log"

    def databases(self) -> tuple[str, str, str]:
        return (self.bronze_db, self.silver_db, self.gold_db)
