"""Spend measures as mergeable partial sums.

Every gold measure is a sum of per-row partials:

* ``_spend``: total_cost (null-skipping; a group of nulls stays null)
* ``_ids``: 1 for a non-null expenseid, so its sum is the transaction count
* ``_cost_sum`` and ``_cost_n``: sum and count of non-null unit costs, from
  which the exact mean unit cost is taken
* ``_lines``: 1 per row

Because partials add, the same :func:`rollup` serves cleaned rows, a
pre-aggregated cube of them, and :class:`Rollups`: several rollups of the
same rows computed by one grouping-sets aggregation (one scan, one shuffle).
Jobs that need several rollups compute them together and keep the small
result, instead of scanning silver once per rollup. Spark runs every
aggregation as a partial (map-side) then final step, so a category or vendor
holding a third of all rows is combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.config import PATH_BUCKET
from spendlake.functions.dates import month_key
from spendlake.functions.money import cents, mean_in_cents

PARTIALS = ("_spend", "_ids", "_cost_sum", "_cost_n", "_lines")
DIMENSIONS = ("report_year", "category", "vendor", "month")
STORED_DIMENSIONS = (*DIMENSIONS, PATH_BUCKET)


def spend_partials(silver: DataFrame) -> DataFrame:
    """One partial row per cleaned expense, with the four dimensions and the
    bucket of its report if the rows have it."""
    return silver.select(
        "report_year",
        "category",
        "vendor",
        month_key("date").alias("month"),
        F.col("total_cost").alias("_spend"),
        F.col("expenseid").isNotNull().cast("long").alias("_ids"),
        F.col("cost").alias("_cost_sum"),
        F.col("cost").isNotNull().cast("long").alias("_cost_n"),
        F.lit(1).cast("long").alias("_lines"),
        *[c for c in silver.columns if c == PATH_BUCKET],
    )


class Rollups:
    """Several rollups of the same rows, from one grouping-sets aggregation.

    ``table`` holds every requested key set's groups, told apart by the
    grouping id; :meth:`get` returns the partials of one key set.
    """

    def __init__(self, table: DataFrame, sets: Sequence[tuple[str, ...]], dims: Sequence[str]):
        self.table = table
        self.sets = [tuple(s) for s in sets]
        self.dims = list(dims)

    def _gid(self, key_set: tuple[str, ...]) -> int:
        n = len(self.dims)
        return sum(1 << (n - 1 - i) for i, d in enumerate(self.dims) if d not in key_set)

    def get(self, keys: Sequence[str]) -> DataFrame:
        covering = [s for s in self.sets if set(keys) <= set(s)]
        if not covering:
            raise KeyError(f"no rollup covers {list(keys)}; have {self.sets}")
        best = min(covering, key=len)
        rows = self.table.where(F.col("_gid") == self._gid(best)).select(*best, *PARTIALS)
        if set(best) == set(keys):
            return rows.select(*keys, *PARTIALS)
        return rows.groupBy(*keys).agg(*[F.sum(p).alias(p) for p in PARTIALS])


def as_partials(df):
    """Cleaned rows, an aggregated cube or :class:`Rollups`, as partials."""
    if isinstance(df, Rollups) or "_spend" in df.columns:
        return df
    return spend_partials(df)


def rollup(df, keys: Sequence[str]) -> DataFrame:
    """Add the partials up by ``keys``; null keys form their own group."""
    parts = as_partials(df)
    if isinstance(parts, Rollups):
        return parts.get(keys)
    return parts.groupBy(*keys).agg(*[F.sum(p).alias(p) for p in PARTIALS])


def rollup_sets(
    df: DataFrame,
    sets: Sequence[Sequence[str]],
    share: Callable[[DataFrame], DataFrame] | None = None,
) -> Rollups:
    """Compute several rollups in one aggregation with grouping sets.

    ``share`` keeps the (small) result for its several uses, for example by
    persisting it or writing it to the shared checkpoint folder; without it
    every use would recompute the aggregation.
    """
    parts = as_partials(df)
    dims = [d for d in STORED_DIMENSIONS if any(d in s for s in sets)]
    grouping = [[F.col(k) for k in s] for s in sets]
    table = parts.groupingSets(grouping, *[F.col(d) for d in dims]).agg(
        *[F.sum(p).alias(p) for p in PARTIALS], F.grouping_id().alias("_gid")
    )
    if share is not None:
        table = share(table)
    return Rollups(table, [tuple(s) for s in sets], dims)


def spend_cube(silver: DataFrame) -> DataFrame:
    """Partials by report_year, category, vendor and month: every mart and
    report rolls up from this."""
    return rollup(silver, DIMENSIONS)


def total_spend() -> Column:
    return cents("_spend").alias("total_spend")


def transaction_count() -> Column:
    return F.col("_ids").alias("transaction_count")


def avg_cost_per_item() -> Column:
    return mean_in_cents("_cost_sum", "_cost_n").alias("avg_cost_per_item")


def category_measures(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """total_spend, transaction_count and avg_cost_per_item by ``keys``."""
    return rollup(df, keys).select(*keys, total_spend(), transaction_count(), avg_cost_per_item())


def spend_by_category_year(df: DataFrame) -> DataFrame:
    """Category measures per report year and category."""
    return category_measures(df, ["report_year", "category"])


def spend_by_category(df: DataFrame, year: int) -> DataFrame:
    """Category measures within one report year."""
    return category_measures(df.where(F.col("report_year") == int(year)), ["category"])


def spend_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Total spend by ``keys``."""
    return rollup(df, keys).select(*keys, total_spend())


def spend_by_vendor_year(df: DataFrame) -> DataFrame:
    """Total spend per report year and vendor, vendor exactly as given."""
    return spend_by(df, ["report_year", "vendor"])


def spend_by_vendor(df: DataFrame, year: int) -> DataFrame:
    """Total spend per vendor within one report year."""
    return spend_by(df.where(F.col("report_year") == int(year)), ["vendor"])


def spend_by_month_in_year(df: DataFrame) -> DataFrame:
    """Spend per calendar month of the expense date, per report year. The
    month comes from the date and the year from the report."""
    return spend_by(df, ["report_year", "month"])


def spend_by_month(df: DataFrame) -> DataFrame:
    """Spend per calendar month across all report years, null month first."""
    return spend_by(df, ["month"]).orderBy(F.col("month").asc_nulls_first())


def spend_by_year(df: DataFrame) -> DataFrame:
    """Total spend per report year."""
    return spend_by(df, ["report_year"])


def spend_by_category_overall(df: DataFrame) -> DataFrame:
    """Total spend per category over all report years."""
    return spend_by(df, ["category"])


def spend_by_unit_year(silver_with_file: DataFrame, current: DataFrame) -> DataFrame:
    """Lines, transaction count and total spend per business unit and report
    year. Rows are rolled up per landing first; only that small per-file
    table is joined to the manifest for the unit."""
    per_file = (
        silver_with_file.select(
            "file_id",
            "report_year",
            F.col("total_cost").alias("_spend"),
            F.col("expenseid").isNotNull().cast("long").alias("_ids"),
            F.lit(1).cast("long").alias("_lines"),
        )
        .groupBy("file_id", "report_year")
        .agg(*[F.sum(p).alias(p) for p in ("_spend", "_ids", "_lines")])
    )
    with_unit = per_file.join(current.select("file_id", "unit_code"), "file_id")
    return (
        with_unit.groupBy("unit_code", "report_year")
        .agg(*[F.sum(p).alias(p) for p in ("_spend", "_ids", "_lines")])
        .select(
            "unit_code",
            "report_year",
            F.col("_lines").alias("lines"),
            transaction_count(),
            total_spend(),
        )
    )
