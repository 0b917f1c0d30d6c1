"""The refresh jobs: landed files -> bronze -> silver -> gold.

* :func:`load_bronze` lands every current report file into one bronze table
  per report year. The raw lines are read and written once for all years:
  one write partitioned by report year into a new load folder, after which
  each year's table is pointed at its partition folder.
* :func:`refresh_silver` cleans the bronze tables of all years into one
  silver table partitioned by report year and checks silver rows equal
  bronze rows per year.
* :func:`mart_rollups` computes every rollup the gold tables need in one
  grouping-sets aggregation of silver and keeps the small result;
  :func:`publish_marts` checks that the totals reconcile and writes the five
  marts from it, :func:`publish_combined_report` the combined report, and
  :func:`publish_year_reports` one report per year (one partitioned write).
* :func:`end_to_end_refresh` runs bronze, silver and gold in order, each
  step reading what the one before stored, so a failed step leaves earlier
  tables complete.
* :func:`reload_report_year` replaces one report year.
* :func:`incremental_file_ingest` and :func:`incremental_gold_refresh` read only new
  landings. Each year's reports are stored in buckets by a hash of their path, so an
  amended report rewrites its bucket; the stored rollups of that bucket are renewed,
  and the gold rows of its year are derived from them.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlake.config import (
    BRONZE_COLUMNS, BRONZE_DDL, PATH_BUCKET, SILVER_COLUMNS, STORED_BRONZE_COLUMNS, Lakehouse,
)
from spendlake.operators import ranking, reports, spend
from spendlake.operators.cleaning import clean_expenses
from spendlake.plans import tables
from spendlake.session import materialize
from spendlake.sources.bronze import every_landing, lines_of_landings, with_load_time
from spendlake.sources.csv_files import with_source_paths
from spendlake.sources.landings import current_files
from spendlake.sources.raw import RawTables


class ReconciliationError(RuntimeError):
    """Gold totals by category, vendor or month do not add up to a year."""


class LayerCountError(RuntimeError):
    """Silver row counts differ from bronze row counts for a year."""


def landed_years(files: DataFrame) -> list[int]:
    """Report years of current landings (a handful of values)."""
    rows = current_files(files).select("report_year").distinct().collect()
    return sorted(int(r[0]) for r in rows)


def stored_years(spark: SparkSession, database: str, prefix: str) -> list[int]:
    """Years that have a table of their own, named ``prefix`` and the year."""
    names = [t.name for t in spark.catalog.listTables(database)]
    return sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix) and n[len(prefix):].isdigit())


def stored_bronze_years(spark: SparkSession, lake: Lakehouse) -> list[int]:
    """Report years that have a bronze table."""
    return stored_years(spark, lake.bronze_db, lake.bronze_prefix)


def load_bronze(
    spark: SparkSession,
    raw: RawTables,
    lake: Lakehouse,
    load_ts: dt.datetime,
    years: Iterable[int] | None = None,
) -> dict[int, int]:
    """Write one bronze table per report year (all years of current landings
    and of stored tables, or only ``years``), replacing its rows. Returns rows
    written per year; a year without data lines gets an empty table, also when
    all its reports moved to another year."""
    if years is None:
        years = {*landed_years(raw.files), *stored_bronze_years(spark, lake)}
    target = sorted(int(y) for y in years)
    current = current_files(raw.files).where(F.col("report_year").isin(target))
    return publish_bronze(spark, lake, stored_bronze_rows(raw, lake, current, load_ts), target)


def load_report_files(
    spark: SparkSession, reports: Iterable[tuple[str, int]], lake: Lakehouse, load_ts: dt.datetime
) -> dict[int, int]:
    """Load CSV files, given as (path, report year), into the bronze tables of their
    years, replacing the tables' rows. Returns rows written per year."""
    reports = list(reports)
    rows = with_path_bucket(with_source_paths(spark, reports, load_ts), lake)
    rows = rows.withColumn("file_id", F.lit(None).cast("bigint"))
    return publish_bronze(spark, lake, rows, {year for _, year in reports})


def with_path_bucket(landings: DataFrame, lake: Lakehouse) -> DataFrame:
    """Landings (path, ...) with the bucket that their rows are stored in."""
    return landings.withColumn(PATH_BUCKET, F.pmod(F.xxhash64("path"), F.lit(lake.path_buckets)).cast("int"))


def stored_bronze_rows(raw: RawTables, lake: Lakehouse, landings: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """The lines of ``landings`` as bronze tables store them."""
    lines = lines_of_landings(raw, with_path_bucket(landings, lake), keep=(PATH_BUCKET,))
    return with_load_time(lines, load_ts, keep=("file_id", PATH_BUCKET))


def publish_bronze(spark: SparkSession, lake: Lakehouse, rows: DataFrame, years: Iterable[int]) -> dict[int, int]:
    """Replace the bronze tables of ``years`` with ``rows`` (stored bronze layout),
    reading the rows once for all years."""
    names = {int(y): lake.bronze_table(y) for y in years}
    root = f"{tables.database_location(spark, lake.bronze_db)}/expenses_loads"
    rows = rows.select(*STORED_BRONZE_COLUMNS)
    return tables.publish_by_key(spark, rows, "report_year", names, root, lake.table_format, (PATH_BUCKET, range(lake.path_buckets)))


def bronze_union(
    spark: SparkSession, lake: Lakehouse, years: Iterable[int], columns: tuple[str, ...] = BRONZE_COLUMNS
) -> DataFrame:
    """The bronze tables of ``years`` stacked by column name."""
    frames = [spark.table(lake.bronze_table(y)).select(*columns) for y in years]
    empty = spark.createDataFrame([], f"{BRONZE_DDL}, file_id bigint, {PATH_BUCKET} int").select(*columns)
    return functools.reduce(DataFrame.unionByName, frames) if frames else empty


def refresh_silver(spark: SparkSession, lake: Lakehouse) -> dict[int, int]:
    """Rebuild silver from every bronze table, partitioned by report year and
    bucket, replacing its content. Returns silver rows per year after checking they
    equal bronze rows per year (both counted as stored)."""
    bronze = bronze_union(spark, lake, stored_bronze_years(spark, lake), STORED_BRONZE_COLUMNS)
    tables.overwrite_table(clean_expenses(bronze, keep=(PATH_BUCKET,)), lake.silver_table, lake.table_format, SILVER_PARTITIONS)
    silver = tables.counts_by(spark.table(lake.silver_table), "report_year")
    check_layer_counts(tables.counts_by(bronze, "report_year"), silver)
    return {year: silver[year,] for year, in sorted(silver)}


SILVER_PARTITIONS = ["report_year", PATH_BUCKET]


def check_layer_counts(bronze: dict, silver: dict) -> None:
    if silver != bronze:
        raise LayerCountError(f"silver rows {silver} differ from bronze rows {bronze}")


def read_silver(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    return spark.table(lake.silver_table).select(*SILVER_COLUMNS)


def gold_reconciliation(df) -> DataFrame:
    """Per report year: the year's total and the sums of its category,
    vendor and month totals, and whether all four agree."""
    parts = spend.as_partials(df)

    def group_sum(keys: list[str], name: str) -> DataFrame:
        return (
            spend.spend_by(parts, ["report_year", *keys])
            .groupBy("report_year")
            .agg(F.sum("total_spend").cast("decimal(38,2)").alias(name))
        )

    year = spend.spend_by_year(parts).withColumnRenamed("total_spend", "year_total")
    out = (
        year.join(group_sum(["category"], "category_total"), "report_year", "left")
        .join(group_sum(["vendor"], "vendor_total"), "report_year", "left")
        .join(group_sum(["month"], "month_total"), "report_year", "left")
    )
    y = F.col("year_total")
    consistent = (
        y.eqNullSafe(F.col("category_total"))
        & y.eqNullSafe(F.col("vendor_total"))
        & y.eqNullSafe(F.col("month_total"))
    )
    return out.select(
        "report_year", "year_total", "category_total", "vendor_total", "month_total", consistent.alias("consistent")
    )


# Key sets of the five marts and of the reconciliation check.
MART_SETS = [("report_year", "category"), ("report_year", "vendor"), ("report_year", "month"), ("report_year",)]
RECONCILIATION_SETS = [("report_year",), ("report_year", "category"), ("report_year", "vendor"), ("report_year", "month")]


def gold_marts(cube) -> dict[str, DataFrame]:
    """The five marts, each rolled up from shared rollups or a cube."""
    categories = spend.spend_by_category_year(cube)
    return {
        "gold_spend_by_category": categories,
        "gold_spend_by_vendor": spend.spend_by_vendor_year(cube),
        "gold_spend_by_month": spend.spend_by_month(cube),
        "gold_total_spend_by_year": spend.spend_by_year(cube),
        "gold_top_spending_category": ranking.top_category_by_year(categories),
    }


def _shared(df: DataFrame) -> DataFrame:
    """Keep a small result for several uses as a written copy in the shared
    checkpoint folder. (A cached copy is not enough: joining two rollups of
    one cached aggregate makes Spark re-plan one side without the cache.)"""
    return materialize(df, "rollups")


def check_reconciliation(cube) -> None:
    bad = gold_reconciliation(cube).where(~F.col("consistent")).collect()
    if bad:
        raise ReconciliationError(f"gold totals do not add up for years {[r['report_year'] for r in bad]}")


STORED_SETS = [(*keys, PATH_BUCKET) for keys in MART_SETS]


def mart_rollups(spark: SparkSession, lake: Lakehouse, silver: DataFrame | None = None) -> spend.Rollups:
    """Every rollup the marts, the reconciliation check and the combined
    report need, from one aggregation of silver. The rollups of stored silver
    are kept in a table, apart for each bucket of reports, so that a later
    refresh renews only those of changed buckets."""
    if silver is not None:
        return spend.rollup_sets(silver, MART_SETS, _shared)
    rollups = spend.rollup_sets(spark.table(lake.silver_table), STORED_SETS)
    tables.overwrite_table(rollups.table, lake.rollups_table, lake.table_format, SILVER_PARTITIONS)
    return stored_rollups(spark, lake)


def stored_rollups(spark: SparkSession, lake: Lakehouse, years: Iterable[int] | None = None) -> spend.Rollups:
    """The stored rollups, of all report years or of ``years``."""
    table = spark.table(lake.rollups_table)
    if years is not None:
        table = table.where(F.col("report_year").isin(list(years)))
    return spend.Rollups(table, STORED_SETS, [d for d in spend.STORED_DIMENSIONS if any(d in s for s in STORED_SETS)])


def publish_marts(spark: SparkSession, lake: Lakehouse, silver=None) -> dict[str, int]:
    """Write the five gold marts from silver (or from :func:`mart_rollups`),
    after checking that category, vendor and month totals add up to each
    year's total. Returns rows written per mart."""
    shared = silver if isinstance(silver, spend.Rollups) else mart_rollups(spark, lake, silver)
    check_reconciliation(shared)
    return {
        mart: tables.overwrite_table(df, lake.mart_table(mart), lake.table_format, year_partition(df))
        for mart, df in gold_marts(shared).items()
    }


def year_partition(df: DataFrame) -> list[str] | None:
    return ["report_year"] if "report_year" in df.columns else None


def publish_combined_report(spark: SparkSession, lake: Lakehouse, silver=None) -> int:
    """Write the combined category report from silver or shared rollups;
    returns rows written."""
    silver = read_silver(spark, lake) if silver is None else silver
    report = reports.combined_report(silver)
    return tables.overwrite_table(report, lake.combined_report_table, lake.table_format, ["report_year"])


def publish_year_reports(spark: SparkSession, lake: Lakehouse, silver: DataFrame | None = None) -> dict[int, int]:
    """Write one per-year report table per report year of silver, from one
    partitioned write of the report; the table of a year without rows is emptied."""
    silver = read_silver(spark, lake) if silver is None else silver
    shared = spend.rollup_sets(silver, reports.YEAR_REPORT_SETS, _shared)
    years = {int(r[0]) for r in shared.get(["report_year"]).select("report_year").distinct().collect()}
    prefix = lake.year_report_table(0).split(".")[-1].removesuffix("0")
    years |= set(stored_years(spark, lake.gold_db, prefix))
    names = {y: lake.year_report_table(y) for y in years}
    root = f"{tables.database_location(spark, lake.gold_db)}/year_report_loads"
    return tables.publish_by_key(spark, reports.year_report(shared), "report_year", names, root, lake.table_format)


def end_to_end_refresh(
    spark: SparkSession, raw: RawTables, lake: Lakehouse, load_ts: dt.datetime
) -> tuple[DataFrame, dict[str, object]]:
    """Landed files through bronze and silver to every gold table.

    Returns the stored combined report and the row counts of every write.
    """
    tables.ensure_databases(spark, lake)
    log: dict[str, object] = {}
    log["bronze"] = load_bronze(spark, raw, lake, load_ts)
    log["silver"] = refresh_silver(spark, lake)
    shared = mart_rollups(spark, lake)
    log["marts"] = publish_marts(spark, lake, shared)
    log["combined"] = publish_combined_report(spark, lake, shared)
    return spark.table(lake.combined_report_table).select(*reports.COMBINED_COLUMNS), log


def reload_report_year(
    spark: SparkSession, raw: RawTables, lake: Lakehouse, year: int, load_ts: dt.datetime
) -> DataFrame:
    """Rebuild bronze and silver for one report year from its current
    landings, leaving other years untouched; an empty year is cleared.
    Returns the year's stored silver rows."""
    tables.ensure_databases(spark, lake)
    year = int(year)
    load_bronze(spark, raw, lake, load_ts, [year])
    renew_silver(spark, lake, [(year, bucket) for bucket in range(lake.path_buckets)])
    return read_silver(spark, lake).where(F.col("report_year") == year)


def renew_silver(spark: SparkSession, lake: Lakehouse, changed: list[tuple[int, int]]) -> None:
    """Clean the bronze rows of the changed (report year, bucket) parts again and
    replace these parts of silver; the others are untouched."""
    bronze = _parts(bronze_union(spark, lake, sorted({y for y, _ in changed}), STORED_BRONZE_COLUMNS), changed)
    cleaned = clean_expenses(bronze, keep=(PATH_BUCKET,))
    tables.create_empty_like(spark, cleaned, lake.silver_table, lake.table_format, SILVER_PARTITIONS)
    written = tables.replace_partitions(spark, cleaned, lake.silver_table, SILVER_PARTITIONS, changed, lake.table_format)
    check_layer_counts({"changed": bronze.count()}, {"changed": written})


def _parts(rows: DataFrame, changed: list[tuple[int, int]]) -> DataFrame:
    """Rows of some (report year, bucket) parts, as a filter that prunes partitions."""
    by_year = {year: [b for y, b in changed if y == year] for year, _ in changed}
    wanted = [(F.col("report_year") == y) & F.col(PATH_BUCKET).isin(buckets) for y, buckets in by_year.items()]
    return rows.where(functools.reduce(lambda a, b: a | b, wanted, F.lit(False)))


def _landing_lines(raw: RawTables, since: dt.datetime) -> DataFrame:
    """Data lines of landings after ``since`` (current or not), by file_id."""
    lines = lines_of_landings(raw, every_landing(raw.files.where(F.col("landed_at") > F.lit(since))))
    return lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows_loaded"))


def new_landings(raw: RawTables, since: dt.datetime) -> DataFrame:
    """Landings after ``since``: file_id, source_file, report_year, their
    data lines and the landing of the same path just before each."""
    order = Window.partitionBy("path").orderBy("landed_at", "file_id")
    ranked = raw.files.select(
        "file_id",
        "path",
        "report_year",
        "landed_at",
        F.lag("file_id").over(order).alias("replaced_file_id"),
    ).where(F.col("landed_at") > F.lit(since))
    return ranked.join(_landing_lines(raw, since), "file_id", "left").select(
        "file_id",
        F.substring_index("path", "/", -1).alias("source_file"),
        "report_year",
        F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
        "replaced_file_id",
        "landed_at",
        "path",
    )


LANDING_COLUMNS = ["file_id", "source_file", "report_year", "rows_loaded", "replaced_file_id"]


def replace_landings(
    spark: SparkSession, raw: RawTables, lake: Lakehouse, files: DataFrame, paths: DataFrame, load_ts: dt.datetime
) -> list[tuple[int, int]]:
    """Make bronze hold the current landing of each of ``paths`` (path), by the
    manifest ``files``, and no other landing of them.

    Only lines of these landings are read from the raw tables. The other reports of
    a changed bucket are kept as stored, with their load times. ``files`` may have
    each landing's own load time in ``loaded_at``. Doing it twice gives the same
    tables. Returns the changed (report year, bucket) parts.
    """
    affected = materialize(with_path_bucket(files.join(paths, "path", "left_semi"), lake), "affected-landings")
    changed = sorted(tuple(r) for r in affected.select("report_year", PATH_BUCKET).distinct().collect())
    current = current_files(affected)
    staged = stored_bronze_rows(raw, lake, current, load_ts)
    if "loaded_at" in files.columns:
        times = affected.select("file_id", "loaded_at")
        staged = staged.join(times, "file_id").withColumn("ingestion_timestamp", F.col("loaded_at"))
    staged = materialize(staged.select(*STORED_BRONZE_COLUMNS), "landed-rows", ["report_year"])
    for year in sorted({y for y, _ in changed}):
        name, rows = lake.bronze_table(year), staged.where(F.col("report_year") == year)
        if not tables.table_exists(spark, name):
            publish_bronze(spark, lake, rows, [year])
            continue
        parts = [(bucket,) for y, bucket in changed if y == year]
        stored = spark.table(name).select(*STORED_BRONZE_COLUMNS).where(F.col(PATH_BUCKET).isin([b for b, in parts]))
        kept = stored.join(affected.select("file_id"), "file_id", "left_anti").select(*STORED_BRONZE_COLUMNS)
        tables.replace_partitions(spark, kept.unionByName(rows), name, [PATH_BUCKET], parts, lake.table_format)
    return changed


def _not_loaded(spark: SparkSession, lake: Lakehouse, landings: DataFrame) -> DataFrame:
    """Landings that the load log does not list yet."""
    if not tables.table_exists(spark, lake.load_log_table):
        return landings
    return materialize(landings.join(spark.table(lake.load_log_table), "file_id", "left_anti"), "new-landings")


def _log_landings(spark: SparkSession, lake: Lakehouse, landings: DataFrame, load_ts: dt.datetime) -> None:
    loaded = landings.select(*LANDING_COLUMNS, "landed_at", F.lit(load_ts).cast("timestamp").alias("loaded_at"))
    tables.append_table(spark, loaded, lake.load_log_table, lake.table_format)


def incremental_file_ingest(
    spark: SparkSession, raw: RawTables, lake: Lakehouse, since: dt.datetime, load_ts: dt.datetime
) -> DataFrame:
    """Load landings after ``since`` into bronze, replacing earlier landings
    of the same paths, and record them in the load log.

    Only buckets with such landings are rewritten. Landings are logged once they are
    stored, and those logged are not loaded again; a run stopped before that loads
    its landings anew, with the same result. Returns one row per landing after
    ``since``.
    """
    tables.ensure_databases(spark, lake)
    landings = materialize(new_landings(raw, since), "new-landings")
    pending = _not_loaded(spark, lake, landings)
    if not pending.isEmpty():
        replace_landings(spark, raw, lake, raw.files, pending.select("path"), load_ts)
        _log_landings(spark, lake, pending, load_ts)
    return landings.select(*LANDING_COLUMNS)


def incremental_gold_refresh(
    spark: SparkSession, raw: RawTables, lake: Lakehouse, since: dt.datetime, load_ts: dt.datetime
) -> DataFrame:
    """Take landings after ``since`` into bronze, silver, the marts and the combined
    report, and return the category totals that changed: report_year, category, and
    spend and transactions before and after, null where the category is missing.

    Stored rows of report years without such landings are left alone; the monthly
    mart, which runs across report years, is derived anew from the stored rollups.
    Landings are logged at the end, so a stopped run is repeated in full; every step
    gives the same tables when repeated. Without new landings nothing is written.
    """
    pending = _not_loaded(spark, lake, materialize(new_landings(raw, since), "new-landings"))
    if pending.isEmpty():
        return spark.createDataFrame([], CATEGORY_CHANGES)
    touched = raw.files.join(pending.select("path"), "path", "left_semi")
    years = sorted(int(r[0]) for r in touched.select("report_year").distinct().collect())
    mart = lake.mart_table("gold_spend_by_category")
    before = materialize(spark.table(mart).where(F.col("report_year").isin(years)), "category-spend")

    changed = replace_landings(spark, raw, lake, raw.files, pending.select("path"), load_ts)
    renew_silver(spark, lake, changed)
    renewed = spend.rollup_sets(_parts(spark.table(lake.silver_table), changed), STORED_SETS).table
    tables.replace_partitions(spark, renewed, lake.rollups_table, SILVER_PARTITIONS, changed, lake.table_format)
    rollups = stored_rollups(spark, lake, years)
    check_reconciliation(rollups)
    reports_of_years = {lake.mart_table(name): df for name, df in gold_marts(rollups).items()}
    reports_of_years[lake.combined_report_table] = reports.combined_report(rollups)
    for name, df in reports_of_years.items():
        if year_partition(df):
            values = [(year,) for year in years]
            tables.replace_partitions(spark, df, name, ["report_year"], values, lake.table_format)
    months = spend.spend_by_month(stored_rollups(spark, lake))
    tables.overwrite_table(months, lake.mart_table("gold_spend_by_month"), lake.table_format)
    _log_landings(spark, lake, pending, load_ts)
    after = spark.table(mart).where(F.col("report_year").isin(years))
    return materialize(category_changes(before, after), "category-changes")


CATEGORY_CHANGES = (
    "report_year int, category string, spend_before decimal(38,2), spend_after decimal(38,2), "
    "transactions_before bigint, transactions_after bigint"
)


def category_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Categories whose spend or transaction count differs between two states of
    :func:`spendlake.operators.spend.spend_by_category_year`. Nulls are equal."""
    measures = {"total_spend": "spend", "transaction_count": "transactions"}

    def side(df: DataFrame, name: str) -> DataFrame:
        values = [F.col(c).alias(f"{short}_{name}") for c, short in measures.items()]
        return df.select("report_year", "category", *values, F.lit(True).alias(f"in_{name}"))

    both = side(before, "before").unionByName(side(after, "after"), allowMissingColumns=True)
    pairs = [(f"{short}_before", f"{short}_after") for short in (*measures.values(), "in")]
    joined = both.groupBy("report_year", "category").agg(*[F.max(c).alias(c) for pair in pairs for c in pair])
    same = functools.reduce(lambda x, y: x & y, [F.col(b).eqNullSafe(F.col(a)) for b, a in pairs])
    return joined.where(~same).select("report_year", "category", *pairs[0], *pairs[1])


def loaded_up_to(spark: SparkSession, lake: Lakehouse) -> dt.datetime | None:
    """The highest landed_at the load log records."""
    if not tables.table_exists(spark, lake.load_log_table):
        return None
    return spark.table(lake.load_log_table).agg(F.max("landed_at")).first()[0]
