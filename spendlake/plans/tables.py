"""Stored tables: create, overwrite, append, replace one partition, verify,
and publish several tables from one write.

The row count of a written table comes from an observation in the same pass.
Counts per partition come from the metadata of the written files, which takes less
time than looking at the partition of every row. Silver and gold are managed tables
of the session catalog in the format the :class:`Lakehouse` names (Parquet by default;
Delta where it is installed). The per-year bronze tables are published from one
partitioned write: each table points at its partition folder, and replacing a year
moves the table to a new folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spendlake.config import Lakehouse
from spendlake.session import LINE_FILES, new_folder, small_scans


def ensure_databases(spark: SparkSession, lake: Lakehouse) -> Lakehouse:
    for db in lake.databases():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    return lake


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def _observed(df: DataFrame) -> tuple[DataFrame, Observation]:
    obs = Observation(f"written_{uuid.uuid4().hex[:8]}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def overwrite_table(
    df: DataFrame,
    name: str,
    table_format: str = "parquet",
    partition_by: Sequence[str] | None = None,
) -> int:
    """Create ``name`` or replace all its rows, letting its columns change.
    Returns the number of rows written."""
    observed, obs = _observed(df)
    writer = observed.write.format(table_format).mode("overwrite").options(overwriteSchema="true", **LINE_FILES)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with small_scans(df.sparkSession):
        writer.saveAsTable(name)
    return int(obs.get.get("rows", 0))


def _column_types(df: DataFrame) -> dict[str, str]:
    return {f.name.lower(): f.dataType.simpleString() for f in df.schema.fields}


def append_table(spark: SparkSession, df: DataFrame, name: str, table_format: str = "parquet") -> int:
    """Add rows without deduplicating. An append whose columns (names and
    types) differ from the table's fails and leaves the table unchanged.
    Returns the table's row count after the append."""
    if table_exists(spark, name):
        stored = _column_types(spark.table(name))
        given = _column_types(df)
        if stored != given:
            raise ValueError(f"append to {name} with different columns: {given} != {stored}")
        columns = [f.name for f in spark.table(name).schema.fields]
        observed, obs = _observed(df.select(*columns))
        observed.write.format(table_format).mode("append").saveAsTable(name)
        obs.get
    else:
        overwrite_table(df, name, table_format)
    return table_row_count(spark, name)


def overwrite_partition(spark: SparkSession, df: DataFrame, name: str, column: str, value: int) -> int:
    """Replace only the rows of one partition (``column = value``) of a
    partitioned table; other partitions are untouched and empty input clears
    the partition. Returns the number of rows written."""
    stored = [f.name for f in spark.table(name).schema.fields if f.name != column]
    view = f"spendlake_rows_{uuid.uuid4().hex[:12]}"
    observed, obs = _observed(df.select(*stored))
    observed.createOrReplaceTempView(view)
    try:
        cols = ", ".join(f"`{c}`" for c in stored)
        spark.sql(
            f"INSERT OVERWRITE TABLE {name} PARTITION (`{column}` = {int(value)}) SELECT {cols} FROM {view}"
        )
    finally:
        spark.catalog.dropTempView(view)
    return int(obs.get.get("rows", 0))


def create_empty_like(spark: SparkSession, df: DataFrame, name: str, table_format: str, partition_by: Sequence[str]) -> None:
    """Create an empty table with the columns of ``df`` if it is missing."""
    if not table_exists(spark, name):
        overwrite_table(df.limit(0), name, table_format, partition_by)


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"]


def _condition(columns: Sequence[str], value: tuple, glue: str) -> str:
    return glue.join(f"`{c}` = {int(v)}" for c, v in zip(columns, value))


def point_partitions(spark: SparkSession, name: str, columns: Sequence[str], paths: dict, gone: set | None = None) -> None:
    """Make partitions of a table read the files under ``paths`` (by the values of
    ``columns``), and drop those in ``gone``, or all others if that is None."""
    stored = {tuple(int(p.split("=")[1]) for p in r[0].split("/")) for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    part = {v: f"PARTITION ({_condition(columns, v, ', ')})" for v in stored | paths.keys()}
    for v in sorted(stored & paths.keys()):
        spark.sql(f"ALTER TABLE {name} {part[v]} SET LOCATION '{paths[v]}'")
    new = " ".join(f"{part[v]} LOCATION '{paths[v]}'" for v in sorted(paths.keys() - stored))
    if new:
        spark.sql(f"ALTER TABLE {name} ADD {new}")
    old = ", ".join(part[v] for v in sorted((stored if gone is None else stored & gone) - paths.keys()))
    if old:
        spark.sql(f"ALTER TABLE {name} DROP {old}")
    spark.catalog.refreshTable(name)


def replace_partitions(
    spark: SparkSession, rows: DataFrame, name: str, columns: Sequence[str], values: Sequence[tuple], table_format: str
) -> int:
    """Make the partitions ``values`` (of ``columns``) of a table hold exactly
    ``rows``; other partitions are untouched.

    The rows are written to a new folder in one pass, then the partitions are
    pointed at it. So ``rows`` may come from the same table, a stopped write changes
    nothing, and readers see each partition either old or new. Returns the number of
    rows written."""
    rows = rows.select(*[f.name for f in spark.table(name).schema.fields])
    if table_format not in FOLDER_FORMATS:
        where = " OR ".join(f"({_condition(columns, v, ' AND ')})" for v in values)
        observed, obs = _observed(rows)
        observed.write.format(table_format).mode("overwrite").option("replaceWhere", where).saveAsTable(name)
        return int(obs.get["rows"])
    db, table = name.split(".")
    folder = new_folder(f"{database_location(spark, db)}/{table}_loads", "load")
    with small_scans(spark):
        rows.write.format(table_format).options(**LINE_FILES).mode("errorifexists").partitionBy(*columns).save(folder)
    written = counts_by(spark.read.schema(rows.schema).format(table_format).load(folder), *columns)
    filled = {v: "/".join(f"{c}={x}" for c, x in zip(columns, v)) for v in values if v in written}
    point_partitions(spark, name, columns, {v: f"{folder}/{k}" for v, k in filled.items()}, set(values))
    return sum(written[v] for v in filled)


def counts_by(stored: DataFrame, *columns: str) -> dict[tuple, int]:
    """Rows of a stored table by the values of ``columns``. If they are its partition
    columns, no rows are read: the files' metadata has their numbers."""
    return {tuple(r)[:-1]: r[-1] for r in stored.groupBy(*columns).agg(F.count("*")).collect()}


def database_location(spark: SparkSession, db: str) -> str:
    return spark.catalog.getDatabase(db).locationUri.rstrip("/")


def point_table_at(
    spark: SparkSession, name: str, path: str, schema, table_format: str, within: str | None = None
) -> None:
    """Make ``name`` read the files under ``path``, partitioned by ``within``:
    create it, or move an existing table there. Moving is a catalog change, so
    readers see old rows or new ones, never half-written ones."""
    if table_exists(spark, name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    elif within is None:
        spark.catalog.createTable(name, path=path, source=table_format, schema=schema)
    else:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING {table_format} PARTITIONED BY (`{within}`) LOCATION '{path}'")


# Formats whose folders are readable tables on their own, so one partitioned
# write can serve several tables.
FOLDER_FORMATS = ("parquet", "orc")


def publish_by_key(
    spark: SparkSession,
    rows: DataFrame,
    key: str,
    names: dict,
    root: str,
    table_format: str = "parquet",
    within: tuple[str, Sequence[int]] | None = None,
) -> dict:
    """Write ``rows`` once, split by ``key``, and make table ``names[v]``
    hold exactly the rows whose key is ``v``, replacing what it held.

    The rows go to a new folder under ``root``, partitioned by a copy of the
    key so that every partition folder keeps all columns; each table is then
    pointed at its partition folder. ``within``, a column and its possible values,
    partitions each table further. A value without rows gets an empty folder. Earlier folders are left in place for readers still using them.
    Returns the rows written per value.
    """
    values = sorted(names)
    inner, parts = within or (None, [])
    if table_format not in FOLDER_FORMATS:
        staged = new_folder(root, "staged")
        rows.write.mode("errorifexists").partitionBy(key).parquet(staged)
        copy = spark.read.schema(rows.schema).option("basePath", staged).parquet(staged)
        by = [inner] if inner else None
        return {v: overwrite_table(copy.where(F.col(key) == v).select(*rows.columns), names[v], table_format, by) for v in values}
    part = f"_{key}_part"
    folder = new_folder(root, "load")
    by = [part, inner] if inner else [part]
    keyed = rows.withColumn(part, F.col(key))
    with small_scans(spark):
        keyed.write.format(table_format).options(**LINE_FILES).mode("errorifexists").partitionBy(*by).save(folder)
    written = counts_by(spark.read.schema(keyed.schema).format(table_format).load(folder), *by)
    counts = {v: sum(n for found, n in written.items() if found[0] == v) for v in values}
    for v in values:
        path = f"{folder}/{part}={v}"
        if counts[v] == 0:
            rows.limit(0).drop(inner or "").write.format(table_format).mode("errorifexists").save(path)
        point_table_at(spark, names[v], path, rows.schema, table_format, inner)
        if inner:
            paths = {(p,): f"{path}/{inner}={p}" for p in parts if (v, p) in written}
            point_partitions(spark, names[v], [inner], paths)
    return counts


def table_row_count(spark: SparkSession, name: str) -> int:
    """Total rows of a stored table (Parquet answers from file metadata)."""
    return int(spark.table(name).count())


def row_fingerprints(table: DataFrame, key: str, ignore: Sequence[str] = ()) -> DataFrame:
    """Per value of ``key``: the number of rows and a text that two tables share only
    if they hold the same rows equally often, in whatever order and files.

    Each row is hashed with its column names, and parts of the hashes are added up
    exactly. A sum, unlike a parity, tells two copies of a row from none.
    """
    columns = [c for c in table.columns if c not in ignore]
    row = F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).cast("binary"), 256)
    hashed = table.select(key, row.alias("row"))
    parts = [F.conv(F.substring("row", 1 + 15 * i, 15), 16, 10).cast("decimal(20,0)") for i in range(4)]
    sums = F.concat_ws("-", F.count("*"), *[F.sum(p).cast("string") for p in parts])
    return hashed.groupBy(key).agg(F.count("*").alias("row_count"), F.sha2(sums.cast("binary"), 256).alias("fingerprint"))


def verify_table(spark: SparkSession, name: str, order_by: Sequence[str], rows: int = 5) -> DataFrame:
    """A repeatable sample of a stored table with its total row count.

    The sample is the first ``rows`` rows in the given order (ascending,
    nulls first); a distributed top-k, so no full sort is needed. The total
    is a scalar subquery evaluated once.
    """
    table = spark.table(name)
    total = table.agg(F.count(F.lit(1))).scalar()
    ordered = [F.col(c).asc_nulls_first() for c in order_by]
    return table.orderBy(*ordered).limit(rows).withColumn("total_rows", total)
