"""Continuous refresh with Structured Streaming.

Landings arrive as a stream of manifest rows. Three chained streaming
queries keep the layers current:

1. **bronze**: each micro-batch of landings is added to a landing register, and
   its lines replace those of the landings it supersedes. Only the buckets of
   reports that it touches are rewritten; their (report year, bucket) parts are
   appended to a bronze change feed. Rows carry the time their landing was loaded.
2. **silver**: reads the bronze change feed as a stream and replaces every touched
   part of silver with its cleaned bronze rows, then appends the parts to a
   silver change feed.
3. **published reports**: read the silver change feed as a stream and
   replace the touched years' partitions of a report table (spend by
   category and year, by month, the combined report) with the report
   recomputed over those years' silver rows.

Replacing whole parts is what makes superseded landings stop counting; reports are
recomputed for touched years, which lets a late row change a year's top category.

Every sink is ``foreachBatch`` with a checkpoint: Spark records each
micro-batch's offsets before running it and replays an unfinished batch
after a restart. All writes a batch makes are idempotent (the landing
register skips a landing already registered, table rebuilds and partition
overwrites give the same rows twice), so a replayed batch loads nothing
twice and a restart loses nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendlake.config import DEFAULT_LOAD_TS, PATH_BUCKET, SILVER_COLUMNS, Lakehouse
from spendlake.plans import tables
from spendlake.plans.refresh import renew_silver, replace_landings
from spendlake.sources.csv_files import exact_path
from spendlake.sources.raw import FILES, RawTables

LANDING_SCHEMA = (
    "file_id bigint, path string, report_year int, unit_code string, landed_at timestamp, "
    "header string, parsed boolean"
)
FEED_SCHEMA = f"batch_id bigint, report_year int, {PATH_BUCKET} int"


@dataclass(frozen=True)
class StreamLocations:
    """Checkpoint and change-feed folders of one set of streams, under the
    cluster's shared checkpoint folder."""

    root: str

    def checkpoint(self, stream: str) -> str:
        return f"{self.root}/checkpoints/{stream}"

    def feed(self, layer: str) -> str:
        return f"{self.root}/feeds/{layer}"


def manifest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the manifest table under ``folder`` as a stream. The table may be one
    Parquet file or a folder of them; the braces make Spark take either. All files that
    wait are one micro-batch, so a backlog rewrites each bucket of reports once."""
    return spark.readStream.schema(LANDING_SCHEMA).parquet(f"{exact_path(folder)}/{{{FILES}.parquet}}")


def landing_stream(spark: SparkSession, folder: str, file_glob: str = "expense_files.parquet", files_per_batch: int = 1) -> DataFrame:
    """Manifest rows of the landing files under ``folder`` as a stream,
    ``files_per_batch`` manifest files per micro-batch, oldest first."""
    return (
        spark.readStream.schema(LANDING_SCHEMA)
        .option("pathGlobFilter", file_glob)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def _feed_stream(spark: SparkSession, path: str) -> DataFrame:
    return spark.readStream.schema(FEED_SCHEMA).parquet(path)


def _ensure_feed(spark: SparkSession, path: str) -> None:
    spark.createDataFrame([], FEED_SCHEMA).write.mode("append").parquet(path)


def _append_feed(spark: SparkSession, path: str, batch_id: int, parts: list[tuple[int, int]]) -> None:
    if parts:
        rows = [(int(batch_id), *part) for part in parts]
        spark.createDataFrame(rows, FEED_SCHEMA).write.mode("append").parquet(path)


def _touched_parts(batch: DataFrame) -> list[tuple[int, int]]:
    return sorted(tuple(r) for r in batch.select("report_year", PATH_BUCKET).distinct().collect())


def register_table(lake: Lakehouse) -> str:
    return f"{lake.bronze_db}.stream_landings"


class BronzeStream:
    """foreachBatch handler that lands micro-batches of manifest rows."""

    def __init__(self, raw: RawTables, lake: Lakehouse, locations: StreamLocations):
        self.raw = raw
        self.lake = lake
        self.feed = locations.feed("bronze")

    def _register(self, spark: SparkSession, batch: DataFrame, batch_id: int) -> None:
        name = register_table(self.lake)
        if tables.table_exists(spark, name):
            batch = batch.join(spark.table(name).select("file_id"), "file_id", "left_anti")
        rows = batch.select(
            "file_id", "path", "report_year", "unit_code", "landed_at", "parsed",
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            F.current_timestamp().alias("loaded_at"),
        )
        tables.append_table(spark, rows, name, self.lake.table_format)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self._register(spark, batch, batch_id)
        register = spark.table(register_table(self.lake))
        parts = replace_landings(spark, self.raw, self.lake, register, batch.select("path"), DEFAULT_LOAD_TS)
        _append_feed(spark, self.feed, batch_id, parts)


class SilverStream:
    """foreachBatch handler that re-cleans the touched parts into silver."""

    def __init__(self, lake: Lakehouse, locations: StreamLocations):
        self.lake = lake
        self.feed = locations.feed("silver")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parts = _touched_parts(batch)
        if parts:
            renew_silver(spark, self.lake, parts)
        _append_feed(spark, self.feed, batch_id, parts)


class PublishStream:
    """foreachBatch handler that recomputes a report for the touched years
    and replaces those years in a table partitioned by report year."""

    def __init__(self, lake: Lakehouse, table: str, report: Callable[[DataFrame], DataFrame]):
        self.lake = lake
        self.table = table
        self.report = report

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        years = sorted({year for year, _ in _touched_parts(batch)})
        if not years:
            return
        silver = spark.table(self.lake.silver_table).select(*SILVER_COLUMNS)
        result = self.report(silver.where(F.col("report_year").isin(years)))
        tables.create_empty_like(spark, result, self.table, self.lake.table_format, ["report_year"])
        values = [(year,) for year in years]
        tables.replace_partitions(spark, result, self.table, ["report_year"], values, self.lake.table_format)


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_bronze_stream(
    landings: DataFrame, raw: RawTables, lake: Lakehouse, locations: StreamLocations, available_now: bool = True
) -> StreamingQuery:
    """Land a stream of manifest rows into the per-year bronze tables."""
    spark = landings.sparkSession
    tables.ensure_databases(spark, lake)
    _ensure_feed(spark, locations.feed("bronze"))
    return _start(landings, BronzeStream(raw, lake, locations), locations.checkpoint("bronze"), available_now)


def start_silver_stream(
    spark: SparkSession, lake: Lakehouse, locations: StreamLocations, available_now: bool = True
) -> StreamingQuery:
    """Keep silver current from the bronze change feed."""
    _ensure_feed(spark, locations.feed("bronze"))
    _ensure_feed(spark, locations.feed("silver"))
    stream = _feed_stream(spark, locations.feed("bronze"))
    return _start(stream, SilverStream(lake, locations), locations.checkpoint("silver"), available_now)


def start_publish_stream(
    spark: SparkSession,
    lake: Lakehouse,
    locations: StreamLocations,
    name: str,
    table: str,
    report: Callable[[DataFrame], DataFrame],
    available_now: bool = True,
) -> StreamingQuery:
    """Keep a report table current from the silver change feed."""
    _ensure_feed(spark, locations.feed("silver"))
    stream = _feed_stream(spark, locations.feed("silver"))
    return _start(stream, PublishStream(lake, table, report), locations.checkpoint(name), available_now)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {query.exception()}")

