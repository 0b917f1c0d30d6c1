"""A log of how each landing changed the spend of every category.

A stateful sum over lines could not take back what an amended report replaces. Here a
landing is logged as the difference between its own totals and those of the landing
that it replaces, so the changes of a category add up to its current spend. A
micro-batch reads the lines of its landings and of those they replace, nothing else.

The log and the register of landings are partitioned by micro-batch. A batch replayed
after a stop replaces its own partitions and disregards them as history, so nothing is
logged twice. A landing older than the one that counts when it arrives changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendlake.config import DEFAULT_LOAD_TS, SPEND_TYPE, Lakehouse
from spendlake.functions.text import file_name
from spendlake.operators.cleaning import clean_expenses
from spendlake.plans import tables
from spendlake.session import materialize
from spendlake.sources.bronze import lines_of_landings, with_load_time
from spendlake.sources.raw import RawTables
from spendlake.streaming.refresh import StreamLocations, _start

LANDING = ["path", "landed_at", "file_id", "report_year", "parsed"]
CHANGES = ["file_id", "report_year", "category", "spend_change", "transactions_change"]


def changes_table(lake: Lakehouse) -> str:
    return f"{lake.gold_db}.spend_changes"


def landings_table(lake: Lakehouse) -> str:
    return f"{lake.gold_db}.spend_change_landings"


def replacements(landed: DataFrame, known: DataFrame) -> DataFrame:
    """New landings that count, with the landing each one replaces (``previous``, null
    for a path's first). ``known`` holds the landings taken in before."""
    version = F.struct(*LANDING[1:])
    latest = known.join(landed.select("path").distinct(), "path", "left_semi").groupBy("path").agg(F.max(version).alias("latest"))
    new = landed.dropDuplicates(["file_id"]).join(known.select("file_id"), "file_id", "left_anti")
    new = new.select("path", version.alias("own")).join(latest, "path", "left").where("latest is null or own > latest")
    before = F.lag("own").over(Window.partitionBy("path").orderBy("own"))
    return new.select("path", "own", F.coalesce(before, "latest").alias("previous"))


def spend_changes(raw: RawTables, replaced: DataFrame) -> DataFrame:
    """Per landing, report year and category the spend and transactions it added, less
    those of the landing it replaced."""
    def effect(landing: str, sign: int):
        return F.struct(f"{landing}.*", "path", F.col("own.file_id").alias("logged"), F.lit(sign).alias("sign"))

    effects = replaced.select(effect("own", 1).alias("effect")).union(
        replaced.where("previous is not null").select(effect("previous", -1).alias("effect"))
    ).select("effect.*")
    needed = effects.select("file_id", "parsed", "report_year", file_name("path").alias("source_file")).distinct()
    lines = with_load_time(lines_of_landings(raw, needed), DEFAULT_LOAD_TS, keep=("file_id",))
    totals = clean_expenses(lines, keep=("file_id",)).groupBy("file_id", "category").agg(
        F.coalesce(F.sum("total_cost"), F.lit(0)).alias("spend"), F.count("expenseid").alias("transactions")
    )
    signed = totals.join(effects.select("file_id", "report_year", "logged", "sign"), "file_id")
    spend = F.when(F.col("sign") > 0, F.col("spend")).otherwise(-F.col("spend"))
    return (
        signed.groupBy(F.col("logged").alias("file_id"), "report_year", "category")
        .agg(F.sum(spend).cast(SPEND_TYPE).alias("spend_change"),
             F.sum(F.col("sign") * F.col("transactions")).alias("transactions_change"))
        .where("spend_change != 0 or transactions_change != 0")
    )


class SpendChangeStream:
    """foreachBatch handler that logs the changes of a micro-batch of landings."""

    def __init__(self, raw: RawTables, lake: Lakehouse):
        self.raw = raw
        self.lake = lake

    def _store(self, spark: SparkSession, rows: DataFrame, name: str, batch_id: int) -> None:
        rows = rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        tables.create_empty_like(spark, rows, name, self.lake.table_format, ["batch_id"])
        tables.replace_partitions(spark, rows, name, ["batch_id"], [(batch_id,)], self.lake.table_format)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        landed = materialize(batch.select(*LANDING), "landings")
        known = landed.limit(0)
        if tables.table_exists(spark, landings_table(self.lake)):
            known = spark.table(landings_table(self.lake)).where(F.col("batch_id") < batch_id).select(*LANDING)
        replaced = materialize(replacements(landed, known), "replacements")
        self._store(spark, spend_changes(self.raw, replaced).select(*CHANGES), changes_table(self.lake), batch_id)
        self._store(spark, landed, landings_table(self.lake), batch_id)


def start_spend_change_stream(
    landings: DataFrame, raw: RawTables, lake: Lakehouse, locations: StreamLocations, available_now: bool = True
) -> StreamingQuery:
    """Log the spend changes of a stream of manifest rows. The log belongs to its
    checkpoint: start a new log with a new lakehouse and new locations."""
    tables.ensure_databases(landings.sparkSession, lake)
    return _start(landings, SpendChangeStream(raw, lake), locations.checkpoint("spend-changes"), available_now)
