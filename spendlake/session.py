"""Session settings the jobs rely on, and the shared scratch folder.

The jobs work with any session; :func:`build_session` shows the settings
they are tuned for (adaptive execution with skew-join splitting, UTC,
no UI). Lineage is cut only by writing to the cluster's shared checkpoint
folder (``spark.checkpoint.dir``); when a session has none, a folder under
the session's warehouse directory is used and registered.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "spendlake", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


_new_folders: list[str] = []


def new_folder(parent: str, purpose: str) -> str:
    """A folder name under ``parent`` that nobody has used, remembered for
    :class:`spendlake.plans.retention.Housekeeping`."""
    path = f"{parent.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
    _new_folders.append(path)
    return path


def new_folders(since: int = 0) -> list[str]:
    """Folders named by :func:`new_folder` in this process, from number ``since`` on."""
    return _new_folders[since:]


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new folder name under the shared checkpoint folder for one run."""
    return new_folder(checkpoint_root(spark), purpose)


def materialize(df: DataFrame, purpose: str = "materialized", partition_by: Sequence[str] = ()) -> DataFrame:
    """Write an intermediate result once, as Parquet in a new folder under
    the shared checkpoint folder, and continue from the written copy, so
    several later uses read it instead of recomputing its lineage. The copy
    survives the loss of executors (unlike a local checkpoint). Uses that need some
    values of the ``partition_by`` columns read only their files."""
    path = scratch_path(df.sparkSession, purpose)
    if not partition_by:
        df.write.mode("errorifexists").parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
    with small_scans(df.sparkSession):
        df.write.mode("errorifexists").options(**LINE_FILES).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


# How report lines are stored. Most of their texts differ, so building dictionaries
# takes a third of the time of a write, and zstd makes smaller files without them.
LINE_FILES = {"compression": "zstd", "parquet.enable.dictionary": "false"}

SCAN_SIZE = "spark.sql.files.maxPartitionBytes"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def small_scans(spark: SparkSession, size: str = "16m") -> Iterator[None]:
    """Jobs run within it read files in parts of at most ``size``, and a task of a
    partitioned write keeps the files of up to 128 partitions open. Only a task with rows
    of more partitions sorts them, and stored report lines take some thirty times their
    compressed size in memory."""
    wanted = {SCAN_SIZE: size, OPEN_FILES: "128"}
    before = {key: spark.conf.get(key) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
