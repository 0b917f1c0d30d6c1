"""Freeing the storage of loads that later refreshes replaced.

Refreshes write new folders and point tables at them, so that readers are never
disturbed. :class:`Housekeeping` remembers where its process wrote from its creation
on, marks what the tables still read, and sweeps the rest. It looks at nothing else,
and of the folders it sweeps only files that Spark's writers name.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import SparkSession

from spendlake.config import Lakehouse
from spendlake.plans import tables
from spendlake.session import new_folders

WRITTEN = re.compile(r"\.?(part-.*|_SUCCESS(\.crc)?|_metadata|_common_metadata)")


def _plain(path: str) -> str:
    """A folder without scheme, host and percent-encoding."""
    return re.sub("/+", "/", unquote(re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", path)))


class Housekeeping:
    """Create it before the refreshes; call :meth:`remove_unused` after them, once no
    DataFrame still reads intermediate results of theirs."""

    def __init__(self) -> None:
        self._first = len(new_folders())

    def remove_unused(self, spark: SparkSession, lake: Lakehouse) -> int:
        """Delete data written since creation that no table of ``lake`` reads, and
        return the number of files deleted. A call that was stopped can be repeated."""
        used = set()
        for path in self._read_by_tables(spark, lake):
            while path not in used and path != "/":
                used.add(path)
                path = path.rpartition("/")[0] or "/"
        return sum(self._sweep(spark, folder, used) for folder in new_folders(self._first))

    def _read_by_tables(self, spark: SparkSession, lake: Lakehouse) -> set[str]:
        found = set()
        for database in lake.databases():
            for table in spark.catalog.listTables(database):
                name = f"{database}.{table.name}"
                found.add(_plain(tables.table_location(spark, name)))
                found |= {_plain(f).rpartition("/")[0] for f in spark.table(name).inputFiles()}
        return found

    def _sweep(self, spark: SparkSession, folder: str, used: set[str]) -> int:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        if not files.exists(path):
            return 0
        deleted = 0
        in_use = self._holds_data_in_use(folder, used)
        for entry in files.listStatus(path):
            name = entry.getPath().getName()
            if entry.isDirectory():
                deleted += self._sweep(spark, f"{folder}/{name}", used)
            elif not in_use and WRITTEN.fullmatch(name):
                deleted += files.delete(entry.getPath(), False)
        if not in_use and not files.listStatus(path):
            files.delete(path, False)
        return deleted

    @staticmethod
    def _holds_data_in_use(folder: str, used: set[str]) -> bool:
        return _plain(folder) in used
