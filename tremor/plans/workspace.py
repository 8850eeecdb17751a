"""Where a job reads its input tables and writes its results.

A job reads the feed's tables from a folder of Parquet files (``root``) and writes to a
:class:`~tremor.sources.store.TableStore`.  Rows that a load adds to a table of the input folder
(the stored silver or gold table) go to the store alone, and the table is read as both together, so
a load writes only what is new.  A job that rewrites a table first adopts it: the store then holds
the whole table.  When no store folder is given, a fresh one is taken under the cluster's shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremor.session import scratch_root
from tremor.sources.store import TableStore
from tremor.sources.tables import read_table, table_exists, table_path


class Workspace:
    """Input tables and store of one job; ``root`` is None for jobs that start from a feed alone."""

    def __init__(self, spark: SparkSession, root: str | None, store_root: str | None = None, purpose: str = "job"):
        self.spark = spark
        self.root = root
        self.store = TableStore(spark, store_root or scratch_root(spark, purpose))

    def source(self, name: str) -> DataFrame:
        """An input table of the folder."""
        return read_table(self.spark, self.root, name)

    def has_source(self, name: str) -> bool:
        return self.root is not None and table_exists(self.spark, table_path(self.root, name))

    def has_table(self, name: str) -> bool:
        return self.store.exists(name) or self.has_source(name)

    def table(self, name: str) -> DataFrame:
        """The stored table: the store's own, else the input folder's with the rows added since."""
        if self.store.exists(name):
            return self.store.read(name)
        stored, added = self.source(name), f"{name}_added"
        return stored.unionByName(self.store.read(added)) if self.store.exists(added) else stored

    def append(self, name: str, rows: DataFrame) -> None:
        """Add rows to a stored table without copying what the input folder holds of it."""
        whole = self.store.exists(name) or not self.has_source(name)
        self.store.append(name if whole else f"{name}_added", rows)

    def adopt(self, name: str, by_month: bool = False) -> bool:
        """Make the store hold all of ``name``, by month if asked to.

        Returns False when neither the store nor the input folder has the table.
        """
        if not self.has_table(name):
            return False
        if by_month:
            self.store.keep_by_month(name, self.table(name))
        elif not self.store.exists(name):
            rows = self.table(name)
            # Sorted by event time inside each file, so row-group statistics let time filters
            # (the daily lookback, the report's slicer) skip most of the table.
            self.store.replace(name, rows.sortWithinPartitions("time") if "time" in rows.columns else rows)
        return True

    def folders(self, name: str) -> list[str]:
        """Where the rows of a stored table lie.  Loads add files there; a rewrite moves to a new folder."""
        if self.store.kept_by_month(name):
            raise ValueError(f"{name} is kept by month, and its months move one by one")
        if self.store.exists(name):
            return [self.store.location(name)]
        added = self.store.location(f"{name}_added")
        return [table_path(self.root, name), *([added] if added else [])]
