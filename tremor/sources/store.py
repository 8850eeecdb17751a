"""A folder of writable Parquet tables with insert-only appends and versioned rewrites.

Each table lives under ``<root>/<name>/`` in version folders ``v00000``, ``v00001``, ...
Appends add files to the current version.  A rewrite (repair, upsert, re-geocoding)
writes the complete new table into the next version folder, so a job may rewrite a table
it reads from, readers never see a half-written table (a version counts only once its
``_SUCCESS`` marker exists), and older versions stay readable until someone prunes them.
The store never deletes anything.

The session catalog adds two things.  :meth:`TableStore.publish` gives a table a lasting name, which
follows every append and rewrite.  :meth:`TableStore.keep_by_month` lays an event table out by the UTC
month of ``time``: the catalog knows where each month lies, so a reader opens only the months it asks
for, and a rewrite of some months leaves the files of all others alone.  Names outlive the application
where the cluster has a metastore; without one, a table kept by month is found again by its folders.

Merges are not transactional: one writer per table at a time.
"""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremor.functions.columns import utc_date

_VERSION_PREFIX = "v"
#: Partition column of tables kept by month: the month's first day, null for rows without a time.
MONTH = "month"
#: Table property that tells which stored table a name in the catalog stands for.
STORED_AS = "tremor.table"


def with_month(rows: DataFrame) -> DataFrame:
    """Adds the event month, dealt so that large months are split and small ones share a file."""
    return rows.withColumn(MONTH, F.trunc(utc_date("time"), "month")).hint("rebalance", MONTH)


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._flat: set[str] = set()  # versions known not to be laid out by month

    # -- file system helpers -------------------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _versions(self, name: str, complete_only: bool = True) -> list[int]:
        p, fs = self._fs_path(f"{self.root}/{name}")
        if not fs.exists(p):
            return []
        out = []
        for status in fs.listStatus(p):
            base = status.getPath().getName()
            if not (status.isDirectory() and base.startswith(_VERSION_PREFIX) and base[1:].isdigit()):
                continue
            marker, _ = self._fs_path(f"{status.getPath().toString()}/_SUCCESS")
            if not complete_only or fs.exists(marker):
                out.append(int(base[1:]))
        return sorted(out)

    def _version_path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/{_VERSION_PREFIX}{version:05d}"

    # -- public API ----------------------------------------------------------------------
    def location(self, name: str) -> str | None:
        """Folder of the current version of a table, or None when it does not exist."""
        versions = self._versions(name)
        return self._version_path(name, versions[-1]) if versions else None

    def exists(self, name: str) -> bool:
        return self.location(name) is not None

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Current version of a table; an absent table reads as empty when a schema is given."""
        if self.kept_by_month(name):
            return self.spark.table(self._month_table(name)).drop(MONTH)
        loc = self.location(name)
        if loc is None:
            if schema is None:
                raise FileNotFoundError(f"table {name!r} does not exist under {self.root}")
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(loc)

    def append(self, name: str, rows: DataFrame, rows_per_file: int = 0) -> None:
        """Insert rows; create the table from this batch when it does not exist yet."""
        if self.kept_by_month(name):
            table = self._month_table(name)
            with_month(rows).select(*self.spark.table(table).columns).write.mode("append").insertInto(table)
            return
        loc = self.location(name)
        if loc is None:
            self.replace(name, rows, rows_per_file)
            return
        current = self.spark.read.parquet(loc).columns
        rows.select(*current).write.mode("append").option("maxRecordsPerFile", rows_per_file).parquet(loc)
        if self.published(name):
            self.spark.catalog.refreshTable(self.full_name(name))

    def _next_version(self, name: str) -> str:
        # Number past every folder, including one left by a failed write.
        versions = self._versions(name, complete_only=False)
        return self._version_path(name, versions[-1] + 1 if versions else 0)

    def replace(self, name: str, rows: DataFrame, rows_per_file: int = 0) -> str:
        """Write ``rows`` as the next version of a table and return its folder.

        Parquet is written and read by batches of rows.  Where single rows run to megabytes,
        ``rows_per_file`` bounds a batch; 0 sets no bound.
        """
        target = self._next_version(name)
        if self.kept_by_month(name):
            with_month(rows).write.mode("errorifexists").partitionBy(MONTH).parquet(target)
            self._name_months(name, target, rows.schema)
            return target
        rows.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file).parquet(target)
        if self.published(name):
            self.publish(name)
        return target

    # -- names in the session catalog ------------------------------------------------------
    def _create(self, table: str, schema: T.StructType, folder: str, stored_as: str, partition: str = "") -> None:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet {partition} LOCATION '{folder}' TBLPROPERTIES ('{STORED_AS}' = '{stored_as}')")

    def _stored_as(self, table: str) -> str | None:
        if not self.spark.catalog.tableExists(table):
            return None
        return {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}.get(STORED_AS, "")

    def full_name(self, name: str) -> str:
        """A name with its database, which no temporary view of a session can hide."""
        return f"{self.spark.catalog.currentDatabase()}.{name}"

    def published(self, name: str) -> bool:
        """Whether the catalog's table of this name shows this store's table."""
        return self._stored_as(self.full_name(name)) == f"{self.root}/{name}"

    def publish(self, name: str) -> None:
        """Let any session query the table by its name, from now on also after appends and rewrites.

        The name moves here from another store that had published it, but is never taken from a table
        that no store has published.
        """
        stored_as, table = f"{self.root}/{name}", self.full_name(name)
        before = self._stored_as(table)
        if before == "":
            raise ValueError(f"the catalog has a table {name!r} of its own")
        schema, folder, months = self.read(name).schema, self.location(name), self.kept_by_month(name)
        was_view = before is not None and self.spark.catalog.getTable(table).tableType == "VIEW"
        if before is not None and not months and not was_view and self.spark.table(table).schema == schema:
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
            self.spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{STORED_AS}' = '{stored_as}')")
            return
        # The table is external: dropping its name leaves the files where they are.
        self.spark.sql(f"DROP {'VIEW' if was_view else 'TABLE'} IF EXISTS {table}")
        if months:
            columns = ", ".join(f"`{c}`" for c in schema.names)
            self.spark.sql(f"CREATE VIEW {table} TBLPROPERTIES ('{STORED_AS}' = '{stored_as}') AS SELECT {columns} FROM {self._month_table(name)}")
        else:
            self._create(table, schema, folder, stored_as)

    def publish_view(self, view: str, name: str, schema: T.StructType) -> None:
        """A lasting view over a published table, with the given columns and types."""
        columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.full_name(view)} AS SELECT {columns} FROM {self.full_name(name)}")

    # -- tables kept by month --------------------------------------------------------------
    def _month_table(self, name: str) -> str:
        return self.full_name(f"{name}_by_month_{crc32(f'{self.root}/{name}'.encode()):08x}")

    def kept_by_month(self, name: str) -> bool:
        if self.spark.catalog.tableExists(self._month_table(name)):
            return True
        loc = self.location(name)
        if loc is None or loc in self._flat:
            return False
        if not any(f.startswith(f"{MONTH}=") for f in self._listed(loc)):
            self._flat.add(loc)
            return False
        # Another application wrote it, and this one has no catalog that remembers.
        self._name_months(name, loc, self.spark.read.parquet(loc).drop(MONTH).schema)
        for folder in self._rewritten_months(name):
            if "_SUCCESS" in self._listed(folder):
                self._point_months(name, folder)
        return True

    def _listed(self, folder: str) -> list[str]:
        p, fs = self._fs_path(folder)
        return [status.getPath().getName() for status in fs.listStatus(p)]

    def _rewritten_months(self, name: str) -> list[str]:
        """Folders of months rewritten since the current version, oldest first."""
        version = self.location(name).rsplit("/", 1)[1]
        return [f"{self.root}/{name}/{f}" for f in sorted(self._listed(f"{self.root}/{name}")) if f.startswith(f"{version}-months-")]

    def _point_months(self, name: str, folder: str) -> None:
        """Let the catalog take the months that a folder holds from there."""
        months = self.spark.read.schema(f"{MONTH} date").parquet(folder).where(f"{MONTH} IS NOT NULL").distinct()
        for row in months.collect():
            self.spark.sql(f"ALTER TABLE {self._month_table(name)} PARTITION ({MONTH} = DATE'{row[0]}') SET LOCATION '{folder}/{MONTH}={row[0]}'")

    def _name_months(self, name: str, folder: str, schema: T.StructType) -> None:
        table = self._month_table(name)
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self._create(table, T.StructType([*schema.fields, T.StructField(MONTH, T.DateType())]), folder, f"{self.root}/{name}", f"PARTITIONED BY ({MONTH})")
        self.spark.catalog.recoverPartitions(table)

    def keep_by_month(self, name: str, rows: DataFrame | None = None) -> None:
        """Store a table by month from now on; ``rows`` become a table that does not exist yet."""
        if self.kept_by_month(name):
            return
        rows = self.read(name) if rows is None else rows
        target = self._next_version(name)
        with_month(rows).write.mode("errorifexists").partitionBy(MONTH).parquet(target)
        self._name_months(name, target, rows.schema)
        if self.published(name):
            self.publish(name)

    def read_months(self, name: str, start=None, end=None) -> DataFrame:
        """Rows of a table kept by month, with their ``month``, from that of ``start`` to that of ``end``.

        Only these months are read.  Without bounds, all are, rows without a time included.
        """
        rows = self.spark.table(self._month_table(name))
        if start is not None:
            rows = rows.where(F.col(MONTH) >= F.trunc(utc_date(F.lit(start)), "month"))
        if end is not None:
            rows = rows.where(F.col(MONTH) <= F.trunc(utc_date(F.lit(end)), "month"))
        return rows

    def replace_months(self, name: str, rows: DataFrame) -> None:
        """Replace the months that ``rows`` hold; the files of all other months stay as they are.

        Each month is written to a folder of its own, to which the catalog then points.
        """
        target = f"{self.location(name)}-months-{len(self._rewritten_months(name)):05d}"
        with_month(rows.drop(MONTH)).write.mode("errorifexists").partitionBy(MONTH).parquet(target)
        self._point_months(name, target)

    # -- maintenance ---------------------------------------------------------------------
    def size_bytes(self, name: str) -> int:
        """Bytes held by the current version of a table (0 when it does not exist)."""
        loc = self.location(name)
        if loc is None:
            return 0
        p, fs = self._fs_path(loc)
        return int(fs.getContentSummary(p).getLength())

    def file_count(self, name: str) -> int:
        """Data files in the current version of a table."""
        loc = self.location(name)
        if loc is None:
            return 0
        p, fs = self._fs_path(loc)
        return int(fs.getContentSummary(p).getFileCount())

    def compact(self, name: str, target_file_bytes: int = 256 * 1024 * 1024) -> str | None:
        """Rewrite a table's current version into files of about ``target_file_bytes``.

        Daily appends leave many small files; compaction writes the same rows as the next
        version (readers switch when it is complete) and leaves the old version in place.
        Returns the new version's folder, or None when the table does not exist.
        """
        if not self.exists(name):
            return None
        files = max(1, -(-self.size_bytes(name) // target_file_bytes))
        return self.replace(name, self.read(name).repartition(files))
