"""Event versions: the latest revision per id, revision histories and SCD2 intervals.

"Latest" means the largest ``updated``; among rows with equal ``updated`` the greatest by
the remaining columns in order, NULL lowest.  That order is exactly Spark's ordering of a
struct, so the latest version is ``max(struct(updated, <other columns>))`` per id: a plain
aggregate that Spark combines on the map side before the shuffle.  An id repeated in many
files (or a hot id holding a third of the rows) therefore shuffles one row per partition,
never the whole group, and the result cannot depend on file order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremor.functions.columns import epoch_ms_to_timestamp
from tremor.schemas import SILVER_COLUMNS


def latest_version(
    df: DataFrame,
    key: str = "id",
    order: str = "updated",
    columns: Sequence[str] | None = None,
    drop_null_keys: bool = True,
) -> DataFrame:
    """One row per key: its latest version under the struct order described above."""
    cols = list(columns) if columns is not None else [c for c in df.columns]
    rest = [c for c in cols if c not in (key, order)]
    src = df.filter(F.col(key).isNotNull()) if drop_null_keys else df
    best = src.groupBy(key).agg(F.max(F.struct(*[F.col(c) for c in [order] + rest])).alias("__v"))
    return best.select(*[F.col(key) if c == key else F.col(f"__v.{c}").alias(c) for c in cols])


def dedupe_by_key(flat: DataFrame, key: str = "id") -> DataFrame:
    """Keep one row per non-null id of silver-shaped rows: its latest version."""
    return latest_version(flat, key=key, columns=SILVER_COLUMNS)


def version_history(flat: DataFrame) -> DataFrame:
    """SCD2 history: one row per (id, updated) with its validity interval.

    A version is one (id, updated); rows sharing it collapse to the greatest by the other
    columns.  ``valid_to`` is the next later version's ``updated``; the window sorts the
    versions of one id, which number a handful even for a hot event.
    """
    rest = [c for c in SILVER_COLUMNS if c not in ("id", "updated")]
    versions = (
        flat.filter(F.col("id").isNotNull() & F.col("updated").isNotNull())
        .groupBy("id", "updated")
        .agg(F.max(F.struct(*rest)).alias("__v"))
        .select(*[F.col(c) if c in ("id", "updated") else F.col(f"__v.{c}").alias(c) for c in SILVER_COLUMNS])
    )
    nxt = F.lead("updated").over(Window.partitionBy("id").orderBy("updated"))
    return versions.select(
        *SILVER_COLUMNS,
        F.col("updated").alias("valid_from"),
        nxt.alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def revision_history(raw: DataFrame) -> DataFrame:
    """Per id: rows, files, distinct versions, first/last update and the magnitude of each.

    ``min``/``max`` of ``struct(updated, mag)`` pick the magnitude at the first and last
    update; the last takes the greatest magnitude among its ties directly, the first takes
    it by negating the magnitude inside the struct.
    """
    upd = F.col("properties.updated")
    mag = F.col("properties.mag").cast("double")
    rows = raw.filter(F.col("id").isNotNull())
    agg = rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("source_file").alias("n_files"),
        F.countDistinct(upd).alias("n_versions"),
        F.min(upd).alias("__first"),
        F.max(upd).alias("__last"),
        # At the smallest update, the greatest mag with NULL lowest: the minimum of
        # (updated, mag is NULL, -mag).  At the largest, the maximum of (updated, mag).
        F.min(F.when(upd.isNotNull(), F.struct(upd.alias("u"), mag.isNull().alias("n"), (-mag).alias("m")))).alias("__fm"),
        F.max(F.when(upd.isNotNull(), F.struct(upd.alias("u"), mag.alias("m")))).alias("__lm"),
    )
    return agg.select(
        "id",
        "n_rows",
        "n_files",
        "n_versions",
        epoch_ms_to_timestamp("__first").alias("first_updated"),
        epoch_ms_to_timestamp("__last").alias("last_updated"),
        (-F.col("__fm.m")).alias("first_mag"),
        F.col("__lm.m").alias("last_mag"),
    )
