"""Session construction and the shared scratch location for jobs that write.

Jobs that materialise intermediate tables, checkpoints or landed files need a folder every
executor can reach.  That folder is the one the cluster names in ``spark.checkpoint.dir``;
it is read from the session and never replaced by a machine-local temporary folder.
"""

from __future__ import annotations

import sys
import uuid

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Settings every tremor job relies on: UTC wall clock and adaptive execution, which
# coalesces small shuffles, splits skewed join partitions and re-plans joins at runtime.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "tremor",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or fetch) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder configured for this cluster, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def scratch_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of a job, under the cluster's shared checkpoint folder.

    The folder must be set: jobs that write never fall back to a machine's own disk.
    """
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    return f"{base.rstrip('/')}/tremor-{purpose}-{uuid.uuid4().hex[:12]}"


def ship_by_value(module_name: str) -> None:
    """Serialize a module's functions by value when Spark sends them to Python workers.

    Grouped pandas functions defined in this package then run on executors that do not
    have the package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def cut_lineage(df, purpose: str = "stage"):
    """Materialise ``df`` once and return a DataFrame reading the written rows.

    The rows are written as Parquet under the shared scratch folder (see
    :func:`scratch_root`), so later steps and retried tasks read the copy instead of
    running the upstream plan again, and a lost executor loses nothing.
    """
    spark = df.sparkSession
    path = scratch_root(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
