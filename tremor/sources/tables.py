"""Reading the feed's tables from a folder of Parquet files.

A folder holds one ``<name>.parquet`` per table: the landed raw features
(``feed_features``), the listing of landed files (``landed_files``), the log of feed
requests (``feed_replies``), the gazetteer (``places``) and the stored event tables
(``silver_events``, ``gold_events``).  Reading goes through ``spark.read.parquet`` so that
filters and column selections reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_FEATURES = "feed_features"
LANDED_FILES = "landed_files"
FEED_REPLIES = "feed_replies"
PLACES = "places"
SILVER_EVENTS = "silver_events"
GOLD_EVENTS = "gold_events"
COUNTRY_BORDERS = "country_borders"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table of a folder."""
    return spark.read.parquet(table_path(root, name))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table is present at ``path`` (a file or a folder)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder (a table written by Spark) rather than a single file."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())
