"""Small helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Space and the ASCII control characters 9 to 13, which separate words.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def settle(df: DataFrame) -> DataFrame:
    """Write a frame to the session's shared checkpoint folder and read it from there.

    A lost executor then costs a re-read, not a recomputation, and a frame that several
    branches use is computed once.  The folder comes from ``spark.checkpoint.dir``.
    """
    if not df.sparkSession.sparkContext.getCheckpointDir():
        raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
    return df.checkpoint()


def text_or_empty(text: str | Column) -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
