"""Turns a table of raw documents into packed training sequences.

Each stage takes all documents that the one before it kept, and returns documents with the same
columns; the last returns where each piece of text goes, with its token ids.  ``n_chars`` follows
the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.llm.line_dedup import drop_repeated_lines
from tremor.llm.mixing import mixed_documents
from tremor.llm.near_copies import keep_one
from tremor.llm.packing import pack
from tremor.llm.toxicity import fit_and_score
from tremor.session import cut_lineage


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are less likely toxic than not, judged by a model fitted to the labels."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return fit_and_score(docs, labels).where("toxicity < 0.5").select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that an earlier one holds."""
    kept = drop_repeated_lines(docs).select(docs.columns)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else kept


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares nearly all of its 5-word sequences."""
    return keep_one(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's share of the mix asks for."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces that fill the training sequences, with their token ids."""
    return pack(docs, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; what a stage keeps is written before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, folder), "corpus")
    return STAGES[-1][1](spark, docs, folder)
