"""The text operators applied to whole tables, each as a function of (spark, folder)."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.llm.byte_repeats import remove_earlier_strings
from tremor.llm.common import table, text_or_empty
from tremor.llm.lexical import rank_documents
from tremor.llm.line_dedup import drop_repeated_lines
from tremor.llm.manifest import manifest
from tremor.llm.mixing import mix_sources
from tremor.llm.near_copies import near_copies
from tremor.llm.packing import pack
from tremor.llm.pseudonyms import pseudonymise
from tremor.llm.quality import fit_and_score as rate_quality
from tremor.llm.simhash import edit_sensitivity
from tremor.llm.topk import search_embeddings
from tremor.llm.toxicity import fit_and_score
from tremor.llm.word_repeats import remove_repeated_passages


def pseudonyms(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Per document: its text with personal values replaced, and how many were.

    Whoever knows the key can undo the pseudonyms.  Without one, a secret key is drawn for this run alone,
    so equal values are linked within the result but not with other results.
    """
    return pseudonymise(table(spark, folder, "documents").select("doc_id", "text"), key or secrets.token_hex(32))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many went as repeats, and a digest of what is left."""
    kept = drop_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(text_or_empty("text"), 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, its source's size and target, and the words the mix takes."""
    return mix_sources(table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its fingerprint, and how close those of an edited and of another text are."""
    return edit_sensitivity(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per piece of a document: the training sequence that holds it, and where."""
    return pack(table(spark, folder, "documents"), tokenizer_dir)


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how likely it is toxic, and the sentences that make it so."""
    rated = fit_and_score(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "labels"))
    return rated.select("doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "offending")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per query vector: its five highest inner products over all vectors."""
    return search_embeddings(table(spark, folder, "embeddings"))


def byte_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the bytes that earlier documents hold already, and a digest of the others."""
    kept = remove_earlier_strings(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def word_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the words in passages that occur elsewhere too, and a digest of the others."""
    kept = remove_repeated_passages(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the size of its set of 4-word shingles, and the group of near copies it is in."""
    return near_copies(table(spark, folder, "documents"), n=4, percent=85)


def ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """Per benchmark item: the ten documents that match its words best."""
    return rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its digest, its proof in the tree over all documents, and whether the proof holds."""
    return manifest(table(spark, folder, "documents"))


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how likely its text is of good quality."""
    rated = rate_quality(table(spark, folder, "documents").select("doc_id", "text", "n_chars"), table(spark, folder, "labels"))
    return rated.select("doc_id", "held_out", F.col("quality").alias("score"), (F.col("quality") >= 0.7).cast("int").alias("predicted"))
