"""Drop lines that other documents hold already.

Lines become 128-bit key hashes.  The hashes are dealt by range and sorted by document, so the
first document of each key is the first row of its run; what comes back to the documents is a
bitmap of 64-line words, never text.  A key that very many documents share is first reduced to
one row per slice of documents, so no task sees all of its occurrences.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tremor.llm.common import WHITE_SPACE, settle, text_or_empty

#: Documents are spread over so many slices before the first occurrence of a key is looked for.
SLICES = 64
#: Characters beyond ASCII that lower() may change; lines with one are lowered letter by letter.
CASED_BEYOND_ASCII = r"[^\x00-\x7F\p{Ll}\p{Lo}\p{M}\p{P}]"


def line_key(line: Column) -> Column:
    """The line without white space at its ends, and with A-Z (no other letters) lowered."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    return F.when(bare.rlike(CASED_BEYOND_ASCII), F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.lower(bare))


def repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Per document text, the bitmap of lines to drop.

    Returns ``line_doc``, ``line_text`` (a hash of the text), ``line_bits`` (a map from line
    number div 64 to 64 bits) and ``line_drops`` (how many bits are set), for documents that
    lose a line.
    """
    lines = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").alias("line_doc"), F.xxhash64("text").alias("line_text"),
        F.posexplode(F.split(text_or_empty("text"), "\n")).alias("line_pos", "line"))
    lines = lines.where(F.char_length(F.btrim("line", F.lit(WHITE_SPACE))) >= min_chars)
    key = line_key(F.col("line"))
    lines = settle(lines.select("line_doc", "line_text", "line_pos", F.xxhash64(key).alias("key_a"), F.xxhash64(F.lit(1), key).alias("key_b")))

    slices = lines.groupBy("key_a", "key_b", F.pmod(F.xxhash64("line_doc"), F.lit(SLICES)).alias("slice")).agg(
        F.min("line_doc").alias("first_doc"), F.max("line_doc").alias("last_doc"))
    run = Window.partitionBy("key_a", "key_b")
    firsts = (slices.repartitionByRange("key_a", "key_b")
              .select("key_a", "key_b", "first_doc", F.max("last_doc").over(run).alias("last_doc"), F.row_number().over(run.orderBy("first_doc")).alias("nth"))
              .where("nth = 1 AND first_doc < last_doc").select("key_a", "key_b", "first_doc"))
    drops = lines.join(firsts, ["key_a", "key_b"]).where("line_doc > first_doc")
    words = drops.groupBy("line_doc", "line_text", F.expr("line_pos div 64").cast("int").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, line_pos % 64))").alias("bits"))
    return words.groupBy("line_doc", "line_text").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("line_bits"),
        F.sum(F.bit_count("bits")).cast("long").alias("line_drops"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``docs`` with ``text`` freed of lines that a document with a smaller ``doc_id`` holds.

    Keys shorter than ``min_chars`` code points never count as repeated.  A repeated key keeps
    all its lines in the smallest ``doc_id`` that holds it.  Adds ``n_lines`` (before dropping)
    and ``n_dropped``, which replace columns of those names; other columns stay.

    A null text is one empty line and stays null when nothing is dropped.  Rows without a
    ``doc_id`` keep their text and take no part.  Rows that share a ``doc_id`` count as one
    document.  An empty table gives an empty table.
    """
    drops = repeated_lines(docs, min_chars)
    rows = docs.drop("n_lines", "n_dropped")
    joined = rows.select(F.struct("*").alias("row")).join(
        drops.hint("shuffle_hash"), (F.col("row.doc_id") == F.col("line_doc")) & (F.xxhash64("row.text") == F.col("line_text")), "left")
    keep = F.expr("array_join(filter(split(row.text, '\n'), (x, i) -> (shiftright(coalesce(line_bits[i div 64], 0L), i % 64) & 1L) = 0L), '\n')")
    n_lines = F.size(F.split(text_or_empty("row.text"), "\n")).cast("long")
    return joined.select(
        *[F.when(F.col("line_bits").isNull(), F.col("row.text")).otherwise(keep).alias("text") if c == "text" else F.col(f"row.`{c}`") for c in rows.columns],
        n_lines.alias("n_lines"), F.coalesce("line_drops", F.lit(0)).cast("long").alias("n_dropped"))
