"""Rank documents for each query text by the words that they share, with bit-sliced signatures.

The index has a Bloom signature of every document's terms.  Signatures of many documents lie side by
side as slices: one bitmap over documents for each bit position.  A term's slices, combined, mark all
documents that may hold it, and some that don't.  The weighted sum of these marks is thus an upper
bound of each document's score.  Only documents whose bound reaches a cutoff that the results cannot
miss are read again and scored exactly.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh3_64_intdigest

from tremor.llm.common import settle

#: Runs of ASCII letters and digits and of all characters beyond ASCII, in lower-cased UTF-8.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
TERM_IN_TEXT = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: A term that occurs this often is in the signature once more, marked with the count.
COUNTS = (1, 2, 4, 8)
#: Bits of a signature for each of its entries, and how many of them an entry sets.
BITS, HASHES = 12, 4
#: Longest signature.  Longer texts fill it up, which only loosens their bounds.
MAX_WIDTH = 1 << 20
#: Bits of one row of the index.
BLOCK_BITS = 1 << 24
#: Slots of the table that tells which terms are asked for; a few other terms share a slot with them.
SLOTS = 1 << 22
#: Slots of document ids by which texts are skipped before the join with documents to score.
ID_SLOTS = 1 << 18
#: Terms of the items that are ranked together, about.
TERMS_AT_ONCE = 200_000
#: Weight of a term's occurrences that no number of them reaches.
FULL = 1_000_000
BLOCK = "ids array<long>, lengths array<long>, width int, slices binary, terms array<binary>, found array<long>"


def positions(hashes: np.ndarray, count: int, width: int) -> np.ndarray:
    """The bits that entries set: a row for each entry."""
    mixed = hashes * np.uint64(2 * count + 1)
    steps = np.arange(HASHES, dtype=np.uint64)
    return (((mixed >> np.uint64(32))[:, None] + steps * (mixed & np.uint64(0xFFFFFFFF) | np.uint64(1))[:, None]) % np.uint64(width)).astype(np.int64)


def hashed(terms) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, terms), np.uint64, len(terms))


def sliced(docs: list, width: int) -> bytes:
    """The signatures of documents, given as entries by count, as one bitmap for each bit position."""
    bits = np.zeros((width, len(docs)), bool)
    for i, (_, _, entries) in enumerate(docs):
        for count, hashes in zip(COUNTS, entries):
            bits[positions(hashes, count, width).ravel(), i] = True
    return np.packbits(bits, axis=1).tobytes()


def build_index(docs: DataFrame, asked: np.ndarray) -> DataFrame:
    """Blocks of signatures of documents with terms, grouped by width.

    Each block also counts the documents that hold terms whose slot is in ``asked``.
    """
    asked = docs.sparkSession.sparkContext.broadcast(asked)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_blocks: dict[int, list] = {}
        found: Counter[bytes] = Counter()

        def close(width: int) -> pd.DataFrame:
            block = open_blocks.pop(width)
            row = {"ids": [b[0] for b in block], "lengths": [b[1] for b in block], "width": width, "slices": sliced(block, width),
                   "terms": list(found), "found": list(found.values())}
            found.clear()
            return pd.DataFrame([row])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                counts = Counter(TERM.findall(text.lower()))
                if not counts:
                    continue
                terms, times = list(counts), np.fromiter(counts.values(), np.int64, len(counts))
                hashes = hashed(terms)
                for i in np.flatnonzero(asked.value[hashes % np.uint64(SLOTS)]):
                    found[terms[i]] += 1
                entries = [hashes[times >= c] for c in COUNTS]
                width = min(1 << int(BITS * sum(map(len, entries)) - 1).bit_length(), MAX_WIDTH)
                block = open_blocks.setdefault(width, [])
                block.append((None if pd.isna(doc_id) else int(doc_id), int(times.sum()), entries))
                if len(block) * width >= BLOCK_BITS:
                    yield close(width)
        for width in list(open_blocks):
            yield close(width)

    return settle(docs.select("doc_id", F.encode("text", "UTF-8").alias("text")).where("text IS NOT NULL").mapInPandas(index, BLOCK))


def length_factor(length, n_docs: int, n_terms: int):
    """1000 times how much more often than once a term must occur in a text of this length."""
    return 10 + 90 * length * n_docs // n_terms


def gain(times, factor):
    """What occurrences of a term add to the score, as a share of its weight in millionths."""
    return 1_000_000_000 * times // (1000 * times + 8 * factor)


def bounds(block: dict, items: list, n_docs: int, n_terms: int) -> Iterator[np.ndarray]:
    """For each item, an upper bound of the score of every document of a block."""
    n, width = len(block["ids"]), block["width"]
    slices = np.frombuffer(block["slices"], np.uint8).reshape(width, -1)
    factor = length_factor(np.asarray(block["lengths"]), n_docs, n_terms)
    most = [gain(c - 1, factor) for c in COUNTS[1:]] + [np.full(n, FULL)]
    steps = np.diff(np.array([np.zeros(n), *most]), axis=0)
    for hashes, weights in items:
        held, total = None, np.zeros(n)
        for count, step in zip(COUNTS, steps):
            marks = np.bitwise_and.reduce(slices[positions(hashes, count, width)], axis=1)
            held = marks if held is None else held & marks
            some = held.any(axis=1)
            if not some.any():
                break
            total += step * (weights[some] @ np.unpackbits(held[some], axis=1, count=n).astype(float))
        yield total


def candidates(index: DataFrame, items: list, n_docs: int, n_terms: int, cutoffs: dict[int, int], most: int) -> DataFrame:
    """``item``, ``doc_id`` and ``bound``: all documents whose bound reaches the item's cutoff.

    For an item without a cutoff these are the ``most`` documents of each block with the highest bounds.
    """
    shared = index.sparkSession.sparkContext.broadcast([(hashed(terms), np.array(weights, float)) for _, terms, weights in items])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.to_dict("records"):
                ids, parts = np.array([np.nan if i is None else i for i in block["ids"]], object), []
                for item, bound in enumerate(bounds(block, shared.value, n_docs, n_terms)):
                    if item in cutoffs:
                        at = np.flatnonzero(bound >= cutoffs[item])
                    else:
                        at = np.argpartition(-bound, min(most, len(ids)) - 1)[:most]
                        at = at[bound[at] > 0]
                    parts.append(pd.DataFrame({"item": item, "doc_id": pd.array(ids[at], "Int64"), "bound": bound[at]}))
                yield pd.concat(parts)

    return index.select("ids", "lengths", "width", "slices").mapInPandas(search, "item int, doc_id long, bound double")


def exact_scores(docs: DataFrame, pairs: DataFrame, items: list, n_docs: int, n_terms: int) -> DataFrame:
    """``item``, ``doc_id`` and ``score`` above 0 of the documents listed for each item."""
    shared = docs.sparkSession.sparkContext.broadcast([list(zip(terms, weights)) for _, terms, weights in items])
    pairs = settle(pairs.groupBy("doc_id").agg(F.collect_set("item").alias("items")))

    def slot(doc_id: str) -> Column:
        return F.pmod(F.xxhash64(doc_id), F.lit(ID_SLOTS)).alias("slot")

    def rescore(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text, wanted in zip(batch["doc_id"], batch["text"], batch["items"]):
                found = TERM.findall(text.lower())
                counts, factor = Counter(found), length_factor(len(found), n_docs, n_terms)
                for item in wanted:
                    score = sum(w * gain(counts[t], factor) for t, w in shared.value[item] if t in counts)
                    if score > 0:
                        out.append((item, doc_id, score))
            yield pd.DataFrame(out, columns=["item", "doc_id", "score"]).astype({"doc_id": "Int64"})

    # At most ID_SLOTS small numbers are broadcast; they keep most other texts out of the shuffle.
    near = docs.withColumn("slot", slot("doc_id")).join(F.broadcast(pairs.select(slot("doc_id")).distinct()), "slot", "left_semi")
    wanted = pairs.withColumnRenamed("doc_id", "_id")
    texts = near.join(wanted, F.col("doc_id").eqNullSafe(F.col("_id"))).select("doc_id", F.encode("text", "UTF-8").alias("text"), "items")
    return texts.where("text IS NOT NULL").mapInPandas(rescore, "item int, doc_id long, score long")


def ranked(scores: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores for each item: item_id, rank, doc_id and score.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; rows that share an
    ``item_id`` are one item.  A score weighs rare terms higher, and occurrences in long texts lower.
    Equal scores go to the smaller id.  Items without terms, or whose terms no document holds, have no
    rows, and the same goes for documents: null and empty texts are never found.  Repeated rows are
    documents of their own.  However long a text is, all of it counts.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    words = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(TERM_IN_TEXT), F.lit(0))
    asked = settle(items.select("item_id", F.explode(words).alias("term")).distinct())
    rows = asked.select("term").distinct().mapInPandas(
        lambda batches: (pd.DataFrame({"slot": (hashed([t.encode() for t in b["term"]]) % np.uint64(SLOTS)).astype(np.int64)}) for b in batches), "slot long").distinct()
    slots = np.zeros(SLOTS, bool)
    slots[rows.toPandas()["slot"].to_numpy()] = True

    index = build_index(docs, slots)
    n_docs, n_terms = index.agg(F.sum(F.size("ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    found = index.select(F.explode(F.arrays_zip("terms", "found")).alias("f")).groupBy(F.decode("f.terms", "UTF-8").alias("term")).agg(F.sum("f.found").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2).cast("double") / (2 * F.col("df") + 1).cast("double")))
    weighed = asked.join(found, "term").withColumn("weight", weight).where("weight > 0")
    batches = -(-weighed.count() // TERMS_AT_ONCE)
    weighed = settle(weighed.withColumn("batch", F.pmod(F.xxhash64("item_id"), F.lit(max(batches, 1)))))

    results = []
    for batch in range(batches):
        rows = weighed.where(F.col("batch") == batch).groupBy("item_id").agg(F.collect_list("term").alias("terms"), F.collect_list("weight").alias("weights")).collect()
        own = [(r["item_id"], [t.encode() for t in r["terms"]], r["weights"]) for r in rows]
        # The exact scores of the most promising documents give each item's cutoff.
        first = candidates(index, own, n_docs, n_terms, {}, 2 * k)
        promising = Window.partitionBy("item").orderBy(F.desc("bound"), "doc_id")
        first = first.withColumn("place", F.row_number().over(promising)).where(F.col("place") <= 2 * k)
        known = ranked(exact_scores(docs, first, own, n_docs, n_terms), k).where(F.col("rank") == k).select("item", "score").collect()
        cutoffs = {i: 1 for i in range(len(own))} | {r["item"]: r["score"] for r in known}
        left = candidates(index, own, n_docs, n_terms, cutoffs, k)
        best = ranked(exact_scores(docs, left, own, n_docs, n_terms), k)
        names = spark.createDataFrame([(i, r[0]) for i, r in enumerate(own)], f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        results.append(best.join(F.broadcast(names), "item").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score"))
    out = results[0] if results else spark.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")
    for more in results[1:]:
        out = out.union(more)
    return out
