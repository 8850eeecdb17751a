"""Fingerprints of documents that stay close when the text changes a little.

Each term of a text (a word, and each pair of neighbouring words) has a 256-bit hash.  Every
occurrence votes, weighted by the kind of term, for or against each bit; the signs of the sums are
the fingerprint.  Fingerprints within a Hamming radius are found through tables keyed by pairs of
blocks: with two more blocks than the radius, two blocks of a near pair always agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tremor.llm.common import WHITE_SPACE, settle

BITS = 256
#: Votes of a word and of a pair of neighbouring words.
WORD_WEIGHT, PAIR_WEIGHT = 1, 3
#: Bytes of text that are hashed together; their vote counts then fit a processor cache.
BLOCK_BYTES = 1 << 18
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
SPACE = np.zeros(256, bool)
SPACE[list(WHITE_SPACE.encode())] = True
#: For each value of a byte, whether each of its bits votes for (1) or against (-1).
SIGNS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float32) * 2 - 1


def mix(x: np.ndarray, salt: int) -> np.ndarray:
    """Spreads 64-bit numbers evenly."""
    x = x ^ np.uint64(salt)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """Hashes all words of many texts at once, as differences of running sums over their bytes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The hash of each word, and the number of the text that it is in."""
        data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
        if len(self.up) < len(data) + 1:
            n = len(data) + 1
            self.up, self.down = (np.cumprod(np.concatenate(([np.uint64(1)], np.full(n - 1, base)))) for base in (BASE, BASE_INVERSE))
        edges = np.flatnonzero(np.diff(SPACE[data])) + 1
        starts, ends = edges[::2], edges[1::2]
        sums = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[: len(data)])
        words = (sums[ends - 1] - sums[starts - 1]) * self.down[starts]
        begins = np.cumsum([1] + [len(t) + 1 for t in texts])[:-1]
        return mix(words, 0), np.searchsorted(begins, starts, "right") - 1


def votes(hashes: np.ndarray, texts: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` texts the sum of its terms' votes on each bit."""
    out = np.empty((n, BITS), np.float32)
    for half in range(BITS // 64):
        parts = mix(hashes, half + 1).view(np.uint8).reshape(-1, 8)
        for i in range(8):
            counts = np.bincount(texts * 256 + parts[:, i], minlength=n * 256).reshape(n, 256)
            out[:, 64 * half + 8 * i : 64 * half + 8 * i + 8] = counts.astype(np.float32) @ SIGNS
    return out


def fingerprints(texts: list[str], hasher: WordHasher) -> np.ndarray:
    """One row of ``BITS`` bits per text.  A text without words has the fingerprint 0."""
    out, block, size = [], [], 0
    for text in [*texts, None]:
        if block and (text is None or size >= BLOCK_BYTES or len(block) >= 2048):
            words, at = hasher(block)
            total = WORD_WEIGHT * votes(words, at, len(block))
            if len(words) > 1:
                near = at[1:] == at[:-1]
                total += PAIR_WEIGHT * votes(mix(words[:-1], 3)[near] + words[1:][near], at[1:][near], len(block))
            out.append(np.packbits(total > 0, axis=1))
            block, size = [], 0
        if text is not None:
            block.append(text.encode("utf-8", "surrogatepass"))
            size += len(block[-1])
    return np.concatenate(out) if out else np.empty((0, BITS // 8), np.uint8)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal bits."""
    return 1 - np.unpackbits(a ^ b, axis=1).sum(axis=1) / BITS


def add_fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the hexadecimal ``fingerprint`` of each text; null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            prints = fingerprints([x or "" for x in batch.column(1).to_pylist()], hasher)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x.tobytes().hex() for x in prints], pa.string())], ["doc_id", "fingerprint"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, fingerprint string")


def within_radius(queries: DataFrame, index: DataFrame, radius: int = 6) -> DataFrame:
    """All pairs of a query and an indexed fingerprint that differ in at most ``radius`` bits.

    Both frames have ``doc_id`` and ``fingerprint``.  Equal fingerprints of the index count once:
    the result has ``query_id``, ``fingerprint`` and ``distance``, one row per different
    fingerprint; join it with the index for the documents that carry it.
    """
    blocks = radius + 2
    edges = [round(i * BITS / 4 / blocks) for i in range(blocks + 1)]
    part = lambda i: F.substring("fingerprint", edges[i] + 1, edges[i + 1] - edges[i])
    tables = F.explode(F.array(*[F.concat_ws("|", F.lit(f"{i},{j}"), part(i), part(j)) for i, j in combinations(range(blocks), 2)]))
    left = queries.select(F.col("doc_id").alias("query_id"), F.col("fingerprint").alias("query_print"), tables.alias("key"))
    right = index.select("fingerprint").distinct().select("fingerprint", tables.alias("key"))
    word = lambda c, i: F.conv(F.substring(c, 8 * i + 1, 8), 16, 10).cast("long")
    distance = sum((F.bit_count(word("query_print", i).bitwiseXOR(word("fingerprint", i))) for i in range(BITS // 32)), F.lit(0))
    return left.join(right, "key").select("query_id", "fingerprint", distance.alias("distance")).where(F.col("distance") <= radius).distinct()


EDITS = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compare(ids: list, texts: list[str], following: list[str], hasher: WordHasher) -> pa.RecordBatch:
    """Result rows for texts and the texts after them."""
    edited = [text[: len(text) - len(text) // 3] + after[: len(text) // 3] for text, after in zip(texts, following)]
    own, changed = fingerprints([*texts, following[-1]], hasher), fingerprints(edited, hasher)
    after = own[1:].copy()
    columns = [ids, [len(t) for t in texts], [hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited],
               [x.tobytes().hex() for x in own[:-1]], [x.tobytes().hex() for x in changed], likeness(own[:-1], changed), likeness(own[:-1], after)]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [c.split()[0] for c in EDITS.split(", ")])


def edit_sensitivity(docs: DataFrame) -> DataFrame:
    """How close each fingerprint stays to that of an edited text, and to that of another text.

    The last third of a text (rounded down, in code points) is replaced by the start of the next
    document's, in descending ``doc_id``; after the last comes the first.  Null texts are empty,
    null ids come last, and equal ids go by the hash of their text.

    Documents are sorted in ranges of ``doc_id``.  Each range compares neighbours as they stream
    by and gives back its first and last text, and these few meet in a second step.
    """
    order = [F.desc_nulls_last("doc_id"), F.xxhash64("text")]
    ranged = docs.selectExpr("cast(doc_id as long) doc_id", "coalesce(text, '') text").repartitionByRange(*order).sortWithinPartitions(*order)
    schema = f"{EDITS}, part int, edge int, text string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, part, held = WordHasher(), TaskContext.get().partitionId(), None

        def edge(doc: int | None, text: str, which: int) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"doc_id": doc, "part": part, "edge": which, "text": text}], target)

        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                ids, texts = (c.to_pylist() for c in batch.slice(at, 1000).columns)
                if held is None:
                    yield edge(ids[0], texts[0], 0)
                else:
                    ids, texts = [held[0], *ids], [held[1], *texts]
                if len(ids) > 1:
                    made = _compare(ids[:-1], texts[:-1], texts[1:], hasher)
                    yield pa.RecordBatch.from_arrays([*made.columns, *(pa.nulls(made.num_rows, f.type) for f in list(target)[-3:])], schema=target)
                held = ids[-1], texts[-1]
        if held:
            yield edge(*held, 1)

    def join_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for row in batch.to_pylist():
                yield _compare([row["doc_id"]], [row["text"]], [row["after"]], hasher)

    target = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), *((n, pa.string()) for n in ("edited_sha256", "fingerprint", "edited_fingerprint")),
                        ("near_edited", pa.float64()), ("near_next", pa.float64()), ("part", pa.int32()), ("edge", pa.int32()), ("text", pa.string())])
    made = settle(ranged.mapInArrow(run, schema))
    line = Window.orderBy("part", "edge")
    edges = made.where("edge IS NOT NULL").select("doc_id", "text", "edge", F.coalesce(
        F.lead("text").over(line), F.first("text").over(line.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("after"))
    names = [c.split()[0] for c in EDITS.split(", ")]
    return made.where("edge IS NULL").select(*names).unionByName(edges.where("edge = 1").select("doc_id", "text", "after").mapInArrow(join_edges, EDITS))
