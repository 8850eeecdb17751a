"""Pack tokenised documents into training sequences of a fixed length.

Every stretch of a document as long as a sequence fills one of its own.  The tails are pooled
and dealt out in descending length, each to the sequence that is cheapest so far and has room;
cost is linear in tokens plus quadratic in the length of each piece, as attention is.  What a
pool has beyond whole sequences forms some whose lengths are powers of two, so nothing needs padding.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k"
#: Words whose ids a worker remembers; it starts afresh when there are more.
MEMO_WORDS = 400_000
#: Token id that ends each document.
END = 0
POOL_TOKENS = 1 << 21
SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def encoder(folder: str) -> Callable[[str], bytes]:
    """A function from a text to its ids, as little-endian unsigned 32-bit numbers.

    Ids equal those of the JSON vocabulary of the same name.  A token holds at most the one space
    before it, so where single spaces separate words, each word is encoded once and remembered.
    Where a text spells out an added token, such as <|endoftext|>, that is one id.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(os.path.join(folder, f"{VOCABULARY}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.join(folder, f"{VOCABULARY}.json"), encoding="utf-8") as vocabulary:
        added = [token["content"] for token in json.load(vocabulary)["added_tokens"]]
    ordinary = tiktoken.Encoding(VOCABULARY, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    pack = lambda ids: np.array(ids, "<u4").tobytes()
    long_gap = re.compile(r"\s{1000}")

    class Memo(dict):
        def __missing__(self, word: str) -> bytes:
            ids = pack(ordinary(f" {word}"))
            if len(word) <= 32:
                if len(self) >= MEMO_WORDS:
                    self.clear()
                self[word] = ids
            return ids

    memo, slow = Memo(), []

    def encode(text: str) -> bytes:
        if long_gap.search(text) or any(token in text for token in added):
            if not slow:
                slow.append(Tokenizer.from_file(os.path.join(folder, f"{VOCABULARY}.json")))
            return pack(slow[0].encode(text, add_special_tokens=False).ids)
        if "  " in text or text[-1:].isspace():
            return pack(ordinary(text))
        first, *words = text.split(" ")
        return pack(ordinary(first)) + b"".join(map(memo.__getitem__, words))

    return encode


def fill(lengths: list[int], size: int) -> list[tuple[int, int, int, int]]:
    """Deals pieces of the given lengths, longest first, over sequences without leaving gaps.

    A piece is only cut where no sequence has room for what is left of it.  Returns (piece, start
    in it, length, sequence) in the order of their places.
    """
    total, placed = sum(lengths), []
    rooms = np.array([size] * (total // size) + [1 << n for n in range(size.bit_length(), -1, -1) if (total % size) >> n & 1], np.int64)
    costs = np.zeros(len(rooms), np.int64)
    full = np.iinfo(np.int64).max
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        start, left = 0, lengths[piece]
        while left:
            at = int(np.where(rooms >= left, costs, full).argmin())
            if rooms[at] < left:
                at = int(costs.argmin())
            part = min(left, int(rooms[at]))
            placed.append((piece, start, part, at))
            rooms[at] -= part
            costs[at] = costs[at] + size * part + part * part if rooms[at] else full
            start, left = start + part, left - part
    return placed


def pack(docs: DataFrame, tokenizer_dir: str | None = None, size: int = 1024, with_ids: bool = False) -> DataFrame:
    """Where each piece of each document goes.

    ``tokenizer_dir`` holds the vocabulary files; it defaults to ``TOKENIZER_DIR`` as the
    executors see it.  ``size`` is a power of two.  A document is its ids and then the id 0; a
    null text counts as empty.  Returns one row per piece: ``doc_id``, ``start`` (its document's
    ids before it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` in
    that sequence, and with ``with_ids`` the ``ids`` themselves.  Rows that share a ``doc_id``,
    or have none, are packed one by one.  Each partition packs its own documents, so nothing is
    shuffled and a lost task only repeats itself.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_dir or os.environ["TOKENIZER_DIR"])
        sequence = TaskContext.get().partitionId() << 32
        rows, tails, pooled = [], [], 0

        def note(doc, ids, begin, start, length, total, at, offset):
            """``ids`` are those of the document from ``begin`` on, ``start`` counts from there."""
            piece = ids[4 * start : 4 * (start + length)]
            rows.append((doc, begin + start, length, zlib.crc32(piece), total, at, offset, *([np.frombuffer(piece, "<i4")] if with_ids else [])))

        def flush():
            nonlocal sequence, pooled
            offsets: dict[int, int] = {}
            for piece, start, length, at in fill([total - begin for _, _, begin, total in tails], size):
                doc, ids, begin, total = tails[piece]
                note(doc, ids, begin, start, length, total, sequence + at, offsets.get(at, 0))
                offsets[at] = offsets.get(at, 0) + length
            sequence += len(offsets)
            tails.clear()
            pooled = 0

        def out() -> pa.RecordBatch:
            made = pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)
            rows.clear()
            return made

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + END.to_bytes(4, "little")
                total = len(ids) // 4
                for start in range(0, total - size + 1, size):
                    note(doc, ids, 0, start, size, total, sequence, 0)
                    sequence += 1
                if total % size:
                    tails.append((doc, ids[-4 * (total % size) :], total - total % size, total))
                    pooled += total % size
                if pooled >= POOL_TOKENS:
                    flush()
                if len(rows) >= 20_000:
                    yield out()
        flush()
        if rows:
            yield out()

    names = [column.split()[0] for column in SCHEMA.split(", ")] + ["ids"] * with_ids
    kinds = [pa.int64()] * 7 + [pa.list_(pa.int32())] * with_ids
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, SCHEMA + ", ids array<int>" * with_ids)
