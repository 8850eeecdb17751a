"""Remove word passages that occur more than once, with a compressed full-text index per shard.

The index is the Burrows-Wheeler transform of a shard's words in a wavelet matrix.  Documents
stream past it: a backward search extends each match word by word to the left, and stops where a
single occurrence is left.  Passages that still match elsewhere at the threshold are repeats.
"""

from __future__ import annotations

from functools import cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.llm.passages import Symbols, ranges, remove_repeats
from tremor.llm.simhash import WordHasher, mix

#: Words of an anchor.
GRAM = 8
MULTIPLIER = 0xD6E8FEB86659FD93


@cache
def _hasher() -> WordHasher:
    return WordHasher()


def read_words(bodies: list[bytes]) -> Symbols:
    words, owners = _hasher()(bodies)

    def hashes(low: int, high: int) -> np.ndarray:
        total = np.zeros(high - low, np.uint64)
        for i in range(GRAM):
            own = words[low + i : high + i]
            total[: len(own)] += own * np.uint64(pow(MULTIPLIER, i + 1, 1 << 64))
        return mix(total, 13)

    return Symbols(words, np.bincount(owners, minlength=len(bodies)), hashes)


class Index:
    """Counts occurrences of patterns of up to ``depth`` symbols in a text of small numbers."""

    def __init__(self, text: np.ndarray, depth: int) -> None:
        ranks, known = text.astype(np.int64), 1
        while known < depth + 1:
            after = np.concatenate((ranks[known:], np.zeros(min(known, len(ranks)), np.int64)))
            ranks, known = np.unique(ranks * (ranks.max() + 1) + after, return_inverse=True)[1], known * 2
        symbols = text[np.argsort(ranks, kind="stable") - 1]
        sigma = int(text.max()) + 1
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=sigma))))
        self.levels = []
        for bit in range(max(sigma - 1, 1).bit_length() - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate(([0], np.cumsum(ones))).astype(np.int32), len(symbols) - int(ones.sum())))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))
        self.base = np.zeros(sigma, np.int64)
        self.base = self.extend(np.arange(sigma), np.zeros(sigma, np.int64)) - self.first[:-1]

    def extend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the suffixes before ``at`` end up with ``symbols`` in front."""
        place = at
        for bit, ones, zeros in self.levels:
            up = ones[place]
            place = np.where(symbols >> bit & 1, zeros + up, place - up)
        return self.first[symbols] + place - self.base[symbols]

    def repeated(self, text: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
        """Whether the ``width`` symbols from each start occur at least twice."""
        alive = np.arange(len(starts))
        symbols = text[starts + width - 1]
        low, high = self.first[symbols], self.first[symbols + 1]
        for i in range(width - 2, -1, -1):
            keep = high - low > 1
            alive, low, high = alive[keep], low[keep], high[keep]
            symbols = text[starts[alive] + i]
            low, high = self.extend(symbols, low), self.extend(symbols, high)
        found = np.zeros(len(starts), bool)
        found[alive[high - low > 1]] = True
        return found


def remove_repeated_passages(docs: DataFrame, width: int = 35) -> DataFrame:
    """Each text without the words that a repeated passage covers.

    A passage is ``width`` consecutive words of one document; it is repeated if the same words
    also start anywhere else, in the same document or another.  Returns ``doc_id``, ``n_words``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the other words joined by
    single spaces.  Null texts have no words.  Passages are judged on the input.
    """

    def judge(data: np.ndarray, sizes: np.ndarray, owners: np.ndarray, anchors: np.ndarray) -> np.ndarray:
        text = np.unique(data.view(np.uint64), return_inverse=True)[1] + 1
        ends, raw = np.cumsum(sizes), text.tobytes()
        number: dict[bytes, int] = {}
        same = np.array([number.setdefault(raw[8 * a : 8 * b], len(number)) for a, b in zip((ends - sizes).tolist(), ends.tolist())])
        _, firsts, copies = np.unique(same, return_index=True, return_counts=True)
        # Equal pieces are searched once, and two copies of them are enough to tell a repeat.
        held = np.concatenate((firsts, firsts[copies > 1]))
        spots = np.cumsum(sizes[held] + 1) - sizes[held] - 1
        library = np.zeros(int((sizes[held] + 1).sum()), np.int64)
        library[ranges(spots, sizes[held])] = text[ranges(ends[held] - sizes[held], sizes[held])]
        counts = sizes - width + 1
        found = Index(library, width).repeated(library, ranges(spots[: len(firsts)], counts[firsts]), width)
        begins = np.cumsum(counts[firsts]) - counts[firsts]
        return found[ranges(begins[same], counts)]

    def cut(bodies: list[bytes], symbols: Symbols, stays: np.ndarray, ends: np.ndarray) -> pa.Array:
        edges, mask = [0, *np.cumsum(symbols.lengths).tolist()], stays.tolist()
        return pa.array([b" ".join(compress(body.split(), mask[a:b])) for body, a, b in zip(bodies, edges, edges[1:])], pa.binary()).cast(pa.string())

    bodies = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("body"))
    return remove_repeats(bodies, read_words, judge, cut, "string", width, GRAM, first_stays=False).withColumnRenamed("n_symbols", "n_words")
