"""Remove byte strings that an earlier document holds, with suffix sorting by columns.

Shards of candidate pieces are sorted as collections: each round puts one more symbol in front of
every piece's current suffix and inserts the new suffixes among the sorted ones.  The
Burrows-Wheeler transform says where they go, and the lengths of common prefixes are kept up to
date beside it.  All arrays are rewritten front to back, one after the other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.llm.passages import Symbols, ranges, remove_repeats
from tremor.llm.simhash import mix

#: Bytes of an anchor.
GRAM = 24
#: Bytes of text that are sorted together; their arrays then fit a processor cache.
SORTED_BYTES = 1 << 18


def read_bytes(bodies: list[bytes]) -> Symbols:
    data = np.frombuffer(b"".join(bodies), np.uint8)

    def hashes(low: int, high: int) -> np.ndarray:
        """Each position's next ``GRAM`` bytes, read as numbers of eight."""
        words = np.ndarray((high - low + GRAM - 8,), np.uint64, data[low : high + GRAM - 1].tobytes(), 0, (1,))
        total = np.zeros(high - low, np.uint64)
        for at in range(0, GRAM, 8):
            total = mix(total + words[at : at + high - low], 7)
        return total

    return Symbols(data, np.array([len(x) for x in bodies], np.int64), hashes)


class Collection:
    """The sorted suffixes of many strings, built column by column.

    ``before`` is the symbol before each sorted suffix (the transform), ``common`` the length of
    the prefix that it shares with the suffix above, up to 255, and ``start`` where it starts in the data.
    """

    def __init__(self, data: np.ndarray, sizes: np.ndarray) -> None:
        ends = np.cumsum(sizes)
        left = sizes.copy()
        at = np.arange(len(sizes))  # where the current suffix of each string is among the sorted ones
        strings = at
        self.before = data[ends - 1]
        self.common = np.zeros(len(sizes), np.uint8)
        self.start = ends.astype(np.int32)
        closed = np.zeros(len(sizes), bool)  # suffixes that have no symbol before them
        while len(strings):
            # Sorted by the symbol before them, suffixes are in the order of the longer ones.
            order = np.flatnonzero(~closed)
            order = order[np.argsort(self.before[order], kind="stable")]
            rank = np.empty(len(closed), np.int32)
            rank[order] = np.arange(len(order), dtype=np.int32)
            new = rank[at]  # places of the new suffixes among all that are not empty
            symbols = self.before[order]
            beside = np.zeros(len(order) + 1, bool)
            beside[new] = beside[new + 1] = True
            touched = np.flatnonzero(beside[1:-1]) + 1
            touched = touched[symbols[touched] == symbols[touched - 1]]
            touched = touched[np.argsort(order[touched])]
            between = np.stack((order[touched - 1] + 1, order[touched] + 1), 1).ravel()
            shared = np.minimum.reduceat(np.append(self.common, np.uint8(0)), between)[::2] if len(touched) else np.empty(0, np.uint8)

            empty = len(sizes)
            total = empty + len(order)
            fresh = np.zeros(total, bool)
            fresh[empty + new] = True
            stale, by_place = ~fresh, np.argsort(new)
            place = lambda old, added, kind: self._merge(old, added[by_place], stale, fresh, kind)
            left[strings] -= 1
            starts = ends[strings] - (sizes[strings] - left[strings])
            more = left[strings] > 0
            self.before = place(self.before, data[np.maximum(starts - 1, 0)], np.uint8)
            self.common = place(self.common, np.zeros(len(strings), np.uint8), np.uint8)
            self.start = place(self.start, starts, np.int32)
            closed = place(closed, ~more, bool)
            self.common[empty + new] = 0
            self.common[empty + touched] = np.minimum(shared, 254) + 1
            at, strings = (empty + new)[more], strings[more]

    @staticmethod
    def _merge(old: np.ndarray, added: np.ndarray, stale: np.ndarray, fresh: np.ndarray, kind: type) -> np.ndarray:
        out = np.empty(len(fresh), kind)
        out[stale], out[fresh] = old, added
        return out


def remove_earlier_strings(docs: DataFrame, width: int = 50) -> DataFrame:
    """Each text as bytes, without those that an earlier document's strings cover.

    A byte goes if a string of ``width`` bytes around it also starts in a document with a smaller
    ``doc_id``; strings are judged on the input.  Returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept`` (binary).  Null texts are empty, and a null
    ``doc_id`` counts as the largest.  Rows that share an id do not remove each other's strings.
    """

    def earlier(data: np.ndarray, sizes: np.ndarray, owners: np.ndarray) -> np.ndarray:
        """For each string of ``width`` bytes in the pieces, whether a smaller document holds it."""
        made = Collection(data, sizes)
        groups = np.flatnonzero(made.common < width)
        owner = np.append(owners, 0)[np.searchsorted(np.cumsum(sizes), made.start, "right")]
        earliest = np.repeat(np.minimum.reduceat(owner, groups), np.diff(np.append(groups, len(owner))))
        condemned = np.zeros(len(data) + 1, bool)
        condemned[made.start[earliest < owner]] = True
        return condemned[ranges(np.cumsum(sizes) - sizes, sizes - width + 1)]

    def judge(data: np.ndarray, sizes: np.ndarray, owners: np.ndarray, anchors: np.ndarray) -> np.ndarray:
        """Equal pieces count once, for their smallest document.  Only different pieces that share
        an anchor can have strings in common, so only they are sorted."""
        raw, begins, counts = data.tobytes(), np.cumsum(sizes) - sizes, sizes - width + 1
        number: dict[bytes, int] = {}
        text = np.array([number.setdefault(raw[a : a + n], len(number)) for a, n in zip(begins.tolist(), sizes.tolist())])
        order = np.argsort(owners, kind="stable")
        first = order[np.unique(text[order], return_index=True)[1]]
        found = np.zeros(int(counts[first].sum()), bool)
        spots = np.cumsum(counts[first]) - counts[first]
        _, group, texts = np.unique(anchors[first], return_inverse=True, return_counts=True)
        contested = np.flatnonzero(texts[group] > 1)
        contested = contested[np.argsort(group[contested], kind="stable")]
        if len(contested):
            part = np.cumsum(sizes[first[contested]]) // SORTED_BYTES
            opens = np.flatnonzero(np.diff(group[contested], prepend=-1))
            part = np.repeat(part[opens], np.diff(np.append(opens, len(contested))))  # an anchor's pieces stay together
            for own in np.split(contested, np.flatnonzero(np.diff(part)) + 1):
                pieces = first[own]
                found[ranges(spots[own], counts[pieces])] = earlier(data[ranges(begins[pieces], sizes[pieces])], sizes[pieces], owners[pieces])
        return found[ranges(spots[text], counts)] | np.repeat(owners > owners[first[text]], counts)

    def cut(bodies: list[bytes], symbols: Symbols, stays: np.ndarray, ends: np.ndarray) -> pa.Array:
        kept, edges = symbols.data[stays].tobytes(), [0, *ends.tolist()]
        return pa.array([kept[a:b] for a, b in zip(edges, edges[1:])], pa.binary())

    bodies = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("body"))
    return remove_repeats(bodies, read_bytes, judge, cut, "binary", width, GRAM, first_stays=True).withColumnRenamed("n_symbols", "n_bytes")
