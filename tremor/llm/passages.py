"""Bring equal passages of different documents to the same task.

A passage is any ``width`` consecutive symbols (bytes or words) of one document.  Each passage has
an anchor: the short run of symbols in it with the smallest hash.  Equal passages have equal
anchors, and neighbouring passages mostly share one, so a document becomes a few pieces per
hundred symbols.  The steps, each a grouped job over bounded groups:

1. batches of documents send the hashes of their anchors to buckets;
2. buckets tell the batches which of their anchors occur more than once;
3. batches send only the pieces around those to shards;
4. a shard holds every occurrence of its passages, and its index finds the repeated ones;
5. batches remove what the shards found.

An anchor that very many documents share would fill one shard.  Its passages go to shards one by
one instead, each by a digest of its own symbols, and a batch sends equal ones once.  No shard then
gets more of a passage than there are batches.

Documents are shuffled once, to their batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.llm.simhash import mix

BATCH_BYTES = 4 << 20
#: Positions that are looked at together; they and a 40-bit hash share one number.
CHUNK = 1 << 20
POSITION_BITS = np.uint64(24)
HASH_BYTES = 5
LAST = np.iinfo(np.int64).max
#: Passages in a piece, at most; only texts that repeat themselves come near.
LONGEST = 64
#: Pieces of one anchor that a shard takes; with more, each passage is dealt by its own symbols.
SHARED_PIECES = 1000


@dataclass
class Pieces:
    """Runs of neighbouring passages with a common anchor.

    ``again`` tells that the anchor stands in more than one place around the run.
    """

    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray
    again: np.ndarray


def find_pieces(hashes: Callable[[int, int], np.ndarray], ends: np.ndarray, lengths: np.ndarray, width: int, gram: int) -> Pieces:
    """All pieces of documents that lie end to end.

    ``hashes(a, b)`` gives the hash of the ``gram`` symbols from each position in a..b on.
    """
    found: list[tuple[np.ndarray, ...]] = []
    total = int(ends[-1]) if len(ends) else 0
    room = np.repeat(ends, lengths)
    for low in range(0, total - width + 1, CHUNK):
        high = min(low + CHUNK, total - width + 1)
        grams = hashes(low, high + width - gram)
        best = ((grams >> POSITION_BITS) << POSITION_BITS) | np.arange(len(grams), dtype=np.uint64)
        span, reach = 1, width - gram + 1
        while span < reach:  # the smallest of 2, 4, 8, ... neighbours
            step = min(span, reach - span)
            best = np.minimum(best[:-step], best[step:])
            span += step
        starts = np.flatnonzero(np.arange(low, high) + width <= room[low:high])
        least, at = best[starts] >> POSITION_BITS, best[starts] & np.uint64((1 << 24) - 1)
        change = np.diff(starts, prepend=-2) != 1
        change[1:] |= least[1:] != least[:-1]
        new = np.flatnonzero(change)
        long = np.arange(len(starts)) - np.repeat(new, np.diff(np.append(new, len(starts))))
        moves = np.cumsum(np.append(False, (at[1:] != at[:-1]) & ~change[1:]))[: len(starts)]
        again = np.repeat(moves[np.append(new[1:], len(starts)) - 1] > moves[new], np.diff(np.append(new, len(starts)))) if len(new) else change
        new = np.flatnonzero(long % LONGEST == 0)
        found.append((starts[new] + low, np.diff(np.append(new, len(starts))), least[new], again[new]))
    if not found:
        return Pieces(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, bool))
    return Pieces(*(np.concatenate(x) for x in zip(*found)))


def pack_hashes(hashes: np.ndarray) -> bytes:
    """The bytes of 40-bit hashes that are not always 0."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()


def unpack_hashes(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // HASH_BYTES, 8), np.uint8)
    out[:, :HASH_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, HASH_BYTES)
    return out.view("<u8").ravel()


def runs(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of consecutive numbers."""
    new = np.flatnonzero(np.diff(starts, prepend=-2) != 1)
    return starts[new], starts[np.append(new[1:], len(starts)) - 1] if len(starts) else starts


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def split(values: np.ndarray, groups: int) -> Iterator[tuple[int, np.ndarray]]:
    """Positions of the values of each group, by hash; only groups that have some."""
    of = (mix(values, 5) % np.uint64(groups)).astype(np.int64)
    order = np.argsort(of, kind="stable")
    edges = np.flatnonzero(np.diff(of[order], prepend=-1))
    for a, b in zip(edges.tolist(), [*edges[1:].tolist(), len(order)]):
        yield int(of[order[a]]), order[a:b]


def digests(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Two independent 64-bit hashes of the ``width`` symbols from each start, read eight bytes at a time."""
    step = 8 // data.itemsize
    words = np.ndarray((max(len(data) - step + 1, 0),), np.uint64, np.ascontiguousarray(data), 0, (data.itemsize,))
    out = np.zeros((len(starts), 2), np.uint64)
    for at in [*range(0, width - step, step), width - step]:
        own = words[starts + at]
        for i in range(2):
            out[:, i] = mix(out[:, i] + own, 31 + i)
    return out


def compare(keys: np.ndarray, owners: np.ndarray, first_stays: bool) -> tuple[np.ndarray, np.ndarray]:
    """For each passage, the first one with its digest in the smallest document, and whether it goes.

    It goes if a smaller document holds it, or without ``first_stays`` if it occurs more than once.
    """
    order = np.lexsort((owners, keys[:, 1], keys[:, 0]))
    new = np.flatnonzero(np.append(True, (np.diff(keys[order], axis=0) != 0).any(1))[: len(order)])
    copies = np.diff(np.append(new, len(order)))
    first, gone = np.empty(len(order), np.int64), np.empty(len(order), bool)
    first[order] = np.repeat(order[new], copies)
    gone[order] = np.repeat(copies > 1, copies)
    return first, owners > owners[first] if first_stays else gone


@dataclass
class Symbols:
    """The documents of a batch end to end, and how to hash and ship their symbols."""

    data: np.ndarray
    lengths: np.ndarray
    hashes: Callable[[int, int], np.ndarray]


#: What shards get: pieces with their symbols, single passages with digests, and runs of passages that go anyway.
PIECE_COLUMNS = ("starts", "sizes", "owners", "anchors", "symbols", "digests", "firsts", "lasts", "alike")
Reader = Callable[[list], Symbols]
#: From shipped symbols, and the length, document and anchor of each piece, to whether each passage goes.
Judge = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def remove_repeats(docs: DataFrame, read: Reader, judge: Judge, cut: Callable[[list, Symbols, np.ndarray, np.ndarray], pa.Array], kept_type: str, width: int, gram: int, first_stays: bool) -> DataFrame:
    """Removes what ``judge`` condemns from the column ``body`` of ``docs``.

    ``first_stays`` tells that it condemns passages of earlier documents, not all that occur twice.
    Returns ``doc_id``, ``n_symbols``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept``, which ``cut`` makes of the bodies, the mask of symbols that stay, and how many of them
    stay up to the end of each document.
    """
    size = docs.select(F.sum(F.octet_length("body"))).first()[0] or 0
    groups = -(-size // BATCH_BYTES) or 1
    shards = 2 * groups
    batched = docs.select("doc_id", "body", F.pmod(F.xxhash64("doc_id", F.octet_length("body")), F.lit(groups)).cast("int").alias("batch"))

    def load(table: pa.Table) -> tuple[pa.Table, list, Symbols]:
        table = table.take(pc.sort_indices(table, [("doc_id", "ascending"), ("body", "ascending")]))
        bodies = table.column("body").to_pylist()
        return table, bodies, read(bodies)

    def pieces_of(symbols: Symbols) -> Pieces:
        return find_pieces(symbols.hashes, np.cumsum(symbols.lengths), symbols.lengths, width, gram)

    def send_anchors(table: pa.Table) -> pa.Table:
        batch = table.column("batch")[0].as_py()
        anchors, counts = np.unique(pieces_of(load(table)[2]).anchors, return_counts=True)
        rows = [(bucket, batch, pack_hashes(anchors[own]), counts[own].astype(np.uint32).tobytes()) for bucket, own in split(anchors, groups)]
        schema = pa.schema([("bucket", pa.int32()), ("batch", pa.int32()), ("anchors", pa.binary()), ("counts", pa.binary())])
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema) if rows else schema.empty_table()

    def find_repeated(table: pa.Table) -> pa.Table:
        """For each anchor a bit that tells whether it is repeated, and then one for each that tells whether it has too many pieces."""
        sent = [unpack_hashes(x) for x in table.column("anchors").to_pylist()]
        counts = np.concatenate([np.frombuffer(x, np.uint32) for x in table.column("counts").to_pylist()])
        _, number = np.unique(np.concatenate(sent), return_inverse=True)
        total = np.bincount(number, counts)[number]
        parts = np.split(total, np.cumsum([len(x) for x in sent])[:-1])
        bits = [np.packbits(np.concatenate((x > 1, x > SHARED_PIECES))).tobytes() for x in parts]
        return pa.table({"batch": table.column("batch"), "bucket": table.column("bucket"), "bits": pa.array(bits, pa.binary())})

    def send_pieces(table: pa.Table, flags: pa.Table) -> pa.Table:
        schema = pa.schema([("shard", pa.int32()), ("batch", pa.int32()), *((n, pa.binary()) for n in PIECE_COLUMNS)])
        if not table.num_rows or not flags.num_rows:
            return schema.empty_table()
        batch = table.column("batch")[0].as_py()
        table, _, symbols = load(table)
        ids = np.array([LAST if x is None else x for x in table.column("doc_id").to_pylist()], np.int64)
        ends = np.cumsum(symbols.lengths)
        found, wanted = pieces_of(symbols), dict(zip(flags.column("bucket").to_pylist(), flags.column("bits").to_pylist()))
        anchors, number = np.unique(found.anchors, return_inverse=True)
        repeated, crowded = np.zeros((2, len(anchors)), bool)
        for bucket, own in split(anchors, groups):
            repeated[own], crowded[own] = np.unpackbits(np.frombuffer(wanted[bucket], np.uint8), count=2 * len(own)).astype(bool).reshape(2, -1)
        chosen = np.flatnonzero((repeated[number] | found.again) & ~crowded[number])
        starts, sizes = found.starts[chosen], found.counts[chosen] + width - 1
        owners = ids[np.searchsorted(ends, starts, "right")]
        rows = [{"shard": shard, "starts": starts[own].astype(np.uint32), "sizes": sizes[own].astype(np.uint16), "owners": owners[own], "anchors": found.anchors[chosen[own]].astype(np.uint32),
                 "symbols": symbols.data[ranges(starts[own], sizes[own])]} for shard, own in split(found.anchors[chosen], shards)]
        single = np.flatnonzero(crowded[number])
        if len(single):
            spots = ranges(found.starts[single], found.counts[single])
            keys, owners = digests(symbols.data, spots, width), ids[np.searchsorted(ends, spots, "right")]
            first, gone = compare(keys, owners, first_stays)
            itself = first == np.arange(len(first))
            sent, alike = np.flatnonzero(itself), np.flatnonzero(~itself & ~gone)
            rows += [{"shard": shard, "starts": spots[sent[own]].astype(np.uint32), "owners": owners[sent[own]], "digests": keys[sent[own]]} for shard, own in split(keys[sent, 0], shards)]
            firsts, lasts = runs(np.sort(spots[gone]))
            rows.append({"shard": batch % shards, "firsts": firsts.astype(np.uint32), "lasts": lasts.astype(np.uint32), "alike": np.stack((spots[first[alike]], spots[alike])).astype(np.uint32)})
        return pa.Table.from_pylist([{"batch": batch} | {k: v if k == "shard" else v.tobytes() for k, v in row.items()} for row in rows], schema)

    def judge_shard(table: pa.Table) -> pa.Table:
        """Besides pieces and single passages, a shard passes on what batches know by themselves."""
        column = lambda rows, name, kind: [np.frombuffer(x, kind) for x in rows.column(name).to_pylist()]
        known, pieces, single = (table.filter(pc.is_valid(table.column(c))) for c in ("firsts", "sizes", "digests"))
        out = [known.select(["batch", "firsts", "lasts", "alike"])]

        def tell(rows: pa.Table, hits: list[np.ndarray]) -> None:
            firsts, lasts = zip(*(runs(np.sort(x.astype(np.int64))) for x in hits))
            made = [rows.column("batch").combine_chunks(), *(pa.array([x.astype(np.uint32).tobytes() for x in side], pa.binary()) for side in (firsts, lasts)), pa.nulls(len(hits), pa.binary())]
            out.append(pa.Table.from_arrays(made, schema=out[0].schema))

        if pieces.num_rows:
            starts, sizes = column(pieces, "starts", np.uint32), np.concatenate(column(pieces, "sizes", np.uint16)).astype(np.int64)
            symbols = b"".join(pieces.column("symbols").to_pylist())
            condemned = judge(np.frombuffer(symbols, np.uint8), sizes, np.concatenate(column(pieces, "owners", np.int64)), np.concatenate(column(pieces, "anchors", np.uint32)))
            counts = sizes - width + 1
            edges, at, hits = np.concatenate(([0], np.cumsum(counts))), 0, []
            for own in starts:
                hits.append(ranges(own.astype(np.int64), counts[at : at + len(own)])[condemned[edges[at] : edges[at + len(own)]]])
                at += len(own)
            tell(pieces, hits)
        if single.num_rows:
            starts = column(single, "starts", np.uint32)
            _, gone = compare(np.concatenate(column(single, "digests", np.uint64)).reshape(-1, 2), np.concatenate(column(single, "owners", np.int64)), first_stays)
            tell(single, [own[mask] for own, mask in zip(starts, np.split(gone, np.cumsum([len(x) for x in starts])[:-1]))])
        return pa.concat_tables(out)

    def finish(table: pa.Table, found: pa.Table) -> pa.Table:
        table, bodies, symbols = load(table)
        change = np.zeros(len(symbols.data) + 1, np.int32)
        for first, last in zip(found.column("firsts").to_pylist(), found.column("lasts").to_pylist()):
            np.add.at(change, np.frombuffer(first, np.uint32), 1)
            np.add.at(change, np.frombuffer(last, np.uint32).astype(np.int64) + 1, -1)
        hit = np.cumsum(change[:-1]) > 0  # passages that go, by their start
        for pairs in found.column("alike").drop_null().to_pylist():
            first, other = np.frombuffer(pairs, np.uint32).reshape(2, -1)
            hit[other] |= hit[first]
        hits = np.cumsum(hit, dtype=np.int32)
        gone = hits > np.concatenate((np.zeros(width, np.int32), hits))[: len(hits)]
        ends = np.cumsum(symbols.lengths)
        begins = ends - symbols.lengths
        opens = gone & ~np.concatenate(([False], gone[:-1]))
        opens[begins[symbols.lengths > 0]] = gone[begins[symbols.lengths > 0]]
        per_doc = lambda mask: np.diff(np.concatenate(([0], np.cumsum(mask)))[np.concatenate(([0], ends))])
        return pa.table({"doc_id": table.column("doc_id"), "n_symbols": pa.array(symbols.lengths, pa.int64()), "n_removed": pa.array(per_doc(gone), pa.int64()),
                         "n_spans": pa.array(per_doc(opens), pa.int64()), "kept": cut(bodies, symbols, ~gone, np.cumsum(per_doc(~gone)))})

    anchors = batched.groupBy("batch").applyInArrow(send_anchors, "bucket int, batch int, anchors binary, counts binary")
    flags = anchors.groupBy("bucket").applyInArrow(find_repeated, "batch int, bucket int, bits binary")
    pieces = batched.groupBy("batch").cogroup(flags.groupBy("batch")).applyInArrow(send_pieces, ", ".join(["shard int", "batch int", *(f"{c} binary" for c in PIECE_COLUMNS)]))
    found = pieces.groupBy("shard").applyInArrow(judge_shard, "batch int, firsts binary, lasts binary, alike binary")
    return batched.groupBy("batch").cogroup(found.groupBy("batch")).applyInArrow(finish, f"doc_id long, n_symbols long, n_removed long, n_spans long, kept {kept_type}")
