"""Group documents whose sets of word n-grams overlap almost completely.

Documents with equal sets become one class first.  Classes that agree in a band of minimum hashes
meet in a bucket; a pair just at the threshold shares no bucket once in a billion times.  There
each class is a point: its n-grams counted in hash groups.  The overlap of two classes is at most
the sum of the smaller counts, and the corners of an R-tree's boxes bound whole branches the same
way.  What survives is joined to provisional groups, and each of these is verified with full sets.

No task holds a whole group.  A large one is cut into slices, and each slice is verified together
with the group's few hubs, which join nearly everything in a group of copies.  Only documents that
stay apart from the rest of their group then meet its other slices, in blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.llm.common import settle
from tremor.llm.simhash import WordHasher, mix
from tremor.operators.components import components
from tremor.session import cut_lineage

GROUPS = 32
BANDS, BAND_ROWS = 21, 3
LEAF = 32
#: Classes for which there is one shard of buckets.
CLASSES_PER_SHARD = 200
#: Rows of one bucket, and documents of one provisional group, that a task compares at once.
BUCKET_ROWS, SLICE_ROWS = 10_000, 250
#: Documents of a large group that every slice of it meets.
HUBS = 8
MULTIPLIERS = [(2 * int(x) + 1) % (1 << 64) for x in mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64), 17)]


def shingle_sets(texts: list[str | None], n: int, hasher: WordHasher) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's word n-grams, with A-Z lowered.

    A text of fewer words has one, its whole sequence; one without words has none.
    """
    words, owners = hasher([(t or "").encode("utf-8", "surrogatepass").lower() for t in texts])
    edges = np.searchsorted(owners, np.arange(len(texts) + 1))
    grams = np.zeros(len(words), np.uint64)
    for i in range(n):
        grams[: len(words) - i] += words[i:] * np.uint64(MULTIPLIERS[i])
    grams = mix(grams, 19)
    out = []
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        if b - a >= n:
            own = np.sort(grams[a : b - n + 1])
            out.append(own[np.append(True, own[1:] != own[:-1])])
        else:
            out.append(mix(np.array([sum(int(w) * m for w, m in zip(words[a:b], MULTIPLIERS)) % (1 << 64)], np.uint64), 23 + b - a)[: b - a])
    return out


def sketches(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each non-empty set its bucket keys, one per band, and its counts in hash groups."""
    every, sizes = np.concatenate(sets), np.array([len(s) for s in sets])
    begins = np.cumsum(sizes) - sizes
    keys = np.zeros((len(sets), BANDS), np.uint64)
    for i, factor in enumerate(MULTIPLIERS):
        keys[:, i // BAND_ROWS] = mix(keys[:, i // BAND_ROWS] + np.minimum.reduceat(every * np.uint64(factor), begins), i // BAND_ROWS + 1)
    counts = np.bincount(np.repeat(np.arange(len(sets)), sizes) * GROUPS + (every >> np.uint64(59)).astype(np.int64), minlength=len(sets) * GROUPS)
    return keys, np.minimum(counts, 65535).reshape(-1, GROUPS).astype(np.uint16)


def enough(overlap: np.ndarray, a: np.ndarray | int, b: np.ndarray | int, percent: int) -> np.ndarray:
    """Whether overlap / union reaches the threshold."""
    return 100 * overlap >= percent * (a + b - overlap)


class CountTree:
    """An R-tree over count vectors, packed in order of size; points can be taken out."""

    def __init__(self, counts: np.ndarray) -> None:
        self.points = counts.astype(np.int64)
        self.sizes = self.points.sum(1)
        self.order = np.lexsort((*self.points.T[:2], self.sizes))
        self.left = np.ones(len(counts), bool)
        blocks = np.arange(0, len(counts), LEAF)
        self.tops = [np.maximum.reduceat(self.points[self.order], blocks, axis=0)]
        self.least = [self.sizes[self.order][blocks]]
        while len(self.tops[-1]) > LEAF:
            blocks = np.arange(0, len(self.tops[-1]), LEAF)
            self.tops.append(np.maximum.reduceat(self.tops[-1], blocks, axis=0))
            self.least.append(self.least[-1][blocks])

    def take(self, point: int, percent: int) -> np.ndarray:
        """Takes out and returns all points whose overlap with ``point`` can reach the threshold."""
        own, size = self.points[point], self.sizes[point]
        nodes = np.arange(len(self.tops[-1]))
        for tops, least in zip(self.tops[::-1], self.least[::-1]):
            nodes = nodes[nodes < len(tops)]
            nodes = nodes[enough(np.minimum(tops[nodes], own).sum(1), size, least[nodes], percent)]
            nodes = (nodes[:, None] * LEAF + np.arange(LEAF)).ravel()
        found = self.order[nodes[nodes < len(self.order)]]
        found = found[self.left[found]]
        found = found[enough(np.minimum(self.points[found], own).sum(1), size, self.sizes[found], percent)]
        self.left[found] = False
        return found


def grow(n: int, take: Callable[[int], np.ndarray]) -> np.ndarray:
    """Components of ``n`` items, where ``take(i)`` gives those linked to i and not taken before.

    Whoever is taken is never looked at again, so a group of copies costs a pass, not all pairs.
    """
    root = np.full(n, -1)
    for seed in range(n):
        if root[seed] < 0:
            root[seed], open_ones = seed, [seed]
            while open_ones:
                new = take(open_ones.pop())
                new = new[root[new] < 0]
                root[new] = seed
                open_ones += new.tolist()
    return root


def linked(sets: list[np.ndarray], sizes: np.ndarray, i: int, others: np.ndarray, percent: int) -> np.ndarray:
    """Those of ``others`` whose overlap with set ``i`` reaches the threshold."""
    near = others[enough(np.minimum(sizes[others], sizes[i]), sizes[others], sizes[i], percent)]
    if not len(near):
        return near
    every = np.concatenate([sets[j] for j in near.tolist()])
    spots = np.minimum(np.searchsorted(sets[i], every), sizes[i] - 1)
    overlap = np.add.reduceat((sets[i][spots] == every).astype(np.int64), np.cumsum(sizes[near]) - sizes[near])
    return near[enough(overlap, sizes[near], sizes[i], percent)]


def sliced(df: DataFrame, key: str, most: int) -> DataFrame:
    """``df`` with a ``slice`` for each row, so that no ``key`` and slice has many more than ``most`` rows.

    Keys that need several slices also get their number, ``slices``, and their smallest ``doc_id``,
    ``least``; for others both are null.  Those keys are written first, so that Spark knows their
    size and only shuffles ``df`` for them when they are many.
    """
    large = df.groupBy(key).agg(F.min("doc_id").alias("least"), F.ceil(F.count("*") / most).cast("int").alias("slices")).where("slices > 1")
    return df.join(cut_lineage(large, "large-keys"), key, "left").withColumn("slice", F.expr("coalesce(pmod(xxhash64(doc_id), slices), 0)"))


def join_slices(checked: DataFrame, n: int, percent: int) -> DataFrame:
    """``doc_id`` and ``component`` of the documents in large groups, from their verified slices.

    ``checked`` names for each document a ``label``: a hub that links reach, or else the smallest
    document of its part of the slice.  Documents outside the most frequent label of their group
    are compared with all of the group that has another label.
    """

    def meet(table: pa.Table) -> pa.Table:
        sets = shingle_sets(table.column("text").to_pylist(), n, WordHasher())
        sizes, labels = np.array([len(s) for s in sets]), table.column("label").to_numpy()
        asks = table.column("asks").to_numpy(zero_copy_only=False)
        members, found = np.flatnonzero(~asks), set()
        for i in np.flatnonzero(asks).tolist():
            found |= {(label, labels[i]) for label in labels[linked(sets, sizes, i, members[labels[members] != labels[i]], percent)].tolist()}
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    members = checked.where("NOT hub")
    labels = members.groupBy("provisional", "slices", "label").count()
    apart = labels.groupBy("provisional", "slices").agg(
        F.max_by("label", F.struct("count", "label")).alias("main"), F.ceil((F.sum("count") - F.max("count")) / SLICE_ROWS).cast("int").alias("blocks"))
    rows = members.join(apart.where("blocks > 0").drop("slices"), "provisional")
    told = rows.selectExpr("text", "label", "provisional", "slice", "explode(sequence(0, blocks - 1)) block", "false asks")
    asking = rows.where("label <> main").selectExpr(
        "text", "label", "provisional", "explode(sequence(0, slices - 1)) slice", "cast(pmod(xxhash64(doc_id), blocks) as int) block", "true asks")
    across = told.union(asking).groupBy("provisional", "slice", "block").applyInArrow(meet, "a long, b long")
    roots = components(checked.where("hub").select("doc_id", "label").union(across).toDF("a", "b")).toDF("label", "root")
    final = members.join(roots, "label", "left").select("doc_id", F.coalesce("root", "label").alias("root"))
    return final.join(final.groupBy("root").agg(F.min("doc_id").alias("component")), "root").select("doc_id", "component")


def near_copies(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` (size of its set) and ``component_id``.

    Two documents link when the overlap of their sets of word ``n``-grams is at least ``percent``
    hundredths of their union; ``component_id`` is the smallest ``doc_id`` that links reach, a
    document's own if none does.  Documents without words link with nothing.  Rows without a
    ``doc_id`` take no part and have no component; repeated rows each get theirs.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                ids, texts = (c.to_pylist() for c in batch.slice(at, 500).columns)
                sets = shingle_sets(texts, n, hasher)
                full = [i for i, s in enumerate(sets) if len(s)]
                keys, counts = sketches([sets[i] for i in full]) if full else ([], [])
                place = {i: j for j, i in enumerate(full)}
                digest = lambda s, salt: int(mix(s, salt).sum(dtype=np.uint64).view(np.int64))
                yield pa.RecordBatch.from_pylist([{
                    "doc_id": ids[i], "n_shingles": len(s), "set_a": digest(s, 29) if len(s) else ids[i], "set_b": digest(s, 31) if len(s) else None,
                    "keys": keys[place[i]].view(np.int64).tolist() if len(s) else [], "counts": counts[place[i]].tobytes() if len(s) else None} for i, s in enumerate(sets)], made)

    def survivors(table: pa.Table) -> pa.Table:
        keys, parts, ids, least, slices = (table.column(c).to_numpy() for c in ("key", "slice", "doc_id", "least", "slices"))
        order = np.lexsort((ids, parts, keys))
        edges = np.flatnonzero((np.diff(keys[order]) != 0) | (np.diff(parts[order]) != 0)) + 1
        a, b, counts = [], [], table.column("counts").to_pylist()
        for own in np.split(order, edges):
            if len(own) > 1:
                tree = CountTree(np.frombuffer(b"".join([counts[i] for i in own.tolist()]), np.uint16).reshape(-1, GROUPS))
                root = grow(len(own), lambda i: tree.take(i, percent))
                moved = np.flatnonzero(root != np.arange(len(own)))
                a.append(ids[own[moved]])
                b.append(ids[own[root[moved]]])
            if slices[own[0]] > 1:  # slices of one bucket count as linked, which can only add work
                a.append(ids[own])
                b.append(least[own])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)} if a else {"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})

    def verify(table: pa.Table) -> pa.Table:
        table = table.sort_by([("hub", "descending"), ("doc_id", "ascending")])
        sets = shingle_sets(table.column("text").to_pylist(), n, WordHasher())
        sizes = np.array([len(s) for s in sets])
        left = np.arange(len(sets))

        def take(i: int) -> np.ndarray:
            nonlocal left
            left = left[left != i]
            found = linked(sets, sizes, i, left, percent)
            left = np.setdiff1d(left, found, assume_unique=True)
            return found

        labels = table.column("doc_id").to_numpy()[grow(len(sets), take)]
        again = pc.and_(pc.is_valid(table["slices"]), pc.invert(table["hub"]))  # these may meet other slices
        text = pc.if_else(again, table["text"], pa.scalar(None, table["text"].type))
        return table.drop_columns("text").append_column("label", pa.array(labels)).append_column("text", text)

    made = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()), ("keys", pa.list_(pa.int64())), ("counts", pa.binary())])
    texts = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    rows = settle(texts.mapInArrow(sketch, "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>, counts binary"))
    known = rows.where("doc_id IS NOT NULL AND n_shingles > 0")
    classes = settle(known.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("class_id")))
    first = known.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
    buckets = sliced(first.select("doc_id", "counts", F.explode("keys").alias("key")), "key", BUCKET_ROWS)
    buckets = buckets.withColumns({"least": F.coalesce("least", "doc_id"), "slices": F.coalesce("slices", F.lit(1))})
    shards = classes.count() // CLASSES_PER_SHARD + 1
    pairs = buckets.groupBy(F.pmod(F.xxhash64("key", "slice"), F.lit(shards)).alias("shard")).applyInArrow(survivors, "a long, b long")
    groups = components(pairs)
    groups = sliced(groups.union(groups.select("root", "root").distinct()).toDF("doc_id", "provisional"), "provisional", SLICE_ROWS)
    groups = groups.select("doc_id", "provisional", "slice", "slices", F.lit(False).alias("hub"))
    hubs = groups.where("slices > 1").groupBy("provisional", "slices").agg(
        F.array_distinct(F.array(*[F.min_by("doc_id", F.xxhash64("doc_id", F.lit(i))) for i in range(HUBS)])).alias("hubs"))
    hubs = hubs.withColumn("slice", F.explode(F.expr("sequence(0L, slices - 1L)"))).select(F.explode("hubs").alias("doc_id"), "provisional", "slice", "slices", F.lit(True).alias("hub"))
    checked = cut_lineage(texts.join(groups.union(hubs).hint("shuffle_hash"), "doc_id").groupBy("provisional", "slice").applyInArrow(
        verify, "doc_id long, provisional long, slice long, slices int, hub boolean, label long, text string"), "near-copies")
    final = checked.where("slices IS NULL").select("doc_id", F.col("label").alias("component"))
    large = checked.where("slices > 1")
    if not large.isEmpty():
        final = final.union(join_slices(large, n, percent))
    final = final.groupBy(F.col("doc_id").alias("class_id")).agg(F.min("component").alias("component"))
    named = classes.join(final, "class_id", "left").select("set_a", "set_b", F.coalesce("component", "class_id").alias("component_id"))
    return rows.select("doc_id", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def keep_one(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row of each group of near copies, that of the smallest ``doc_id``.

    Rows that share an id but not their text are judged one by one.  Of rows that share both, one
    stays.  Rows without a ``doc_id`` all stay.
    """
    rows = docs.withColumn("_row", F.when(F.col("doc_id").isNotNull(), F.xxhash64(F.col("doc_id").cast("long"), "text")))
    groups = near_copies(rows.select(F.col("_row").alias("doc_id"), "text"), **options).where("doc_id IS NOT NULL")
    groups = groups.groupBy(F.col("doc_id").alias("_row")).agg(F.min("component_id").alias("component"), F.count("*").alias("copies"))
    groups = cut_lineage(groups.join(rows.select("_row", "doc_id").distinct(), "_row"), "near-copy-rows")
    firsts = groups.groupBy("component").agg(F.min(F.struct("doc_id", "_row", "copies")).alias("first")).select("first.*")
    again = cut_lineage(firsts.where("copies > 1").select("_row"), "repeated-rows")
    others = groups.join(firsts, "_row", "left_anti").select("_row")
    kept = rows.join(others.union(again).hint("shuffle_hash"), "_row", "left_anti")
    if not again.isEmpty():
        kept = kept.unionByName(rows.join(again, "_row", "left_semi").dropDuplicates(["_row"]))
    return kept.select(*[f"`{c}`" for c in docs.columns])
