"""Exact top-k search by inner product, in three phases with one threshold for all nodes.

The components of every vector are dealt over nodes, so a score is a sum of local scores.  First
each node lists its best local scores; the exact scores of the listed vectors give a cutoff that
no result can miss.  A total at or above the cutoff needs a local score of at least the cutoff
divided by the number of nodes, so in the second phase each node returns just these entries.  The
third resolves the entries that remain exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tremor.llm.common import settle

NODES = 2
#: Vectors and queries that meet in one task, about.  Each vector is sent once per group of queries, and each
#: query once per shard of vectors, so large groups keep the shuffle small.
SHARD_VECTORS, SHARD_QUERIES = 16_384, 65_536
#: Queries whose scores a task holds at once.
BLOCK_QUERIES = 512
ENTRIES = "query long, row long, node int, local long"


def scaled(vector: Column, factor: int) -> Column:
    """floor(factor * x) of each component, worked out in double precision."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * factor))


def _matrix(columns: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(columns), width), np.int64)
    for row, values in zip(out, columns):
        row[: len(values)] = values
    return out


def local_scores(vectors: pd.DataFrame, queries: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
    """Integer inner products of all queries with all vectors of a shard, by blocks of queries from a position on."""
    width = max(map(len, [*vectors["part"], *queries["part"]]), default=0)
    a, b = _matrix(queries["part"], width), _matrix(vectors["part"], width)
    # Doubles multiply faster, and are exact below 2^53.
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width < 2**53:
        a, b = a.astype(np.float64), b.astype(np.float64)
    for start in range(0, len(a), BLOCK_QUERIES):
        yield start, (a[start : start + BLOCK_QUERIES] @ b.T).astype(np.int64)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Each query's ``k`` highest inner products over ``vectors``, ties to the smaller ``vec_id``.

    Both frames have ``vec_id`` and ``ints``, an array of whole numbers; missing components of a
    shorter vector count as 0.  Every row is a vector or query of its own, also where ids repeat; just
    the query's own row, of the same id and vector, is no result.  Returns ``query_id``, ``rank`` (from
    1), ``vec_id`` and ``score``; fewer than ``k`` rows if there are fewer vectors, and none for empty
    tables.
    """
    vectors, queries = (frame.groupBy("vec_id", "ints").agg(F.count(F.lit(1)).alias("times")) for frame in (vectors, queries))
    # Of equal vectors only the k + 1 smallest ids can be results.
    copies = Window.partitionBy("ints").orderBy("vec_id")
    vectors = vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    vectors = settle(vectors.select(F.monotonically_increasing_id().alias("row"), "vec_id", "ints", "times"))
    # A query's own row is left out of the search, unless the same row is there again.
    own = vectors.where("times = 1").select("vec_id", "ints", F.col("row").alias("own"))
    queries = queries.join(own, ["vec_id", "ints"], "left")
    queries = settle(queries.select(F.monotonically_increasing_id().alias("query"), F.col("vec_id").alias("query_id"), "ints", "own", F.col("times").alias("asked")))
    shards, groups = -(-vectors.count() // SHARD_VECTORS) or 1, -(-queries.count() // SHARD_QUERIES) or 1

    parts = F.transform(F.sequence(F.lit(0), F.lit(NODES - 1)), lambda n: F.filter("ints", lambda _, i: i % NODES == n))
    stored = vectors.select("row", F.pmod(F.xxhash64("row"), F.lit(shards)).alias("shard"),
                            F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("batch"), F.posexplode(parts).alias("node", "part"))

    def asked(frame: DataFrame) -> DataFrame:
        return frame.select("query", F.coalesce("own", F.lit(-1)).alias("own"), "cutoff", F.pmod(F.xxhash64("query"), F.lit(groups)).alias("batch"),
                            F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.posexplode(parts).alias("node", "part"))

    def entries(vecs: pd.DataFrame, asks: pd.DataFrame) -> pd.DataFrame:
        """Without a cutoff the ``k + 1`` best local scores, else all that reach it."""
        names = ["query", "row", "node", "local"]
        if vecs.empty or asks.empty:
            return pd.DataFrame({n: pd.Series(dtype="int64") for n in names})
        stored_rows, query, own = vecs["row"].to_numpy(), asks["query"].to_numpy(), asks["own"].to_numpy()
        cutoffs, made = asks["cutoff"].to_numpy(float), []
        for start, scores in local_scores(vecs, asks):
            if np.isnan(cutoffs).all():
                n = min(k + 1, scores.shape[1])
                at = np.argpartition(-scores, n - 1, axis=1)[:, :n]
                rows, at = np.repeat(np.arange(len(scores)), n), at.ravel()
            else:
                least = np.nan_to_num(cutoffs[start : start + len(scores)], nan=-np.inf)
                rows, at = np.nonzero(scores * float(NODES) >= least[:, None])
            other = own[start + rows] != stored_rows[at]
            rows, at = rows[other], at[other]
            made.append(pd.DataFrame(dict(zip(names, (query[start + rows], stored_rows[at], vecs["node"].iloc[0], scores[rows, at])))))
        return pd.concat(made)

    keys = ["shard", "batch", "node"]
    search = lambda frame: stored.groupBy(*keys).cogroup(asked(frame).groupBy(*keys)).applyInPandas(entries, ENTRIES)

    def ranked(pairs: DataFrame) -> DataFrame:
        """The ``k`` best of pairs of a query and a vector by their exact scores, each as often as its row occurs."""
        product = F.zip_with("ints", "other", lambda x, y: F.coalesce(x * y, F.lit(0)))
        itself = (F.col("query_id") == F.col("vec_id")) & (F.col("ints") == F.col("other"))
        scored = pairs.join(queries.select("query", "query_id", "asked", F.col("ints").alias("other")), "query").join(vectors, "row").select(
            "query", "query_id", "asked", "vec_id", F.aggregate(product, F.lit(0).cast("long"), lambda s, x: s + x).alias("score"),
            (F.col("times") - itself.cast("int")).alias("times"))
        every = scored.where("times > 0").withColumn("time", F.explode(F.sequence(F.lit(1).cast("long"), F.least("times", F.lit(k)))))
        best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        return every.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    first = settle(search(queries.withColumn("cutoff", F.lit(None).cast("long"))))
    cutoffs = ranked(first.select("query", "row").distinct()).where(F.col("rank") == k).select("query", F.col("score").alias("cutoff"))
    cut = settle(queries.join(cutoffs, "query", "left"))

    # A node that did not return a vector has a local score below its share of the cutoff, and
    # at most the best one that it listed.
    peaks = first.groupBy("query").pivot("node", list(range(NODES))).agg(F.max("local"))
    peaks = cut.select("query", "cutoff").join(peaks, "query", "left")
    seen = search(cut).groupBy("query", "row").pivot("node", list(range(NODES))).agg(F.max("local"))
    seen = seen.select("query", "row", *[F.col(str(n)).alias(f"seen_{n}") for n in range(NODES)]).join(peaks, "query")
    bound = sum((F.coalesce(f"seen_{n}", F.least(F.col(str(n)), F.ceil(F.col("cutoff") / NODES))) for n in range(NODES)), F.lit(0))
    left = seen.where(F.col("cutoff").isNull() | (bound >= F.col("cutoff"))).select("query", "row")
    # A query that several rows ask has its results for each of them.
    return ranked(left).withColumn("time", F.explode(F.sequence(F.lit(1).cast("long"), "asked"))).select("query_id", "rank", "vec_id", "score")


def search_embeddings(embeddings: DataFrame, every: int = 50, k: int = 5, factor: int = 256) -> DataFrame:
    """The nearest vectors of each embedding whose ``vec_id`` is divisible by ``every``.

    Components become floor(``factor`` * x).  Embeddings that are null, or that hold a null or a
    value that is not finite, and rows without an id take no part.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(~odd)
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), scaled(F.col("embedding"), factor).alias("ints"))
    return top_k(vectors, vectors.where(F.col("vec_id") % every == 0), k)
