"""A Merkle tree over a table of documents: one digest for all, and a proof for each row.

Every row is a leaf.  The leaves of one source, in order of their ids, form a tree in which up to 16
neighbours become one node; the tops of these trees form another such tree, up to the root.  Three
levels of a tree at a time are one superblock of at most 4,096 nodes.  On the way up each superblock
is reduced to its top node.  On the way down it meets the outer nodes that its proofs need, and one
task finishes the local levels, joins the proofs and folds every leaf up to the root.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tremor.llm.common import settle

FAN = 16
LEVELS = 3
BLOCK = FAN**LEVELS
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: One node: its tree, its place in it, and how many nodes of its level the tree has.
NODE = "tree string, place long, size long, digest string"
#: The nodes beside a path to the root, level by level: those before it and those after it.
PATH = "array<struct<before: array<string>, after: array<string>>>"
PATHS = f"tree string, place long, subroot string, path {PATH}"


def digest(parts: list[str]) -> str:
    """Lowercase hex SHA-256 of the parts, concatenated."""
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(*values: Column) -> Column:
    """Digest of values that are told apart by their length in bytes; a null counts as ``-``."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def placed(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Adds ``place``, from 0 in each tree, and ``size``, the rows of the tree.

    Rows are dealt by range, so that a large tree lies in many partitions; each of them is numbered
    on its own and starts where the one before it ends.
    """
    dealt = settle(rows.repartitionByRange(tree, *order).withColumn("part", F.spark_partition_id()))
    sizes = dealt.groupBy(tree, "part").count()
    before = Window.partitionBy(tree).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col(tree).alias("_tree"), F.col("part").alias("_part"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"),
                          F.sum("count").over(Window.partitionBy(tree)).alias("size"))
    own = F.row_number().over(Window.partitionBy("part", tree).orderBy(*order)) - 1
    numbered = dealt.withColumn("own", own).join(starts, F.col(tree).eqNullSafe(F.col("_tree")) & (F.col("part") == F.col("_part")))
    return numbered.withColumn("place", F.col("own") + F.col("start")).drop("own", "start", "part", "_tree", "_part")


def raised(nodes: list[str], size: int) -> tuple[list[list[str]], int]:
    """A superblock's levels from the given nodes up, and the size of the tree's top level here."""
    levels = [nodes]
    while size > 1 and len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([digest(below[i : i + FAN]) for i in range(0, len(below), FAN)])
        size = -(-size // FAN)
    return levels, size


def beside(levels: list[list[str]], at: int) -> list[tuple[list[str], list[str]]]:
    """The nodes before and after the path that starts at one node, for each level but the top."""
    out = []
    for level in levels[:-1]:
        first = at - at % FAN
        out.append((level[first:at], level[at + 1 : first + FAN]))
        at //= FAN
    return out


def fold(leaf: str, path: list[tuple[list[str], list[str]]]) -> str:
    """The root that follows from a leaf and the nodes beside its path."""
    for before, after in path:
        leaf = digest([*before, leaf, *after])
    return leaf


def tops(nodes: DataFrame) -> DataFrame:
    """The top node of every superblock, as nodes of a smaller tree."""
    def reduce(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        levels, size = raised(block["digest"].tolist(), int(block["size"].iloc[0]))
        return pd.DataFrame({"tree": block["tree"].iloc[:1], "place": block["place"].iloc[:1] // BLOCK, "size": size, "digest": levels[-1]})

    return nodes.select("tree", "place", "size", "digest", F.expr(f"place div {BLOCK}").alias("block")).groupBy("tree", "block").applyInPandas(reduce, NODE)


def exchange(nodes: DataFrame, outer: DataFrame, finish, schema: str) -> DataFrame:
    """Brings each superblock together with its top's path to the root, in one task.

    ``finish`` gets the nodes by place, with ``subroot``, and for each the nodes beside its whole path.
    """
    def task(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place").reset_index(drop=True)
        levels, _ = raised(block["digest"].tolist(), int(block["size"].iloc[0]))
        rest = [(list(p["before"]), list(p["after"])) for p in above["path"].iloc[0]]
        return finish(block.assign(subroot=above["subroot"].iloc[0]), [beside(levels, i) + rest for i in range(len(block))])

    blocks = nodes.withColumn("block", F.expr(f"place div {BLOCK}")).groupBy("tree", "block")
    return blocks.cogroup(outer.groupBy("tree", "place")).applyInPandas(task, schema)


def outer_paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """From the top level down, the path to the root of every node of the lowest given level."""
    def finish(block: pd.DataFrame, paths: list) -> pd.DataFrame:
        path = [[{"before": b, "after": a} for b, a in p] for p in paths]
        return block[["tree", "place", "subroot"]].assign(path=path)

    for nodes in reversed(levels):
        above = exchange(nodes, above, finish, PATHS)
    return above


def climb(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, then the tops of their superblocks, and so on until each tree has one node."""
    levels, size = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while size > 1:
        levels.append(settle(tops(levels[-1])))
        size = -(-size // BLOCK)
    return levels


def manifest(docs: DataFrame, every: int = 5) -> DataFrame:
    """Per document its leaf, the top of its source's tree, the root, and a check of its proof.

    Leaves cover ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``; other columns have no
    part in them.  ``proof_sha256`` is the digest of the nodes beside the leaf's path.  To show that
    proofs catch changes, the leaves of documents whose id has a crc32 divisible by ``every`` are
    folded as if their text's A-Z were lower-cased: ``folded_root`` then differs from ``root`` if
    that changes the text, and ``verified`` is false.  Nulls are values of their own: the source null
    comes first, and so does an id that is null.  Rows with one id are ordered by their leaf, and equal
    rows are leaves of their own.  Without rows the result is empty.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    marked = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % every == 0, F.lit(False))
    changed = F.when(marked, leaf_digest(*fields, F.translate("text", UPPER, LOWER)))
    leaves = docs.select("doc_id", "source", leaf_digest(*fields, F.col("text")).alias("digest"), changed.alias("changed"))
    # A source's name could be any text, so null gets a mark that sorts before all of them.
    leaves = leaves.select("doc_id", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), "digest", "changed")
    leaves = settle(placed(leaves, "tree", ["doc_id", "digest"]))
    sources = climb(leaves)
    subroots = sources[-1].select(F.lit("").alias("whole"), "tree", "digest")
    subroots = settle(placed(subroots, "whole", ["tree"]).select(F.col("whole").alias("tree"), "place", "size", "digest", F.col("tree").alias("source")))
    whole = climb(subroots.drop("source"))
    top = whole[-1].select("tree", "place", "digest")
    root = (top.first() or {"digest": None})["digest"]

    end = top.select("tree", "place", F.lit(None).cast("string").alias("subroot"), F.array().cast(PATH).alias("path"))
    paths = outer_paths(whole[:-1], end).select("place", "path")
    above = subroots.join(paths, "place").select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "path")

    def finish(block: pd.DataFrame, paths: list) -> pd.DataFrame:
        start = block["changed"].where(block["changed"].notna(), block["digest"])
        return block[["doc_id", "digest", "subroot"]].assign(
            proof_sha256=[digest([x for before, after in p for x in (*before, *after)]) for p in paths],
            folded_root=[fold(s, p) for s, p in zip(start, paths)])

    schema = "doc_id long, digest string, subroot string, proof_sha256 string, folded_root string"
    proven = exchange(leaves, settle(outer_paths(sources[1:-1], above)), finish, schema)
    root = F.lit(root).cast("string")
    return proven.select("doc_id", F.col("digest").alias("leaf"), "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"))
