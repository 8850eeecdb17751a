"""The Merkle manifest equals trees built one by one in plain Python."""

from __future__ import annotations

import os
from hashlib import sha256
from zlib import crc32

import pytest

from tremor.llm.manifest import LOWER, UPPER, manifest
from tremor.llm.queries import dataset_manifest


def digest(parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text) -> str:
    values = (row.doc_id, row.source, row.lang, row.n_chars, text)
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def tree(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(levels[-1][i : i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def path(levels: list[list[str]], at: int) -> list[tuple]:
    out = []
    for level in levels[:-1]:
        first = at - at % 16
        out.append((level[first:at], level[at + 1 : first + 16]))
        at //= 16
    return out


def expected(rows: list) -> dict:
    sources = sorted({r.source for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: sorted((r for r in rows if r.source == s), key=lambda r: r.doc_id) for s in sources}
    trees = {s: tree([leaf(r, r.text) for r in own[s]]) for s in sources}
    whole = tree([trees[s][-1][0] for s in sources])
    out = {}
    for j, source in enumerate(sources):
        for i, row in enumerate(own[source]):
            steps = path(trees[source], i) + path(whole, j)
            tampered = crc32(str(row.doc_id).encode()) % 5 == 0 and row.text is not None
            folded = leaf(row, row.text.translate(str.maketrans(UPPER, LOWER)) if tampered else row.text)
            for before, after in steps:
                folded = digest([*before, folded, *after])
            out[row.doc_id] = (leaf(row, row.text), trees[source][-1][0], whole[-1][0],
                               digest(x for before, after in steps for x in (*before, *after)), folded, folded == whole[-1][0])
    return out


def proven(docs) -> dict:
    return {r[0]: tuple(r)[1:] for r in manifest(docs).collect()}


def test_given_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert proven(docs) == expected(docs.collect())
    assert dataset_manifest(spark, folder).columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]


@pytest.mark.parametrize("rows", [
    "SELECT id doc_id, IF(id < 5000, NULL, CONCAT('s', id % 23)) source, 'x' lang, id n_chars, CONCAT('T', id) text, 1 place, 'a' tree FROM range(5400)",
    "SELECT id doc_id, CONCAT('s', id) source, CAST(NULL AS STRING) lang, CAST(NULL AS LONG) n_chars, IF(id % 2 = 0, NULL, 'É A') text FROM range(40)",
    "SELECT 7L doc_id, 'a' source, 'x' lang, 1L n_chars, '' text",
])
def test_sizes_of_trees(spark, rows):
    """A source over several superblocks, one document in each source, and a single document."""
    docs = spark.sql(rows)
    assert proven(docs) == expected(docs.collect())


def test_odd_rows(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "odd", "documents.parquet"))
    found = manifest(docs).collect()
    assert len(found) == docs.count() and len({r.root for r in found}) == 1
    assert manifest(docs.limit(0)).collect() == []
    twice = manifest(spark.sql("SELECT 1L doc_id, 'a' source, 'x' lang, 1L n_chars, 'same' text FROM range(3)")).collect()
    assert len(twice) == 3 and len({r.leaf for r in twice}) == 1
