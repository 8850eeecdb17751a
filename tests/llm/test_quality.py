"""The quality classifier: its fast score equals the sum over all pairs, and it holds on unseen labels."""

from __future__ import annotations

import os
from zlib import crc32

import numpy as np

from tremor.llm import quality


def test_score_equals_sum_over_all_pairs():
    texts = ["One two two, THREE 4!", "", "a\na\na", "word " * 5000]
    rng = np.random.default_rng(1)
    n_stats = len(quality.describe("", 0, quality.Codes())[2])
    size = quality.BUCKETS + n_stats * quality.BINS
    edges = np.sort(rng.normal(size=(n_stats, quality.BINS - 1)), axis=1)
    model = quality.Model(0.1, rng.normal(0, 0.1, size), rng.normal(0, 0.1, (size, 3)), edges)
    got = model.score(texts, np.array([21, 0, -1, 25_000.0]), quality.Codes())
    for text, n_chars, score in zip(texts, [21, 0, -1, 25_000], got):
        buckets, values, stats = quality.describe(text, n_chars, quality.Codes())
        bins = [quality.BUCKETS + i * quality.BINS + int((s > edges[i]).sum()) for i, s in enumerate(stats)]
        at, x = [*buckets, *bins], [*values, *[1.0] * n_stats]
        total = model.bias + sum(model.weights[a] * v for a, v in zip(at, x))
        total += sum(model.vectors[at[i]] @ model.vectors[at[j]] * x[i] * x[j] for i in range(len(at)) for j in range(i))
        assert abs(score - 1 / (1 + np.exp(-total))) < 1e-9


def test_unseen_labels(spark, data_dir):
    docs, labels = (spark.read.parquet(os.path.join(data_dir, "sf0.01", f"{t}.parquet")) for t in ("documents", "labels"))
    rated = quality.fit_and_score(docs, labels)
    assert rated.columns == [*docs.columns, "quality", "held_out"]
    rows = rated.collect()
    assert len(rows) == docs.count() and all(0 <= r.quality <= 1 for r in rows)
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    known = {r.doc_id: r.quality for r in labels.collect()}
    held = [(r.quality >= 0.7, known[r.doc_id]) for r in rows if r.held_out and known.get(r.doc_id) is not None]
    assert np.mean([p == y for p, y in held]) > 0.93
    assert np.mean([not p for p, y in held if y == 0]) > 0.7


def test_odd_rows(spark):
    """Nulls, empty and long texts, repeated rows and a clashing column, with labels that have nulls too."""
    docs = spark.createDataFrame([(1, None, None, 5.0), (2, "", 0, 5.0), (3, "Good words here.", 16, 5.0), (3, "Good words here.", 16, 5.0),
                                  (None, "### $$$", 7, 5.0), (5, "long text " * 50_000, 1, 5.0)], "doc_id long, text string, n_chars long, quality double")
    labels = spark.createDataFrame([(1, 0), (2, None), (3, 1), (3, 1), (None, 1)], "doc_id long, quality int")
    rows = quality.fit_and_score(docs, labels).collect()
    assert len(rows) == 6 and all(0 <= r.quality <= 1 for r in rows)
    assert len({r.quality for r in rows if r.doc_id == 3}) == 1
    assert [r.held_out for r in rows if r.doc_id is None] == [False]
    assert {r.quality for r in quality.fit_and_score(docs, labels.limit(0)).collect()} == {0.5}
    assert quality.fit_and_score(docs.limit(0), labels).collect() == []
