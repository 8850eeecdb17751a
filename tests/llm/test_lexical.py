"""Ranked search returns exactly what scoring every document would."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

import pytest

from tremor.llm import lexical
from tremor.llm.queries import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans(lexical.UPPER, lexical.LOWER)


def expected(docs: list[tuple], items: list[tuple], k: int = 10) -> list[tuple]:
    counts = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    counts = [c for c in counts if c[1]]
    n_docs, n_terms = len(counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    terms = defaultdict(set)
    for item, text in items:
        terms[item] |= set(TERM.findall((text or "").translate(LOWER)))
    out = []
    for item, own in terms.items():
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) for t in own if held[t]}
        scores = []
        for doc_id, c in counts:
            m = 10 + 90 * sum(c.values()) * n_docs // n_terms
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weights.items() if t in c)
            if score:
                scores.append((-score, doc_id))
        out += [(item, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def ranked(spark, docs, items, k=10):
    found = lexical.rank_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), k)
    return sorted(map(tuple, found.collect()))


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_equals_scoring_every_document(spark, data_dir, table_set):
    folder = os.path.join(data_dir, table_set)
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    docs = [tuple(r) for r in docs.where("doc_id IS NOT NULL").select("doc_id", "text").collect()]
    items = [tuple(r) for r in items.where("item_id IS NOT NULL").select("item_id", "text").collect()]
    assert ranked(spark, docs, items) == expected(docs, items)
    assert ranked_search(spark, folder).columns == ["item_id", "rank", "doc_id", "score"]


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(lexical, "TERMS_AT_ONCE", 3)  # items are ranked in several rounds
    docs = [(1, "Red fox"), (1, "Red fox"), (2, "red FOX"), (3, None), (4, ""), (5, "?! -"), (6, "É é ÉÉ red"), (7, "fox " * 30_000), (8, "blue sky")]
    items = [(1, "RED fox, fox"), (2, "É"), (3, None), (4, "unseen"), (5, "sky"), (5, "blue"), (6, " ")]
    found = ranked(spark, docs, items, k=3)
    assert found == expected(docs, items, k=3)
    assert [r[2] for r in found if r[0] == 1] == [1, 1, 2]
    assert ranked(spark, [], items) == ranked(spark, docs, []) == []


def test_bounds_are_never_below_scores(spark):
    docs = [(i, " ".join(f"w{(i * j) % 97}" for j in range(1, i % 40 + 2))) for i in range(400)]
    items = [(i, " ".join(f"w{(i * j) % 97}" for j in range(12))) for i in range(20)]
    assert ranked(spark, docs, items) == expected(docs, items)
