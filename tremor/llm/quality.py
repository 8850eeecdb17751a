"""Score texts for quality with a factorisation machine.

Its features are the text's words and symbol runs, hashed into buckets, statistics of its structure
and its declared length, each cut into bins.  Every feature has a weight and a short vector; two
features of one text add the product of their vectors.  The sum over all pairs is half of the squared
sum less the sum of squares, so a score takes time linear in the number of features.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words, and runs of characters that are neither word nor white space.
TOKEN = re.compile(r"\w+|[^\w\s]+")
BUCKETS = 1 << 16
#: Kinds of token whose shares count as statistics: words in capitals, capitalised, numbers, symbols.
KINDS = 5
BINS = 12
MEMO_WORDS = 300_000


class Codes(dict):
    """Bucket, kind and length of each token, in one number."""

    def __missing__(self, token: str) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        if token.isnumeric():
            kind = 3
        elif not (token[0].isalnum() or token[0] == "_"):
            kind = 4
        else:
            kind = 1 if len(token) > 1 and token.isupper() else 2 if token[0].isupper() else 0
        self[token] = code = crc32(token.encode("utf-8", "replace")) % BUCKETS | kind << 16 | min(len(token), 255) << 20
        return code


def describe(text: str, n_chars: float, codes: Codes) -> tuple[np.ndarray, np.ndarray, list[float]]:
    """The buckets of a text's tokens, their values (of length 1 as a vector), and its statistics."""
    counts = Counter(TOKEN.findall(text))
    code = np.fromiter(map(codes.__getitem__, counts), np.int64, len(counts))
    n = np.fromiter(counts.values(), float, len(counts))
    total = max(n.sum(), 1.0)
    shares = np.bincount(code >> 16 & 15, n, KINDS) / total
    lines = text.split("\n")
    stats = [np.log2(total), *shares[1:], n @ (code >> 20) / total, len(n) / total, n.max(initial=0) / total,
             len(lines) / total, len(set(lines)) / len(lines), np.log2(n_chars + 1) if n_chars >= 0 else -1.0]
    return code % BUCKETS, np.sqrt(n / total), stats


@dataclass
class Model:
    """Weights and vectors of the buckets and then of each statistic's bins, which ``edges`` separate."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    edges: np.ndarray

    def score(self, texts: list[str], n_chars: np.ndarray, codes: Codes) -> np.ndarray:
        """The probability of good quality of each text."""
        out = np.empty(len(texts))
        for i, text in enumerate(texts):
            buckets, values, stats = describe(text, n_chars[i], codes)
            at = np.concatenate([buckets, binned(np.array([stats]), self.edges)[0]])
            x = np.concatenate([values, np.ones(len(stats))])
            parts = self.vectors[at] * x[:, None]
            pairs = 0.5 * ((parts.sum(axis=0) ** 2).sum() - (parts**2).sum())
            out[i] = self.bias + self.weights[at] @ x + pairs
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def binned(stats: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Feature numbers of the bins that hold each row's statistics."""
    at = (stats[:, :, None] > edges[None]).sum(axis=2)
    return BUCKETS + np.arange(stats.shape[1]) * BINS + at


def train(texts: list[str], n_chars: np.ndarray, labels: np.ndarray, width: int = 4, rounds: int = 60, rate: float = 0.1,
          shrink: float = 1e-4, least: int = 20) -> Model:
    """Fits a model by gradient descent (Adam) on the logistic loss.

    Buckets found in fewer than ``least`` of the texts keep weights of 0.  With one label only, every
    score is about that label.
    """
    n_stats = len(describe("", 0, Codes())[2])
    size = BUCKETS + n_stats * BINS
    good = float(labels.mean()) if len(labels) else 0.5
    share = np.clip(good, 0.01, 0.99)
    bias = float(np.log(share / (1 - share)))
    if good in (0, 1) or not len(labels):
        return Model(bias, np.zeros(size), np.zeros((size, width)), np.zeros((n_stats, BINS - 1)))

    codes = Codes()
    found = [describe(t, c, codes) for t, c in zip(texts, n_chars)]
    stats = np.array([f[2] for f in found])
    edges = np.quantile(stats, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    rows = np.repeat(np.arange(len(found)), [len(f[0]) + n_stats for f in found])
    at = np.concatenate([np.concatenate([f[0], b]) for f, b in zip(found, binned(stats, edges))])
    x = np.concatenate([np.concatenate([f[1], np.ones(n_stats)]) for f in found])
    used = (np.bincount(at, minlength=size) >= least)[at] | (at >= BUCKETS)
    rows, x = rows[used], x[used]
    features, at = np.unique(at[used], return_inverse=True)
    by_feature = np.argsort(at, kind="stable")
    starts = np.searchsorted(at[by_feature], np.arange(len(features)))
    row_starts = np.searchsorted(rows, np.arange(len(found)))

    # One table: the first column holds the weights, the others the vectors.
    table = np.random.default_rng(0).normal(0, 0.01, (len(features), width + 1)) * (np.arange(width + 1) > 0)
    mean, spread = np.zeros_like(table), np.zeros_like(table)
    for step in range(1, rounds + 1):
        parts = table[at] * x[:, None]
        sums = np.add.reduceat(parts, row_starts)
        squares = np.add.reduceat(parts[:, 1:] ** 2, row_starts)
        logit = bias + sums[:, 0] + 0.5 * (sums[:, 1:] ** 2 - squares).sum(axis=1)
        slope = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels) / len(labels)
        own = sums[rows] - parts
        own[:, 0] = 1
        grad = np.add.reduceat((own * (slope[rows] * x)[:, None])[by_feature], starts) + shrink * table
        mean, spread = 0.9 * mean + 0.1 * grad, 0.99 * spread + 0.01 * grad**2
        table -= rate * mean / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        bias -= rate * 10 * slope.sum()
    whole = np.zeros((size, width + 1))
    whole[features] = table
    return Model(bias, whole[:, 0].copy(), whole[:, 1:].copy(), edges)


def fit(docs: DataFrame, labels: DataFrame, fit_rows: int = 4000, fit_chars: int = 20_000) -> Model:
    """A model trained on at most ``fit_rows`` labelled documents, chosen by a hash of their id.

    Null labels and texts over ``fit_chars`` code points take no part in training, which bounds what
    it holds in memory.  Scoring has no such bound.
    """
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("quality").alias("_good"))
    share = 0.95 * fit_rows / max(known.count(), 1)
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).limit(fit_rows)
    sample = docs.select("doc_id", "text", "n_chars").join(F.broadcast(chosen), "doc_id").where(F.coalesce(F.length("text"), F.lit(0)) <= fit_chars)
    rows = sample.select("text", "n_chars", "_good").limit(fit_rows).toPandas()
    return train(rows["text"].fillna("").tolist(), rows["n_chars"].fillna(-1).to_numpy(float), rows["_good"].to_numpy(float))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Adds ``quality`` (0 to 1, higher is better) to every row; a column of that name is replaced.

    Whole texts are read, however long.  Null texts count as empty, and those get a score too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def rate(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        codes = Codes()
        for texts, n_chars in batches:
            yield pd.Series(shared.value.score(texts.fillna("").tolist(), n_chars.fillna(-1).to_numpy(float), codes))

    return docs.withColumn("quality", rate("text", "n_chars"))


def fit_and_score(docs: DataFrame, labels: DataFrame, folds: int = 4, held: int = 2, **options) -> DataFrame:
    """Scores all documents with a model that never saw the labels of one fold.

    ``docs`` has ``doc_id``, ``text`` and ``n_chars``, its declared length, which may be null.  The fold
    is crc32 of the id as text, modulo ``folds``; ``held_out`` marks those of fold ``held``.  Repeated
    rows are scored alike, rows without an id are not held out, and without labels every score is 0.5.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    model = fit(docs, labels.where(fold != held), **options)
    return score(docs, model).withColumn("held_out", F.coalesce(fold == held, F.lit(False)))
