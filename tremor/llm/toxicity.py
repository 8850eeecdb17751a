"""Score texts for toxicity, and find the sentences that cause it.

Labels exist for documents only.  Each sentence has its own probability, and a document is toxic
if any of its sentences is (noisy-or): 1 minus the product of (1 - sentence).  The weights of words
and word beginnings are trained through that formula, so single sentences learn to stand out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")
#: Lengths of the word beginnings that have weights beside the whole word.
STEMS = range(2, 9)
MEMO_WORDS = 300_000


def features(word: str) -> list[str]:
    """The word, and its beginnings marked as such."""
    return [word, *(f"{word[:n]}~" for n in STEMS if n < len(word))]


@dataclass
class Model:
    """Weights of features, and the log-odds of a sentence without any."""

    weights: dict[str, float]
    bias: float

    def scorer(self):
        """A function from a text to its score and its sentences as (start, length, score)."""
        weights, bias = self.weights, self.bias

        class Memo(dict):
            def __missing__(self, word: str) -> float:
                if len(self) >= MEMO_WORDS:
                    self.clear()
                self[word] = total = sum(weights.get(f, 0.0) for f in features(word))
                return total

        memo = Memo()

        def score(text: str) -> tuple[float, list[tuple[int, int, float]]]:
            lowered = text.lower()
            clean, marked = 0.0, []
            base = float(np.logaddexp(0, bias))
            for found in SENTENCE.finditer(lowered):
                logit = sum(map(memo.__getitem__, set(WORD.findall(found[0]))))
                if logit > 0:
                    cost = float(np.logaddexp(0, logit + bias))
                    clean += cost
                    marked.append((found.start(), found.end() - found.start(), 1 - float(np.exp(-cost))))
            return 1 - float(np.exp(-max(clean, base))), marked

        return score


def train(texts: list[str], labels: np.ndarray, rounds: int = 300, rate: float = 0.3, shrink: float = 2e-4) -> Model:
    """Fits the weights to document labels by gradient descent on the noisy-or likelihood.

    Features get weights of 0 or more if they occur in 2 toxic documents, and clearly more often in toxic
    documents than in clean ones.  ``shrink`` pulls the weights of rare features to 0.
    """
    def sentences(text: str) -> Iterator[set[str]]:
        for found in SENTENCE.findall(text.lower()):
            yield {f for word in set(WORD.findall(found)) for f in features(word)}

    # Clean documents are only counted for features that toxic ones have.
    toxic: Counter[str] = Counter()
    for i in np.flatnonzero(labels == 1):
        toxic.update(set().union(*sentences(texts[i])))
    toxic = Counter({f: n for f, n in toxic.items() if n >= 2})
    clean: Counter[str] = Counter()
    for i in np.flatnonzero(labels == 0):
        clean.update(toxic.keys() & set().union(*sentences(texts[i])))
    n_toxic, n_clean = max(int(labels.sum()), 1), max(int((1 - labels).sum()), 1)
    lift = {f: np.log((n + 0.5) / n_toxic) - np.log((clean[f] + 0.5) / n_clean) for f, n in toxic.items()}
    chosen = sorted((f for f in lift if lift[f] > 1), key=lambda f: (-lift[f] * toxic[f], f))
    if not chosen:
        return Model({}, float(np.log(max(n_toxic - 1, 0.5) / n_clean)))
    number = {f: i for i, f in enumerate(chosen)}
    rows, columns, owner = [], [], []
    for i, text in enumerate(texts):
        for own in sentences(text):
            known = [number[f] for f in number.keys() & own]
            rows += [len(owner)] * len(known)
            columns += known
            owner.append(i)
    rows, columns = np.array(rows), np.array(columns)
    used, rows = np.unique(rows, return_inverse=True)
    docs, doc_of = np.unique(np.array(owner)[used], return_inverse=True)
    y = labels[docs]
    silent = np.array([(labels == v).sum() - (y == v).sum() for v in (0, 1)])  # documents without any feature
    weights, bias = np.full(len(chosen), 0.5), -6.0
    memory, bias_memory = np.full(len(chosen), 1e-8), 1e-8
    for _ in range(rounds):
        logits = np.bincount(rows, weights[columns], len(used)) + bias
        p = 1 / (1 + np.exp(-logits))
        none = np.exp(-np.bincount(doc_of, np.logaddexp(0, logits), len(docs)))
        slope = p * np.where(y == 1, -none / np.maximum(1 - none, 1e-9), 1.0)[doc_of]
        grad = np.bincount(columns, slope[rows], len(chosen)) / len(texts) + shrink
        empty = 1 / (1 + np.exp(-bias))
        bias_grad = (slope.sum() + silent[0] * empty - silent[1] * (1 - empty)) / len(texts)
        memory, bias_memory = memory + grad**2, bias_memory + bias_grad**2
        weights = np.maximum(weights - rate * grad / np.sqrt(memory), 0)
        bias -= rate * bias_grad / np.sqrt(bias_memory)
    return Model({f: float(w) for f, w in zip(chosen, weights) if w > 0}, float(bias))


def fit(docs: DataFrame, labels: DataFrame, fit_rows: int = 6000, fit_chars: int = 20_000) -> Model:
    """A model trained on at most ``fit_rows`` labelled documents, the first by a hash of their id.

    Documents with null labels or texts take no part, nor do texts over ``fit_chars`` code points,
    which bounds what training holds in memory.  Scoring has no such bound.  Of rows that share an id, one
    text and the highest label count.
    """
    short = docs.select("doc_id", "text").where(F.length("text") <= fit_chars)
    marks = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic_label"))
    ids = short.select("doc_id").join(marks, "doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    sample = short.join(F.broadcast(ids), "doc_id").groupBy("doc_id", "toxic_label").agg(F.max("text").alias("text")).toPandas().sort_values("doc_id")
    return train(sample["text"].fillna("").tolist(), sample["toxic_label"].to_numpy(float))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Adds ``toxicity`` (0 to 1) and ``offending``, the sentences more likely toxic than not.

    Offending sentences are structs of ``start`` and ``length`` in code points of the lowered text,
    and ``score``.  Null texts count as empty.  Columns of these names are replaced.
    """
    docs = docs.drop("toxicity", "offending")
    kind = "toxicity double, offending array<struct<start: int, length: int, score: double>>"

    @F.pandas_udf(kind)
    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        of = model.scorer()
        for texts in batches:
            found = [of(t or "") for t in texts]
            yield pd.DataFrame({"toxicity": [f[0] for f in found], "offending": [
                [{"start": a, "length": n, "score": p} for a, n, p in f[1] if p >= 0.5] for f in found]})

    return docs.withColumn("_rated", rate("text")).select(*[f"`{c}`" for c in docs.columns], "_rated.*")


def fit_and_score(docs: DataFrame, labels: DataFrame, folds: int = 5, **options) -> DataFrame:
    """Scores all documents with a model that never saw fold 0.

    The fold is crc32 of the id as text, modulo ``folds``.  Adds ``held_out`` to what ``score`` adds, in
    place of a column of that name.  Rows without an id are scored; an empty table gives an empty table.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    model = fit(docs.where(fold != 0).select("doc_id", "text"), labels, **options)
    return score(docs, model).withColumn("held_out", F.coalesce(fold == 0, F.lit(False)))
