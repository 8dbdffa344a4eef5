"""Toxicity scores from a linear classifier over character n-grams.

A document's features are the distinct n-grams of its words. Each feature is scaled by its
naive Bayes log-count ratio (how much more often toxic documents hold it), and a logistic
regression on the scaled features gives the score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import bounded_sample, texts

WORD = re.compile(r"[^\W\d_]+")
LENGTHS = (3, 4, 5, 6)


def grams(word: str) -> set[str]:
    """Distinct n-grams of a word with a blank at both ends."""
    padded = f" {word} "
    return {padded[i:i + n] for n in LENGTHS for i in range(len(padded) - n + 1)}


class Features(dict):
    """The model's features in a word, computed when the word is first met."""

    limit = 300_000

    def __init__(self, index: dict[str, int]):
        self.index = index

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= self.limit:
            self.clear()
        found = self[word] = tuple(self.index[g] for g in grams(word) if g in self.index)
        return found

    def of(self, text: bytes) -> list[int]:
        return sorted(set().union(*map(self.__getitem__, set(WORD.findall(text.decode().lower())))))


def _fit(rows: list[list[int]], labels: np.ndarray, ratios: np.ndarray, steps: int = 300, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Feature weights (ratio included) and bias of a logistic regression, by Adam."""
    columns = np.fromiter((f for row in rows for f in row), dtype=np.int64)
    owners = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
    scale = ratios[columns]
    rate = np.clip(labels.mean(), 0.001, 0.999)
    weights = np.zeros(len(ratios) + 1)
    weights[-1] = np.log(rate / (1 - rate))
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        logits = np.bincount(owners, weights[columns] * scale, minlength=len(rows)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels) / len(rows)
        slope = np.append(np.bincount(columns, error[owners] * scale, minlength=len(ratios)) + penalty * weights[:-1], error.sum())
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
        weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return weights[:-1] * ratios, float(weights[-1])


def learn(docs: DataFrame, label_col: str = "toxic", text_col: str = "text", sample_col: str = "doc_id",
          max_docs: int = 20_000, max_features: int = 5_000, min_docs: int = 5) -> dict:
    """Fit the classifier on rows with a label (0 or 1) and a text.

    If there are more than ``max_docs``, about that many are used. Of the n-grams that at least
    ``min_docs`` of them hold, the ``max_features`` that part the classes best are the features.
    Without labelled rows every text scores 0.5.
    """
    labelled = docs.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    rows = bounded_sample(labelled, sample_col, max_docs).select(F.col(label_col).cast("long").alias("label"), F.col(text_col).alias("text"))
    rows = rows.repartition(max(8, rows.sparkSession.sparkContext.defaultParallelism))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, set[str]] = {}
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for label, text in zip(batch.column(0).to_pylist(), texts(batch.column(1)), strict=True):
                found: set[str] = set()
                for word in set(WORD.findall(text.decode().lower())):
                    if word not in known:
                        if len(known) >= 50_000:
                            known.clear()
                        known[word] = grams(word)
                    found |= known[word]
                (toxic if label else clean).update(found)
        every = list(toxic.keys() | clean.keys())
        yield pa.RecordBatch.from_arrays([pa.array(every, pa.string()), pa.array([toxic[g] for g in every], pa.int64()),
                                          pa.array([clean[g] for g in every], pa.int64())], ["gram", "toxic", "clean"])

    totals = dict(rows.groupBy("label").count().toArrow().to_pandas().itertuples(index=False)) if max_docs else {}
    n_toxic, n_clean = totals.get(1, 0), totals.get(0, 0)
    if not n_toxic and not n_clean:
        return {"grams": [], "weights": np.zeros(0), "bias": 0.0}
    share = lambda c, n: (F.col(c) + 1) / F.lit(n + 2)
    ratio = F.log(share("toxic", n_toxic) / share("clean", n_clean))
    best = (rows.mapInArrow(count, "gram string, toxic long, clean long")
            .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .where(F.col("toxic") + F.col("clean") >= min_docs)
            .select("gram", ratio.alias("ratio"), (ratio * (share("toxic", n_toxic) - share("clean", n_clean))).alias("gain"))
            .orderBy(F.desc("gain"), "gram").limit(max_features).toArrow())
    names, ratios = best.column("gram").to_pylist(), best.column("ratio").to_numpy()
    index = {g: i for i, g in enumerate(names)}

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features(index)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([features.of(t) for t in texts(batch.column(1))], pa.list_(pa.int32()))],
                                             ["label", "features"])

    table = rows.mapInArrow(describe, "label long, features array<int>").toArrow()
    weights, bias = _fit(table.column("features").to_pylist(), table.column("label").to_numpy().astype(float), ratios)
    return {"grams": names, "weights": weights, "bias": bias}


def score(docs: DataFrame, model: dict, text_col: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1: the higher, the likelier the text is toxic.

    NULL and empty texts have no features and get the score that these imply. A column of
    that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("score")

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        features = Features({g: i for i, g in enumerate(model["grams"])})
        for batch in batches:
            logits = np.array([model["weights"][features.of(t)].sum() if t else 0.0 for t in texts(batch.column(text_col))], dtype=float)
            scores = 1 / (1 + np.exp(-np.clip(logits + model["bias"], -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "score"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields), "score double"])
    return kept.mapInArrow(rate, schema)
