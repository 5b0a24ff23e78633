"""Quality classifier: a generalised additive model with pairwise interactions.

Every feature is cut into bins.  Shallow trees are boosted on one feature after the other, round after
round, and their sums are kept as one lookup table per feature.  Pairs of features that explain most of
what is left get tables of their own.  A score is the sum of the bins' entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepframe.llm.features import surface_features

#: Labelled documents that the model is fitted on at most, drawn by a hash of their ids.
SAMPLE = 20_000
#: A sampled document's features come from its whole text, and only they reach the driver.


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


@dataclass
class AdditiveModel:
    """Lookup tables over binned features, summed to the log-odds of label 1."""

    bins: int = 32
    coarse: int = 8
    rounds: int = 120
    pairs: int = 8
    rate: float = 0.15
    calm: float = 4.0
    base: float = 0.0
    cuts: list = field(default_factory=list)
    tables: dict = field(default_factory=dict)

    def binned(self, x: np.ndarray, bins: int) -> np.ndarray:
        """Bin of each value; the coarse bins unite neighbouring fine ones."""
        fine = np.stack([np.searchsorted(cut, x[:, i], side="right") for i, cut in enumerate(self.cuts)], axis=1)
        return fine * bins // self.bins

    def _tree(self, cells: np.ndarray, size: int, slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Step of a tree with up to four leaves over ordered cells, by Newton's method."""
        g, h = np.bincount(cells, slope, size), np.bincount(cells, weight, size)
        edges = [0, size]
        for _ in range(3):
            best = (1e-9, None)
            for a, b in zip(edges, edges[1:]):
                left_g, left_h = np.cumsum(g[a:b])[:-1], np.cumsum(h[a:b])[:-1]
                if len(left_g):
                    all_g, all_h = g[a:b].sum(), h[a:b].sum()
                    gain = (left_g**2 / (left_h + self.calm) + (all_g - left_g)**2 / (all_h - left_h + self.calm) - all_g**2 / (all_h + self.calm))
                    best = max(best, (float(gain.max()), a + 1 + int(gain.argmax())), key=lambda x: x[0])
            if best[1] is None:
                break
            edges = sorted([*edges, best[1]])
        step = np.zeros(size)
        for a, b in zip(edges, edges[1:]):
            step[a:b] = g[a:b].sum() / (h[a:b].sum() + self.calm)
        return self.rate * step

    def fit(self, x: np.ndarray, y: np.ndarray) -> AdditiveModel:
        self.base = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
        self.cuts = [np.unique(np.quantile(c, np.linspace(0, 1, self.bins + 1)[1:-1])) if len(x) else np.zeros(0) for c in x.T]
        fine, coarse, total = self.binned(x, self.bins), self.binned(x, self.coarse), np.full(len(y), self.base)

        def boost(cells: dict, sizes: dict) -> None:
            for key in cells:
                self.tables[key] = np.zeros(sizes[key])
            for _ in range(self.rounds):
                for key, own in cells.items():
                    p = logistic(total)
                    step = self._tree(own, sizes[key], y - p, p * (1 - p))
                    self.tables[key] += step
                    total[:] += step[own]

        if not len(y):
            return self
        boost({(i,): fine[:, i] for i in range(x.shape[1])}, {(i,): self.bins for i in range(x.shape[1])})
        p = logistic(total)
        gains = {}
        for i, j in combinations(range(x.shape[1]), 2):
            cells = coarse[:, i] * self.coarse + coarse[:, j]
            gains[i, j] = (np.bincount(cells, y - p)**2 / (np.bincount(cells, p * (1 - p)) + self.calm)).sum()
        chosen = sorted(gains, key=gains.get, reverse=True)[:self.pairs]
        boost({(i, j): coarse[:, i] * self.coarse + coarse[:, j] for i, j in chosen}, {key: self.coarse**2 for key in chosen})
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        if not self.cuts:
            return np.full(len(x), logistic(np.array(self.base)))
        fine, coarse, total = self.binned(x, self.bins), self.binned(x, self.coarse), np.full(len(x), self.base)
        for key, table in self.tables.items():
            total += table[fine[:, key[0]]] if len(key) == 1 else table[coarse[:, key[0]] * self.coarse + coarse[:, key[1]]]
        return logistic(total)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(doc_id, text, label) of at most ``rows`` labelled documents; a document's labels are averaged."""
    own = (labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.avg(F.col(label).cast("double")).alias("label"))
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(own), "doc_id")


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, **options) -> AdditiveModel:
    """Fit on the texts of ``docs`` that ``labels`` (doc_id, quality) marks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [surface_features(t.as_buffer().to_pybytes()).tolist() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.list_(pa.float64()))], names=["label", "features"])

    found = labelled_sample(docs, labels, "quality", sample).mapInArrow(run, "label double, features array<double>").toArrow()
    if not len(found):
        return AdditiveModel(**options)
    found = found.sort_by("label").combine_chunks()
    x = np.array(found["features"].to_pylist())
    order = np.lexsort([*x.T, found["label"].to_numpy()])
    return AdditiveModel(**options).fit(x[order], (found["label"].to_numpy() >= 0.5).astype(float)[order])


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """(doc_id, score, predicted) of every document: the chance of quality 1, and 1 if it is 0.5 or more.

    Null texts count as empty and are scored like any other; a model without labelled documents scores 0.5.
    Repeated rows stay; no rows give no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([surface_features(t.as_buffer().to_pybytes()) for t in batch.column("text")])
            score = model.predict(x) if len(x) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                                             names=["doc_id", "score", "predicted"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double, predicted int")


def keep_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """The rows of ``docs``, with all columns, that the model predicts to have quality 1."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([surface_features(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in batch.column("text")])
            yield batch.filter(pa.array(model.predict(x) >= 0.5)) if len(x) else batch

    return docs.mapInArrow(run, docs.schema)
