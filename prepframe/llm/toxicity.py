"""Toxicity by multiple-instance learning: documents are labelled, sentences are judged.

A sentence's chance of being toxic is a logistic function of its words.  A document is toxic if at least one
sentence is (noisy-or), so document labels train the sentence scores, and those point to the sentences.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepframe.llm.quality import labelled_sample, logistic

#: Labelled documents that the model is fitted on at most, drawn by a hash of their ids.
SAMPLE = 20_000
#: Words that the model may weigh, those most tied to the labels first.
WORDS = 2_000
SENTENCE = re.compile(r"[^.!?\n]*[.!?\n]*")
WORD = re.compile(r"\w+")


def sentences(text: str) -> Iterator[tuple[int, int, list[str]]]:
    """(start, end, words in lower case) of each sentence that has words."""
    for found in SENTENCE.finditer(text):
        if words := WORD.findall(found[0].lower()):
            yield found.start(), found.end(), words


@dataclass
class SentenceModel:
    """Log-odds of a toxic sentence: ``base`` plus the weights of its distinct words."""

    base: float
    weights: dict[str, float]

    def chances(self, text: str) -> list[tuple[float, int, int]]:
        """(chance of being toxic, start, end) of each sentence."""
        get = self.weights.get
        return [(float(logistic(self.base + sum(get(w, 0.0) for w in set(words)))), a, b) for a, b, words in sentences(text)]

    def score(self, text: str) -> float:
        """Chance that at least one sentence is toxic; 0 without sentences."""
        known = self.weights.keys()
        if not known & set(WORD.findall(text.lower())):  # most documents: all sentences alike
            n = sum(1 for _ in sentences(text))
            return float(1 - (1 - logistic(self.base))**n)
        return 1 - float(np.prod([1 - p for p, _, _ in self.chances(text)]))


def fit_noisy_or(documents: np.ndarray, sentence: np.ndarray, word: np.ndarray, plain: np.ndarray, y: np.ndarray, words: int,
                 steps: int = 300, rate: float = 0.1, l1: float = 5e-4) -> tuple[float, np.ndarray]:
    """(base, word weights) that make the document labels ``y`` likeliest.

    ``sentence`` and ``word`` list the known words of each sentence, ``documents`` the sentences' documents;
    ``plain`` counts each document's sentences without known words.
    """
    rate_1 = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base, weights = -6.0, np.zeros(words)
    moments = np.zeros((2, words + 1))
    balance = np.where(y > 0, 0.5 / rate_1, 0.5 / (1 - rate_1))
    for t in range(1, steps + 1):
        p = logistic(base + np.bincount(sentence, weights[word], len(documents)))
        p0 = logistic(np.array(base))
        none = np.bincount(documents, np.log1p(-p), len(y)) + plain * np.log1p(-p0)
        any_ = np.maximum(-np.expm1(none), 1e-9)
        # d log-likelihood / d log-odds of a sentence: its chance, times (1 - P) / P if the document is toxic, else times -1.
        pull = balance * np.where(y > 0, np.exp(none) / any_, -1.0) / len(y)
        slope = p * pull[documents]
        step = np.append(np.bincount(word, slope[sentence], words) - l1, slope.sum() + p0 * (plain * pull).sum())
        moments[0] = 0.9 * moments[0] + 0.1 * step
        moments[1] = 0.99 * moments[1] + 0.01 * step**2
        move = rate * (moments[0] / (1 - 0.9**t)) / (np.sqrt(moments[1] / (1 - 0.99**t)) + 1e-8)
        # Words can only speak for a toxic sentence; those that add less than ``l1`` to the likelihood keep weight 0.
        weights, base = np.maximum(0.0, weights + move[:-1]), min(-2.0, base + move[-1])
    return float(base), weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, words: int = WORDS) -> SentenceModel:
    """Fit on the texts of ``docs`` that ``labels`` (doc_id, toxic) marks."""
    drawn = labelled_sample(docs, labels, "toxic", sample).select("text", (F.col("label") >= 0.5).alias("toxic"))

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                own = sorted(set(WORD.findall(text.as_py().lower())))
                yield pa.RecordBatch.from_arrays([pa.array(own, pa.string()), pa.array([toxic] * len(own), pa.bool_())], names=["word", "toxic"])

    size = drawn.agg(F.count("*"), F.sum(F.col("toxic").cast("long"))).first()
    if not size[0] or not size[1] or size[0] == size[1]:
        return SentenceModel(-6.0, {})
    toxic, clean = F.col("in_toxic") / size[1], F.col("in_clean") / (size[0] - size[1])
    chosen = (drawn.mapInArrow(distinct_words, "word string, toxic boolean").groupBy("word")
              .agg(F.count_if("toxic").alias("in_toxic"), F.count_if(~F.col("toxic")).alias("in_clean"))
              .where(F.col("in_toxic") + F.col("in_clean") >= 5)
              .withColumn("tie", (toxic - clean)**2 / (toxic + clean + 5 / size[0]))
              .orderBy(F.desc("tie"), "word").limit(words).collect())
    place = {r["word"]: i for i, r in enumerate(chosen)}

    def known_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, plain = [], []
            for text in batch.column("text"):
                own = [sorted({place[w] for w in words if w in place}) for _, _, words in sentences(text.as_py())]
                found.append([x for x in own if x])
                plain.append(len(own) - len(found[-1]))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.list_(pa.int32()))), pa.array(plain, pa.int64())],
                                             names=["toxic", "known", "plain"])

    rows = sorted(map(tuple, drawn.mapInArrow(known_words, "toxic boolean, known array<array<int>>, plain long").collect()))
    documents = np.repeat(np.arange(len(rows)), [len(r[1]) for r in rows])
    known = [s for r in rows for s in r[1]]
    sentence = np.repeat(np.arange(len(known)), [len(s) for s in known])
    word = np.array([w for s in known for w in s], dtype=np.int64)
    base, weights = fit_noisy_or(documents, sentence, word, np.array([r[2] for r in rows], float), np.array([r[0] for r in rows], float), len(place))
    return SentenceModel(base, {w: float(weights[i]) for w, i in place.items() if abs(weights[i]) > 1e-3})


def score_toxicity(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """(doc_id, score, predicted, worst) of every document.

    ``score`` is the chance that a sentence is toxic, ``predicted`` 1 if it is 0.5 or more, and ``worst`` the
    sentences at 0.5 or more as (start, end, score) in characters.  Null and empty texts score 0 and long
    texts are read whole.  Repeated rows stay; no rows give no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            score = np.array([model.score(t) for t in texts], dtype=float)
            worst = [[{"start": a, "end": b, "score": p} for p, a, b in model.chances(t) if p >= 0.5] if s >= 0.5 else [] for t, s in zip(texts, score)]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32)), pa.array(worst, kind)],
                                             names=["doc_id", "score", "predicted", "worst"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double, predicted int, worst array<struct<start:int,end:int,score:double>>")
