"""Exact top-k search by distributed histogram selection.

For a block of queries, every task scores all its vectors.  Histograms of the scores are summed over all
tasks and refined around each query's kth highest score until that score is known exactly.  One more pass
keeps what lies above it, and of the ties those with the smallest ids.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prepframe.context import write_table

#: Queries scored in one pass; they and their thresholds are all that is sent to the tasks.
BLOCK = 4096
BINS = 1024
#: Scores held at once by a task.
SCORES = 4_000_000
SCALE = 1024.0
EXACT = float(1 << 53)
LARGEST = (1 << 61) - 1


def whole_vectors(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, components as whole numbers) of the batch's usable vectors, one pair per vector length."""
    vectors, ids = batch.column("embedding"), batch.column("vec_id").to_numpy(zero_copy_only=False)
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        own = values[starts[rows][:, None] + np.arange(length)]
        usable = np.isfinite(own).all(axis=1)
        yield ids[rows][usable].astype(np.int64), np.floor(SCALE * own[usable])


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Whole inner products.  Float arithmetic is exact below 2**53; larger ones use Python's integers."""
    reach = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if reach < EXACT:
        return (queries @ vectors.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(queries) @ whole(vectors).T, -LARGEST, LARGEST).astype(np.int64)


def _scores(batches, ids, queries):
    """(candidate ids, scores by query and candidate) of bounded size; a query's own row scores nothing."""
    step = max(1, SCORES // max(1, len(ids)))
    for batch in batches:
        for found, vectors in whole_vectors(batch):
            if vectors.shape[1] == queries.shape[1]:
                for i in range(0, len(found), step):
                    own = ids[:, None] == found[None, i:i + step]
                    yield found[i:i + step], products(queries, vectors[i:i + step]), own


def _histogram(ids, queries, low, high, width):
    def run(batches):
        for _, scores, own in _scores(batches, ids, queries):
            bins = (scores - low[:, None]) // width[:, None]
            q, b = np.nonzero((scores >= low[:, None]) & (scores < high[:, None]) & ~own)
            counts = np.bincount(q * BINS + bins[q, b])
            keys = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(keys // BINS), pa.array(keys % BINS), pa.array(counts[keys])], names=["q", "bin", "n"])
    return run


def _above(ids, queries, least, k):
    def run(batches):
        for found, scores, own in _scores(batches, ids, queries):
            out = []
            for q in np.flatnonzero(((scores >= least[:, None]) & ~own).any(axis=1)):
                at = np.flatnonzero((scores[q] >= least[q]) & ~own[q])
                at = at[np.lexsort((found[at], -scores[q, at]))[:k]]
                out.append((np.full(len(at), ids[q]), found[at], scores[q, at]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["query_id", "vec_id", "score"])
    return run


def _search_block(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, reach: float, k: int) -> DataFrame:
    bound = min(int(np.abs(queries).max(initial=1) * reach * queries.shape[1]) + 1, LARGEST)
    low, high = np.full(len(ids), -bound), np.full(len(ids), bound + 1)
    need = np.full(len(ids), k)
    while (high - low).max() > 1:
        width = -(-(high - low) // BINS)
        counts = vectors.mapInArrow(_histogram(ids, queries, low, high, width), "q long, bin long, n long")
        wanted = vectors.sparkSession.createDataFrame(list(enumerate(need.tolist())), "q long, need long")
        running = F.sum("n").over(Window.partitionBy("q").orderBy(F.desc("bin")))
        kth = (counts.groupBy("q", "bin").agg(F.sum("n").alias("n")).withColumn("upto", running)
               .join(F.broadcast(wanted), "q").where("upto >= need AND upto - n < need"))
        found = {r["q"]: r for r in kth.collect()}
        for q in range(len(ids)):
            if q in found:
                low[q] += found[q]["bin"] * width[q]
                high[q] = min(high[q], low[q] + width[q])
                need[q] -= found[q]["upto"] - found[q]["n"]
            else:
                high[q] = low[q] + 1  # fewer than k candidates: all of them
    return vectors.mapInArrow(_above(ids, queries, low, k), "query_id long, vec_id long, score long")


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k highest inner products of each query with all other vectors: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding.  A component x counts as floor(1024 * x).  Ties go to the smaller
    vec_id.  Vectors that are null or empty, or hold null or non-finite components, take no part, and only
    vectors of the query's length are compared.  Rows with a query's own vec_id are left out of its result;
    of repeated query ids the smallest vector counts.  Products beyond 2**61 are clamped to it.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding").where("vec_id IS NOT NULL")
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & (F.size("embedding") > 0)
    chosen = write_table(queries.where(usable).groupBy(F.col("vec_id").cast("long").alias("vec_id"))
                         .agg(F.min("embedding").alias("embedding")).withColumn("length", F.size("embedding")), "search-queries")
    reach = vectors.where(usable).agg(F.max(F.array_max(F.transform("embedding", lambda x: F.abs(x.cast("double")))))).first()[0] or 0.0
    found = spark.createDataFrame([], "query_id long, vec_id long, score long")
    for row in chosen.groupBy("length").count().orderBy("length").collect():
        blocks = math.ceil(1.2 * row["count"] / BLOCK)
        for i in range(blocks):
            block = chosen.where((F.col("length") == row["length"]) & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == i)).collect()
            if block:
                ids = np.array([r["vec_id"] for r in block], dtype=np.int64)
                values = np.floor(SCALE * np.array([r["embedding"] for r in block], dtype=np.float64))
                kept = _search_block(vectors, ids, values, SCALE * reach + 1, k)
                found = found.union(write_table(kept, "search-block"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
