"""The corpus operators applied to the tables of a folder, each to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepframe.llm import (exact_dedup, mixing, periodic, pieces, quality, repeats, sharding, simhash, token_counts, top_k,
                           toxicity, url_filter)


def _read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def documents_sharded(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal size."""
    return sharding.shard_documents(_read(spark, base_dir, "documents"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and the site rule that decided."""
    return url_filter.judge_urls(_read(spark, base_dir, "pages"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's fingerprint and group of near duplicates."""
    return simhash.near_duplicates(_read(spark, base_dir, "documents"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    vectors = _read(spark, base_dir, "embeddings")
    return top_k.top_products(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def documents_mixed(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix takes of each document, and its source's target."""
    mixed = mixing.mix_sources(_read(spark, base_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def exact_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's group of identical texts and whether it is the one that stays."""
    return exact_dedup.exact_duplicates(_read(spark, base_dir, "documents"))


def _unless(divisor: int, held_out: int) -> tuple:
    """(whether a document is held out, its remainder): a fixed split of documents by a checksum of their ids."""
    rest = F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor
    return (rest == held_out).alias("held_out"), rest != held_out


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of two thirds of them."""
    docs, (held_out, learned) = _read(spark, base_dir, "documents"), _unless(3, 1)
    model = quality.fit_quality(docs, _read(spark, base_dir, "labels").where(learned))
    return quality.score_quality(docs, model).select("doc_id", held_out, "score", "predicted")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document with its offending sentences, learned from the labels of four fifths of them."""
    docs, (held_out, learned) = _read(spark, base_dir, "documents"), _unless(5, 0)
    model = toxicity.fit_toxicity(docs, _read(spark, base_dir, "labels").where(learned))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out, "score", "predicted", "worst")


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document as ids of the vocabulary's pieces, and whether they decode to the same text."""
    return pieces.encode_documents(_read(spark, base_dir, "documents"), pieces.load_pieces(vocabulary()))


def vocabulary() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that earlier text has."""
    return repeats.remove_repeats(_read(spark, base_dir, "documents"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document under a byte-level vocabulary, and whether they exceed a context of 1,024."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(_read(spark, base_dir, "documents"), token_counts.load_vocabulary(path), limit=1024)


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: its number of periodic runs, the run that repeats its period most often, and digests.

    Of runs that repeat equally often the first, then the one of the shortest period counts.  ``runs_sha256``
    covers all runs as lines of start, length and period, ``collapsed_sha256`` the text without repetitions.
    """
    found = periodic.collapse_runs(docs)
    longer = lambda one, two: one["length"] * two["period"] > two["length"] * one["period"]
    nothing = F.lit(None).cast("struct<start: long, length: long, period: long>")
    best = F.aggregate("runs", nothing, lambda top, run: F.when(top.isNull() | longer(run, top), run).otherwise(top))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return (found.withColumn("best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("best.length * 1000 DIV best.period").alias("exponent_milli"),
                    digest(F.concat_ws("", lines)).alias("runs_sha256"), digest(F.col("collapsed")).alias("collapsed_sha256")))
