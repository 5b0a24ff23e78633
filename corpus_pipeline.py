"""From raw documents to encoded training text, in stages that are each written before the next begins.

    python corpus_pipeline.py FOLDER

reads ``documents.parquet`` and ``labels.parquet`` of the folder.  ``spark.checkpoint.dir`` names the shared
folder for the stages' results, TOKENIZER_DIR the folder of the vocabulary.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from prepframe.context import write_table
from prepframe.llm import exact_dedup, mixing, pieces, quality, simhash
from prepframe.llm.queries import vocabulary


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labelled ones."""
    return quality.keep_quality(docs, quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources meet their target weights."""
    return mixing.emit_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as ids of the vocabulary's pieces."""
    return pieces.encode_documents(docs, pieces.load_pieces(vocabulary()))


STAGES = [("keep_quality", keep_quality), ("drop_copies", drop_copies), ("drop_near_copies", drop_near_copies), ("mix", mix), ("encode", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; the result of the last is returned."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).show()
