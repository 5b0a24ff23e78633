"""Fitted statistics and rules applied to the rows of a stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepframe.operators.rules import rule_flag_columns


def stream_table(spark: SparkSession, path: str, like: DataFrame, files_per_batch: int = 1) -> DataFrame:
    """A stream of the Parquet files arriving under ``path``, with the schema of ``like``."""
    return (spark.readStream.schema(like.schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(path))


def apply_fills(stream: DataFrame, fitted: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill nulls of ``cols`` from a one-row table of fitted values (e.g. column medians or modes).

    ``fitted`` holds one column per filled column, named alike; it is a small
    static table broadcast to every micro-batch.
    """
    cols = list(cols)
    stats = F.broadcast(fitted.select(*[F.col(c).alias(f"_fit_{c}") for c in cols]))
    joined = stream.crossJoin(stats)
    return joined.withColumns({c: F.coalesce(F.col(c), F.col(f"_fit_{c}").cast(stream.schema[c].dataType))
                               for c in cols}).drop(*[f"_fit_{c}" for c in cols])


def apply_clamps(stream: DataFrame, bounds: DataFrame, name: str = "column_name") -> DataFrame:
    """Clamp each column to fitted (lower, upper) bounds, one bounds row per column; nulls stay null."""
    rows = bounds.select(name, "lower", "upper").collect()
    out = stream
    for r in rows:
        c = r[name]
        x = F.col(c)
        out = out.withColumn(c, F.when(x.isNull(), x).otherwise(
            F.least(F.greatest(x, F.lit(r["lower"])), F.lit(r["upper"]))))
    return out


def rule_flags(stream: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Every row of a stream with its rule flags and ``n_violated``, as the batch check computes them."""
    return stream.select("*", *rule_flag_columns(rules))
