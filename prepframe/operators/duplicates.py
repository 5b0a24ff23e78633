"""Rows that repeat another row in every column but their identifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from prepframe.context import write_table


def _row_digest(df: DataFrame, cols: list[str]) -> Column:
    """SHA-256 of the columns' values, texts with their length, so that only equal rows share it."""
    parts = []
    for c in cols:
        kind = df.schema[c].dataType
        name, value = kind.typeName(), F.col(c)
        if name in ("double", "float"):
            value = value + F.lit(0.0).cast(kind)  # -0.0 becomes 0.0
        text = F.to_json(F.struct(value)) if name in ("array", "struct", "map") else value.cast("string")
        if isinstance(kind, NumericType):
            parts.append(F.coalesce(text, F.lit("null")))
        else:
            parts.append(F.concat_ws(":", F.octet_length(text), text))  # null leaves it empty
    return F.unhex(F.sha2(F.concat_ws(",", *parts).cast("binary"), 256))


def repeated_rows(df: DataFrame, key: str) -> DataFrame:
    """(key, first, n) of every row that has an equal one: the group's lowest key and its size.

    Nulls equal each other, NaN equals NaN and 0.0 equals -0.0; text compares exactly.  Only a digest of each row
    is written, grouped and joined, so the memory of a task doesn't depend on the width of the table.  Groups are counted
    with partial sums and joined back to the rows, so a group of any size can be split over tasks.
    """
    rows = write_table(df.select(key, _row_digest(df, [c for c in df.columns if c != key]).alias("_row")), "row-digests")
    groups = rows.groupBy("_row").agg(F.min(key).alias("first"), F.count("*").alias("n")).where("n > 1")
    return rows.join(groups, "_row").select(key, "first", "n")
