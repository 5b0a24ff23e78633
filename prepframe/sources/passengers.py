"""The passenger list: declared raw schema and the typed, cleaned form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

from prepframe.functions.columns import blank_to_null, parse_decimal_comma, parse_number, trim_ws
from prepframe.sources.tables import read_table

# Raw passenger list as delivered: numbers that arrive as text (age, fare) stay text.
PASSENGER_RAW_SCHEMA = StructType([
    StructField("row_id", LongType(), False),
    StructField("pclass", IntegerType()),
    StructField("survived", IntegerType()),
    StructField("name", StringType()),
    StructField("sex", StringType()),
    StructField("age", StringType()),
    StructField("sibsp", IntegerType()),
    StructField("parch", IntegerType()),
    StructField("ticket", StringType()),
    StructField("fare", StringType()),
    StructField("cabin", StringType()),
    StructField("embarked", StringType()),
    StructField("boat", StringType()),
    StructField("body", DoubleType()),
    StructField("home_dest", StringType()),
])


def read_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw passenger list, read with its declared schema (extra columns are ignored)."""
    return read_table(spark, base_dir, "passenger_list", PASSENGER_RAW_SCHEMA)


def clean_passengers(raw: DataFrame) -> DataFrame:
    """Typed passenger columns: numbers parsed from text, blanks as missing.

    * ``sex`` and ``embarked`` are trimmed; empty text becomes null; case is kept.
    * ``age`` is the trimmed text read as a number; ``NA`` or any other text is null.
    * ``fare`` has a decimal comma: trimmed, every comma turned into a point, read
      as a number (``1.234,5`` is not a number and becomes null).
    * The leaky (``boat``), sparse (``body``, ``cabin``, ``home_dest``) and
      free-text (``name``, ``ticket``) columns are dropped.

    No row is dropped, so repeated entries stay under their own ``row_id``.
    """
    return raw.select(
        "row_id",
        F.col("pclass").cast(IntegerType()).alias("pclass"),
        F.col("survived").cast(IntegerType()).alias("survived"),
        blank_to_null("sex").alias("sex"),
        parse_number("age").alias("age"),
        F.col("sibsp").cast(IntegerType()).alias("sibsp"),
        F.col("parch").cast(IntegerType()).alias("parch"),
        parse_decimal_comma("fare").alias("fare"),
        blank_to_null("embarked").alias("embarked"),
    )


def trimmed(c: str):
    """Trimmed text of a column, empty kept (for reports that count blanks)."""
    return trim_ws(c)
