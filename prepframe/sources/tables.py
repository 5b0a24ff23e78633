"""Table readers.

Parquet tables are read as they are: column pruning and filter pushdown reach
the scan because every operator is built from DataFrame expressions.  Text
files are parsed with Spark's CSV functions; the literal ``NA`` is a missing value,
as in the exports these jobs were written for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from prepframe.sources.quoted import quoted_records


def read_table(spark: SparkSession, base_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Parquet table ``name`` stored as ``{base_dir}/{name}.parquet``, with its own schema or a declared one."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Comma-separated text with a header; ``NA`` is missing.

    Without a schema the types are inferred, which costs an extra pass by one
    task per file; pass a schema for large inputs.
    """
    return _parsed(spark, path, ",", schema or _whole_files(spark, ",").option("inferSchema", True).csv(path).schema)


def read_delimited(spark: SparkSession, path: str, sep: str = ";",
                   schema: StructType | None = None) -> DataFrame:
    """Delimited text with a header, every field as text unless a schema says otherwise.

    Fields written with a decimal comma stay text here; ``parse_decimal_comma``
    turns them into numbers.
    """
    return _parsed(spark, path, sep, schema or _whole_files(spark, sep).csv(path).schema)


#: Quotes inside a field are doubled, and fields keep line breaks and outer white space.
QUOTED_TEXT = {"nullValue": "NA", "escape": '"', "multiLine": "true", "lineSep": "\n"}


def _whole_files(spark: SparkSession, sep: str) -> DataFrameReader:
    """Reader that finds out the columns; it gives each file to one task."""
    return spark.read.options(header=True, sep=sep, **QUOTED_TEXT)


def _parsed(spark: SparkSession, path: str, sep: str, schema: StructType) -> DataFrame:
    """The records of quoted text as typed columns, in the order of ``schema``; large files are read by many tasks."""
    columns = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in schema)
    return quoted_records(spark, path, sep).select(F.from_csv("record", columns, {"sep": sep, **QUOTED_TEXT}).alias("_r")).select("_r.*")
