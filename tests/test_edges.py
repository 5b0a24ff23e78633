"""Rank-based operators over many buckets, and operators on constant, equal and missing rows."""

from __future__ import annotations

import random
from contextlib import contextmanager

import pytest

from prepframe.operators import aggregate
from prepframe.sources.tables import read_delimited


@contextmanager
def settings(spark, **values):
    names = {f"prepframe.{k}": str(v) for k, v in values.items()}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name in names:
        spark.conf.unset(name)


@pytest.fixture(scope="module")
def constant(spark):
    return spark.createDataFrame([(i, 0.1, float(i), "g") for i in range(7)], "id long, same double, x double, g string")


def test_zeros_of_both_signs_are_one_value(spark):
    df = spark.createDataFrame([(0.0, "a"), (-0.0, "b"), (1.0, "b")], "x double, t string")
    assert {r["column_name"]: r["n_distinct"] for r in aggregate.distinct_counts(df, ["x", "t"]).collect()} == {"x": 2, "t": 2}
    assert {r["column_name"]: r["top_count"] for r in aggregate.dominant_share(df, ["x", "t"]).collect()} == {"x": 2, "t": 2}


def test_delimited_text_reads_back(spark, tmp_path):
    rows = [(1, "7,25", "Ä b"), (2, None, " x"), (3, "0,5", None)]
    df = spark.createDataFrame(rows, "row_id long, fare string, name string")
    df.write.option("header", True).option("sep", ";").option("nullValue", "NA").option("ignoreLeadingWhiteSpace", False).csv(f"{tmp_path}/list")
    assert sorted(map(tuple, read_delimited(spark, f"{tmp_path}/list", schema=df.schema).collect())) == rows


def test_delimited_text_keeps_every_character(spark, tmp_path):
    # Made-up texts with the characters that delimited text gives a meaning.
    texts = ["a;b", 'say "hi"', "back\\slash\\", "line\nbreak", "cr\r\nlf", "\r", " outer ", "", '"', '\\"', "\t", None]
    rows = list(enumerate(texts))
    df = spark.createDataFrame(rows, "id long, name string")
    (df.write.option("header", True).option("sep", ";").option("nullValue", "NA").option("quoteAll", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{tmp_path}/list"))
    assert sorted(map(tuple, read_delimited(spark, f"{tmp_path}/list", schema=df.schema).collect())) == rows
