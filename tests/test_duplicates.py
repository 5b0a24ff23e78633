"""Repeated rows: what counts as equal, and what is shuffled to find them."""

from __future__ import annotations

from pyspark.sql import functions as F

from prepframe.operators.duplicates import repeated_rows


def test_only_equal_rows_count_as_repeated(spark):
    nan = float("nan")
    rows = [(1, "a", "b", 0.0), (2, "a", "b", -0.0), (3, "ab", "", 0.0), (4, "", "ab", 0.0), (5, None, "x", nan), (6, None, "x", nan),
            (7, "", "x", nan), (8, "-", None, None), (9, None, "-", None), (10, "1:a", None, 1.0), (11, "1", ":a", 1.0)]
    found = repeated_rows(spark.createDataFrame(rows, "id long, s string, t string, x double"), "id")
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2), (2, 1, 2), (5, 5, 2), (6, 5, 2)]


def test_wide_rows_are_not_shuffled_whole(spark, capsys):
    df = spark.range(100).select("id", *[(F.col("id") + i).cast("string").alias(f"c{i}") for i in range(50)])
    repeated_rows(df, "id").explain("extended")
    plan = capsys.readouterr().out
    assert "Join" in plan and "c49" not in plan
