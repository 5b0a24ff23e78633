"""Joins to one row per key, with keys that hold most of the rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from prepframe.operators import joins


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
@pytest.mark.parametrize("how", ["left", "inner"])
def test_common_missing_and_null_keys(spark, broadcast_rows, how):
    keys = ["hot"] * 5000 + [None] * 50 + ["lost"] * 60 + [f"k{i % 7}" for i in range(70)] + ["rare", "rare lost"]
    rows = spark.createDataFrame([(i, k, i % 2) for i, k in enumerate(keys)], "id long, k string, side int")
    table = [(k, s, f"{k}{s}") for k in ["hot", None, "rare", *[f"k{i}" for i in range(7)]] for s in (0, 1)]
    spark.conf.set("prepframe.broadcastRows", str(broadcast_rows))
    got = joins.join_per_key(rows, spark.createDataFrame(table, "k string, side int, label string"), ["k", "side"], how)
    spark.conf.unset("prepframe.broadcastRows")
    assert got.columns == ["id", "k", "side", "label"]
    labels = {(k, s): label for k, s, label in table}
    want = {(i, k, i % 2, labels.get((k, i % 2))) for i, k in enumerate(keys)}
    assert set(map(tuple, got.collect())) == {r for r in want if how == "left" or r[3]} and got.count() == len(want if how == "left" else [r for r in want if r[3]])


def test_a_key_in_most_rows_fills_no_shuffle_task(spark):
    spark.conf.set("prepframe.broadcastRows", "0")
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id")).alias("k"))
    table = spark.range(20_000).select(F.col("id").alias("k"), (F.col("id") * 2).alias("twice"))
    got = joins.join_per_key(rows, table, ["k"])
    spark.conf.unset("prepframe.broadcastRows")
    assert got.where("twice <=> 2 * k").count() == 20_000
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("strategy=broadcast") == 2  # both sides of the split read the common keys from a broadcast
