"""Local trends and rank correlations against direct computations, over values that fill many blocks of ranks."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from prepframe.operators import trends


@pytest.fixture
def small_blocks(spark):
    """Ranks in blocks of 50 rows, so that a few hundred rows need several."""
    spark.conf.set("prepframe.rowsPerBucket", "50")
    yield
    spark.conf.unset("prepframe.rowsPerBucket")


def direct_fit(x, y, at, span):
    q = max(int(span * len(x)), 3)
    reach = np.sort(np.abs(x - at))[q - 1]
    near = np.abs(x - at) < reach
    if len(np.unique(x[near])) < 3:
        return None
    t = (x[near] - at) / reach
    w = np.sqrt((1 - np.abs(t)**3)**3)
    return np.linalg.lstsq(np.vander(t, 3, increasing=True) * w[:, None], y[near] * w, rcond=None)[0][0]


def test_local_trend_with_hot_values_and_null_groups(spark, small_blocks):
    rng = np.random.default_rng(5)
    x = np.concatenate([np.full(180, 7.0), rng.exponential(20, 420)])
    frame = pd.DataFrame({"g": rng.choice(["a", "b", None], 600, p=[0.7, 0.2, 0.1]), "x": x, "y": np.log1p(x) + rng.normal(0, 0.1, 600)})
    df = spark.createDataFrame(frame.astype(object).where(frame.notna(), None).values.tolist(), "g string, x double, y double")
    got = trends.loess_trend(df, "x", "y", ["g"], span=0.4, points=11).collect()
    assert len(got) == 33 and {r["g"] for r in got} == {"a", "b", None}
    for r in got:
        own = frame[frame.g.isna() if r["g"] is None else frame.g == r["g"]]
        want = direct_fit(own.x.to_numpy(), own.y.to_numpy(), r["x"], 0.4)
        assert r["fit"] is None if want is None else r["fit"] == pytest.approx(want, rel=1e-6)


def test_local_trend_is_null_where_one_value_fills_the_neighbourhood(spark):
    df = spark.createDataFrame([(1.0, float(i)) for i in range(9)] + [(2.0, 5.0), (3.0, 6.0)], "x double, y double")
    got = {r["point"]: r["fit"] for r in trends.loess_trend(df, "x", "y", points=3).collect()}
    assert set(got) == {1, 2, 3} and got[1] is None
    assert trends.loess_trend(df.where("x > 1"), "x", "y").count() == 0


def test_local_trend_over_a_million_distinct_values(spark):
    df = spark.range(1_000_000).select((F.col("id") / 1000).alias("x"), F.sin(F.col("id") / 200_000).alias("y"))
    got = {r["point"]: r for r in trends.loess_trend(df, "x", "y", span=0.2, points=5).collect()}
    x = np.arange(1_000_000) / 1000
    assert got[3]["fit"] == pytest.approx(direct_fit(x, np.sin(x / 200), got[3]["x"], 0.2), rel=1e-7)
