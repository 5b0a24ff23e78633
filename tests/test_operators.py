"""Operators on small tables built here, each checked against a direct NumPy or pandas computation.

Every row is made up for the tests (random or hand-written values, including the passenger-like and
sale-like rows); the tables hold ties, nulls, NaN and values equal to the median on purpose.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from tables import to_pandas
from pyspark.sql import functions as F

from prepframe.functions.distributions import chi2_sf_value, normal_cdf, normal_quantile, t_quantile_value
from prepframe.operators import  charts, outliers, ranks, trends


def _frame(spark, cols: dict, schema: str):
    rows = list(zip(*cols.values()))
    return spark.createDataFrame(rows, schema)


def brute_medcouple(x) -> float:
    x = np.sort(np.asarray([v for v in x if v is not None and np.isfinite(v)], dtype=float))
    m = np.median(x)
    up, lo = x[x >= m], x[x <= m]
    h = []
    for i, a in enumerate(up):
        for j, b in enumerate(lo):
            if a == m and b == m:
                continue
            h.append(((a - m) - (m - b)) / ((a - m) + (m - b)))
    t = int(np.sum(x == m))
    # Pairs where both sides equal the median: t zeros, and t(t-1)/2 each of -1 and +1.
    h += [0.0] * t + [-1.0] * (t * (t - 1) // 2) + [1.0] * (t * (t - 1) // 2)
    return float(np.median(h))


@pytest.fixture(scope="module")
def mixed(spark):
    rng = np.random.default_rng(7)
    n = 300
    a = np.round(rng.lognormal(3, 1, n), 1)
    a[rng.random(n) < 0.1] = np.nan
    a[:20] = np.median(a[~np.isnan(a)])
    b = np.round(a * 0.5 + rng.normal(0, 5, n), 0)
    b[rng.random(n) < 0.15] = np.nan
    c = rng.integers(0, 5, n).astype(float)
    data = {"id": list(range(n)),
            "a": [None if np.isnan(v) else float(v) for v in a],
            "b": [None if np.isnan(v) else float(v) for v in b],
            "c": [float(v) for v in c]}
    return data, _frame(spark, data, "id long, a double, b double, c double").repartition(3)


def test_midranks_average_ties_and_skip_missing(spark, mixed):
    data, df = mixed
    got = {r["id"]: r["rank"] for r in ranks.midranks(df, "a", "id").collect()}
    want = pd.Series(data["a"], dtype="float64").rank(method="average")
    for i, w in enumerate(want):
        assert (got[i] is None) if math.isnan(w) else got[i] == pytest.approx(w)


def test_midranks_stable_across_partitionings(spark, mixed):
    _, df = mixed
    a = sorted(map(tuple, ranks.midranks(df, "b", "id").collect()), key=lambda r: r[0])
    b = sorted(map(tuple, ranks.midranks(df.repartition(7, "b"), "b", "id").collect()), key=lambda r: r[0])
    assert a == b


def test_tukey_fences_use_type7_quantiles(spark, mixed):
    data, df = mixed
    got = {r["column_name"]: r for r in outliers.tukey_fences(df, ["a", "b"]).collect()}
    for col in ("a", "b"):
        x = np.array([v for v in data[col] if v is not None])
        q1, q3 = np.percentile(x, [25, 75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        r = got[col]
        assert (r["q1"], r["q3"]) == pytest.approx((q1, q3))
        assert r["n_out"] == int(np.sum((x < lo) | (x > hi)))


def test_adjusted_fences_follow_the_skew_rule(spark, mixed):
    data, df = mixed
    for r in outliers.adjusted_fences(df, ["a", "b"]).collect():
        q1, q3, mc = r["q1"], r["q3"], r["mc"]
        iqr = q3 - q1
        if mc >= 0:
            lo, hi = q1 - 1.5 * math.exp(-4 * mc) * iqr, q3 + 1.5 * math.exp(3 * mc) * iqr
        else:
            lo, hi = q1 - 1.5 * math.exp(-3 * mc) * iqr, q3 + 1.5 * math.exp(4 * mc) * iqr
        assert (r["lower"], r["upper"]) == pytest.approx((lo, hi))
        x = np.array([v for v in data[r["column_name"]] if v is not None])
        assert r["n_low"] == int(np.sum(x < lo)) and r["n_high"] == int(np.sum(x > hi))


def test_winsorize_clamps_keeps_nulls_and_order(spark, mixed):
    data, df = mixed
    out = {r["id"]: r["a"] for r in outliers.winsorize(df, ["a"], 0.05, 0.95).collect()}
    x = np.array([v for v in data["a"] if v is not None])
    lo, hi = np.percentile(x, [5, 95])
    for i, v in enumerate(data["a"]):
        if v is None:
            assert out[i] is None
        else:
            assert out[i] == pytest.approx(min(max(v, lo), hi))


def test_box_stats_whiskers_are_data_points(spark, mixed):
    data, df = mixed
    r = charts.box_stats(df, "a").first()
    x = np.array([v for v in data["a"] if v is not None])
    q1, med, q3 = np.percentile(x, [25, 50, 75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert (r["q1"], r["median"], r["q3"]) == pytest.approx((q1, med, q3))
    assert r["lower_whisker"] == x[x >= lo].min() and r["upper_whisker"] == x[x <= hi].max()
    assert r["n_out"] == int(np.sum((x < lo) | (x > hi)))


def test_histogram_counts_every_value_once(spark, mixed):
    data, df = mixed
    h = to_pandas(charts.histogram(df, "a", 12))
    x = np.array([v for v in data["a"] if v is not None])
    assert h["count"].sum() == len(x)
    width = h["upper"].iloc[0] - h["lower"].iloc[0]
    assert (h["density"] * width).sum() == pytest.approx(1.0)


def test_linear_fit_matches_polyfit(spark, mixed):
    data, df = mixed
    r = trends.fit_lines(df, "a", "b").first()
    pdf = pd.DataFrame(data).dropna(subset=["a", "b"])
    slope, intercept = np.polyfit(pdf["a"], pdf["b"], 1)
    assert (r["slope"], r["intercept"]) == pytest.approx((slope, intercept))


def brute_loess(x, y, x0, span):
    n = len(x)
    q = max(int(math.floor(span * n)), 3)
    d = np.abs(x - x0)
    dmax = np.sort(d)[q - 1]
    w = np.where(d < dmax, (1 - (d / dmax) ** 3) ** 3, 0.0)
    t = (x - x0) / dmax
    X = np.column_stack([np.ones(n), t, t * t])
    beta = np.linalg.solve(X.T @ (w[:, None] * X), X.T @ (w * y))
    return beta[0]


def test_loess_matches_direct_weighted_fit(spark):
    rng = np.random.default_rng(3)
    x = np.round(rng.uniform(0, 100, 200), 0)
    y = np.sin(x / 15) * 10 + rng.normal(0, 1, 200)
    df = _frame(spark, {"x": x.tolist(), "y": y.tolist()}, "x double, y double")
    got = to_pandas(trends.loess_trend(df, "x", "y", span=0.75, points=9)).sort_values("point")
    for _, r in got.iterrows():
        assert r["fit"] == pytest.approx(brute_loess(x, y, r["x"], 0.75), rel=1e-7, abs=1e-7)


def test_tail_probabilities_match_published_tables():
    assert chi2_sf_value(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-10)
    assert chi2_sf_value(11.070497693516351, 5) == pytest.approx(0.05, abs=1e-10)
    assert t_quantile_value(0.975, 10) == pytest.approx(2.228138851986274, abs=1e-9)
    assert t_quantile_value(0.975, 1000) == pytest.approx(1.962339, abs=1e-6)


def test_normal_columns_match_erf(spark):
    zs = [-6.0, -1.96, -0.5, 0.0, 0.3, 1.0, 2.5, 8.0]
    df = spark.createDataFrame([(z,) for z in zs], "z double")
    got = df.select("z", normal_cdf("z").alias("p")).withColumn("back", normal_quantile("p")).collect()
    for r in got:
        assert r["p"] == pytest.approx(0.5 * (1 + math.erf(r["z"] / math.sqrt(2))), abs=1e-14)
        if 1e-12 < r["p"] < 1 - 1e-12:
            assert r["back"] == pytest.approx(r["z"], abs=1e-8)


def brute_gower(df, key, target, numeric, nominal, k):
    rng = {c: df[c].max() - df[c].min() for c in numeric}
    donors, recips = df[df[target].notna()], df[df[target].isna()]
    out = {}
    for _, r in recips.iterrows():
        dists = []
        for _, d in donors.iterrows():
            s, m = 0.0, 0
            for c in numeric:
                if pd.notna(r[c]) and pd.notna(d[c]):
                    s += abs(r[c] - d[c]) / rng[c] if rng[c] > 0 else 0.0
                    m += 1
            for c in nominal:
                if pd.notna(r[c]) and pd.notna(d[c]):
                    s += float(r[c] != d[c])
                    m += 1
            if m:
                dists.append((s / m, d[key], d[target]))
        dists.sort(key=lambda t: (t[0], t[1]))
        out[r[key]] = dists[:k]
    return out


SIX = [1.0, 2.0, 2.0, 4.0, 9.0, 30.0]


@pytest.fixture(scope="module")
def six(spark):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(SIX)], "id long, x double")


def test_six_values_adjusted_fences(six):
    r = outliers.adjusted_fences(six, ["x"]).first()
    assert (r["lower"], r["upper"]) == pytest.approx((1.504644, 81.267399), abs=1e-6)
    assert (r["n_low"], r["n_high"]) == (1, 0)


def test_six_values_winsorized(six):
    got = [r["x"] for r in outliers.winsorize(six, ["x"], 0.01, 0.99).orderBy("id").collect()]
    assert got == pytest.approx([1.05, 2.0, 2.0, 4.0, 9.0, 28.95])


def test_six_values_midranks(six):
    got = [r["rank"] for r in ranks.midranks(six, "x", "id").orderBy("id").collect()]
    assert got == [1.0, 2.5, 2.5, 4.0, 5.0, 6.0]


def test_six_values_shape_and_quartiles(six):
    r = outliers.outlier_report(six, ["x"]).first()
    assert r["q3"] == pytest.approx(7.75)
    assert r["skewness"] == pytest.approx(1.549, abs=1e-3)


def test_hinges_differ_from_quartiles(spark):
    # n = 6: d = floor(9 / 2) / 2 = 2, hinges are the 2nd and 5th order statistics.
    df = spark.createDataFrame([(i + 1, v) for i, v in enumerate(SIX)], "id long, x double")
    r = outliers.hinges(outliers.rank_table(df, ["x"])).first()
    assert (r["hinge_lo"], r["hinge_hi"]) == (2.0, 9.0)


def test_six_values_boxcox_best_lambda(six):
    from prepframe.operators import features

    best = features.boxcox_profile(six, "x").where("best").collect()
    assert len(best) == 1 and best[0]["lambda"] == pytest.approx(-0.3)
