"""Trends, odds, densities and price predictions, compared with direct computations on the irregular tables."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from tables import ODD, to_pandas
from pyspark.sql import functions as F

from prepframe.operators.regression import logistic_odds
from prepframe.plans import house, passenger


@pytest.fixture(scope="module")
def sales():
    return pd.read_parquet(os.path.join(ODD, "house_sales.parquet"))


def passengers() -> pd.DataFrame:
    df = pd.read_parquet(os.path.join(ODD, "passenger_list.parquet"))
    df["age"] = pd.to_numeric(df["age"].str.strip(), errors="coerce")
    df["fare"] = pd.to_numeric(df["fare"].str.strip().str.replace(",", "."), errors="coerce")
    df["sex"] = df["sex"].str.strip().str.lower()
    return df


def check_band(got: pd.DataFrame, sales: pd.DataFrame) -> None:
    """Every fit has a row of weights over all sales, as the definition says."""
    d = sales.dropna(subset=["yr_sold", "year_built", "sale_price"])
    x, y = (d["yr_sold"] - d["year_built"]).to_numpy(float), d["sale_price"].to_numpy(float)
    n = len(x)

    def weights(g):
        far = np.abs(x - g)
        h = np.sort(far)[int(0.75 * n) - 1]
        w = np.where(far < h, (1 - (far / h)**3)**3, 0)
        design = np.stack([np.ones(n), x - g, (x - g)**2])
        return w * (np.linalg.inv((design * w) @ design.T) @ design)[0]

    own = {g: weights(g) for g in np.unique(x)}
    fit, norm = {g: w @ y for g, w in own.items()}, {g: w @ w for g, w in own.items()}
    trace = sum(own[g][np.flatnonzero(x == g)].sum() for g in own)
    free = n - 2 * trace + sum(norm[g] for g in x)
    s = np.sqrt(sum((v - fit[g])**2 for g, v in zip(x, y)) / free)
    got = got.sort_values("point")
    grid = [weights(g) for g in np.linspace(x.min(), x.max(), 80)]
    np.testing.assert_allclose(got["fit"], [w @ y for w in grid], rtol=1e-8)
    np.testing.assert_allclose(got["upper"] - got["fit"], [1.959964 * s * np.sqrt(w @ w) for w in grid], rtol=1e-6)


def test_age_trend_and_band(spark, sales):
    check_band(to_pandas(house.house_age_trend_band(spark, ODD)), sales)


def check_odds(got: pd.DataFrame) -> None:
    """At the maximum the score is zero, and the interval follows from the information there."""
    d = passengers().dropna(subset=["survived", "age", "sibsp", "parch", "pclass", "sex"])
    d = d[d["sex"].isin(["male", "female"]) & d["pclass"].isin([1, 2, 3])]
    x = np.stack([np.ones(len(d)), d["pclass"] == 2, d["pclass"] == 3, d["sex"] == "male", d["age"], d["sibsp"] + d["parch"] + 1], 1).astype(float)
    b = np.zeros(6)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ b))
        information = (x * (p * (1 - p))[:, None]).T @ x
        b += np.linalg.solve(information, x.T @ ((d["survived"] == 1).to_numpy(float) - p))
    got = got.set_index("term").loc[["second_class", "third_class", "male", "age", "family_size"]]
    assert (got["n"] == len(d)).all()
    np.testing.assert_allclose(got["odds_ratio"], np.exp(b[1:]), rtol=1e-7)
    np.testing.assert_allclose(got["upper"], np.exp(b + 1.959964 * np.sqrt(np.diag(np.linalg.inv(information))))[1:], rtol=1e-7)


def test_survival_odds(spark):
    check_odds(to_pandas(passenger.passenger_survival_odds(spark, ODD)))


@pytest.mark.parametrize("rows", [[(0, 1.0), (0, 2.0), (1, 3.0), (1, 4.0)], [(0, 1.0), (1, 1.0)], []], ids=["separated", "constant", "empty"])
def test_odds_without_a_finite_maximum_are_null(spark, rows):
    df = spark.createDataFrame(rows, "y int, x double")
    assert [tuple(r) for r in logistic_odds(df, F.col("y"), {"x": F.col("x")}).collect()] == [("x", len(rows), None, None, None)]


def check_fares(got: pd.DataFrame) -> None:
    d = passengers().dropna(subset=["survived", "fare"])
    d = d[d["fare"] > 0]
    v = np.log10(d["fare"])
    grid = np.linspace(v.min(), v.max(), 512)
    for outcome, own in v.groupby(d["survived"]):
        q1, q3 = np.percentile(own, [25, 75])
        bw = 0.9 * min(own.std(), (q3 - q1) / 1.34) * len(own)**-0.2
        want = np.exp(-0.5 * ((grid[:, None] - own.to_numpy()) / bw)**2).sum(axis=1) / (len(own) * bw * np.sqrt(2 * np.pi))
        part = got[got["survived"] == outcome].sort_values("point")
        np.testing.assert_allclose(part["fare"], 10**grid, rtol=1e-9)
        np.testing.assert_allclose(part["density"], want, rtol=1e-7, atol=1e-300)


def test_fare_density_on_a_shared_grid(spark):
    check_fares(to_pandas(passenger.passenger_fare_density(spark, ODD)))


def check_prices(got: pd.DataFrame, sales: pd.DataFrame) -> None:
    last = sales["yr_sold"].max()
    earlier = sales[(sales["yr_sold"] < last) & (sales["sale_price"] > 0)]
    latest = sales[sales["yr_sold"] == last]
    assert sorted(got["id"]) == sorted(latest["id"])
    assert np.isfinite(got["predicted_price"]).all() and (got["predicted_price"] > 0).all()
    both = latest[latest["sale_price"] > 0].merge(got[["id", "predicted_price"]], on="id")
    guess = both["neighborhood"].map(earlier.groupby("neighborhood")["sale_price"].median()).fillna(earlier["sale_price"].median())
    error, plain = (np.abs(np.log(p) - np.log(both["sale_price"])).mean() for p in (both["predicted_price"], guess))
    assert error < 0.6 * plain


def test_predicted_prices_beat_the_district_median(spark, sales):
    check_prices(to_pandas(house.house_price_model(spark, ODD)), sales)
