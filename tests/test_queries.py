"""Queries whose results need a normal quantile or t tail, checked against NumPy on the smallest tables."""

from __future__ import annotations

import math
import os
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from tables import SMALL, to_pandas

from prepframe.functions.distributions import t_quantile_value
from prepframe.operators import charts
from prepframe.plans import house

PHI = NormalDist()


@pytest.fixture(scope="module")
def sales():
    return pd.read_parquet(os.path.join(SMALL, "house_sales.parquet"))


def test_qq_normal_points_and_line(spark, sales):
    got = to_pandas(house.house_qq_normal(spark, SMALL)).set_index("id").sort_index()
    d = sales[np.isfinite(sales["sale_price"])].sort_values(["sale_price", "id"])
    n = len(d)
    a = 3 / 8 if n <= 10 else 0.5
    theo = [PHI.inv_cdf((i - a) / (n + 1 - 2 * a)) for i in range(1, n + 1)]
    q1, q3 = np.percentile(d["sale_price"], [25, 75])
    b = (q3 - q1) / (PHI.inv_cdf(0.75) - PHI.inv_cdf(0.25))
    want = pd.DataFrame({"id": d["id"].to_numpy(), "sample": d["sale_price"].to_numpy(), "theoretical": theo})
    want["line"] = q1 - b * PHI.inv_cdf(0.25) + b * want["theoretical"]
    want = want.set_index("id").sort_index()
    assert len(got) == n
    np.testing.assert_allclose(got["sample"], want["sample"])
    np.testing.assert_allclose(got["theoretical"], want["theoretical"], atol=1e-9)
    np.testing.assert_allclose(got["line"], want["line"], rtol=1e-9)


def test_price_density_is_the_exact_gaussian_sum(spark, sales):
    got = to_pandas(house.house_price_density(spark, SMALL)).sort_values("point")
    x = sales["sale_price"][np.isfinite(sales["sale_price"])].to_numpy()
    n = len(x)
    q1, q3 = np.percentile(x, [25, 75])
    sd = x.std(ddof=1)
    iqr = q3 - q1
    bw = 0.9 * (min(sd, iqr / 1.34) if iqr > 0 else sd) * n ** -0.2
    grid = np.linspace(x.min() - 3 * bw, x.max() + 3 * bw, 512)
    dens = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / bw) ** 2).sum(axis=1) / (n * bw * math.sqrt(2 * math.pi))
    assert len(got) == 512
    assert got["bandwidth"].iloc[0] == pytest.approx(bw)
    np.testing.assert_allclose(got["x"], grid, rtol=1e-12)
    np.testing.assert_allclose(got["density"], dens, rtol=1e-9)


def test_six_values_bandwidth(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 2.0, 4.0, 9.0, 30.0]], "x double")
    assert charts.group_density(df, "x").first()["bandwidth"] == pytest.approx(2.698829, abs=1e-6)


def test_linear_trend_band(spark, sales):
    got = to_pandas(house.house_linear_trend(spark, SMALL)).sort_values("point")
    d = sales[np.isfinite(sales["gr_liv_area"]) & np.isfinite(sales["sale_price"])]
    x, y = d["gr_liv_area"].to_numpy(), d["sale_price"].to_numpy()
    n = len(x)
    slope, intercept = np.polyfit(x, y, 1)
    s = math.sqrt(((y - intercept - slope * x) ** 2).sum() / (n - 2))
    sxx = ((x - x.mean()) ** 2).sum()
    grid = x.min() + np.arange(80) * (x.max() - x.min()) / 79
    fit = intercept + slope * grid
    half = t_quantile_value(0.975, n - 2) * s * np.sqrt(1 / n + (grid - x.mean()) ** 2 / sxx)
    np.testing.assert_allclose(got["fit"], fit, rtol=1e-9)
    np.testing.assert_allclose(got["lower"], fit - half, rtol=1e-9)
    np.testing.assert_allclose(got["upper"], fit + half, rtol=1e-9)
    assert (got["n"] == n).all()


DOUBLES = ["lot_frontage", "lot_area", "mas_vnr_area", "bsmt_fin_sf_1", "bsmt_fin_sf_2", "bsmt_unf_sf",
           "total_bsmt_sf", "first_flr_sf", "second_flr_sf", "low_qual_fin_sf", "gr_liv_area", "garage_area",
           "wood_deck_sf", "open_porch_sf", "enclosed_porch", "three_ssn_porch", "screen_porch", "pool_area",
           "misc_val", "sale_price"]


def np_medcouple(x: np.ndarray) -> float:
    x = np.sort(x[np.isfinite(x)])
    m = np.median(x)
    up, lo = x[x > m], x[x < m]
    h = ((up[:, None] - m) - (m - lo[None, :])) / (up[:, None] - lo[None, :])
    t = int(np.sum(x == m))
    tied_a = -np.ones(t * len(lo))          # a = m > b gives -1
    tied_b = np.ones(t * len(up))           # a > m = b gives +1
    # Pairs where both sides equal the median: t zeros, and t(t-1)/2 each of -1 and +1.
    ties = np.concatenate([np.zeros(t), -np.ones(t * (t - 1) // 2), np.ones(t * (t - 1) // 2)])
    return float(np.median(np.concatenate([h.ravel(), tied_a, tied_b, ties])))


def adjusted(q1, q3, mc, scale):
    if mc >= 0:
        return q1 - 1.5 * math.exp(-4 * mc) * scale, q3 + 1.5 * math.exp(3 * mc) * scale
    return q1 - 1.5 * math.exp(-3 * mc) * scale, q3 + 1.5 * math.exp(4 * mc) * scale


def test_medcouple_and_adjusted_fences_on_sales(spark, sales):
    got = to_pandas(house.house_adjusted_fences(spark, SMALL)).set_index("column_name")
    assert set(got.index) == set(DOUBLES)
    for c in DOUBLES:
        x = sales[c].to_numpy(dtype=float)
        x = x[np.isfinite(x)]
        mc = np_medcouple(x)
        q1, q3 = np.percentile(x, [25, 75])
        lo, hi = adjusted(q1, q3, mc, q3 - q1)
        r = got.loc[c]
        assert r["mc"] == pytest.approx(mc, abs=1e-12), c
        assert (r["lower"], r["upper"]) == pytest.approx((lo, hi)), c
        assert (r["n_low"], r["n_high"]) == (int((x < lo).sum()), int((x > hi).sum())), c


def test_outliers_to_null_uses_hinges(spark, sales):
    got = to_pandas(house.house_outliers_to_null(spark, SMALL)).set_index("id").sort_index()
    src = sales.set_index("id").sort_index()
    for c in ["sale_price", "lot_area", "lot_frontage", "gr_liv_area", "total_bsmt_sf", "garage_area"]:
        x = np.sort(src[c][np.isfinite(src[c])].to_numpy())
        n = len(x)
        d = math.floor((n + 3) / 2) / 2
        lh = (x[math.floor(d) - 1] + x[math.ceil(d) - 1]) / 2
        uh = (x[math.floor(n + 1 - d) - 1] + x[math.ceil(n + 1 - d) - 1]) / 2
        lo, hi = adjusted(lh, uh, np_medcouple(x), uh - lh)
        v = src[c]
        want = v.where(~((v < lo) | (v > hi)))
        pd.testing.assert_series_equal(got[c], want, check_names=False)


def test_approx_fences_rank_bound(spark, sales):
    got = to_pandas(house.house_approx_fences(spark, SMALL)).set_index("column_name")
    for c in DOUBLES:
        x = np.sort(sales[c][np.isfinite(sales[c])].to_numpy())
        n = len(x)
        r = got.loc[c]
        assert r["n"] == n
        for q, p in ((r["q1"], 0.25), (r["q3"], 0.75)):
            ranks_lo = np.searchsorted(x, q, side="left") + 1
            ranks_hi = np.searchsorted(x, q, side="right")
            assert ranks_lo - 0.001 * n - 1 <= p * n <= ranks_hi + 0.001 * n + 1, c
        assert r["n_out"] == int(((x < r["lower"]) | (x > r["upper"])).sum())
