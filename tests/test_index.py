"""The price index against a regression with a column for every neighborhood and year."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tables import ODD, SMALL

from prepframe.operators.index import period_index
from prepframe.plans import house


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_index_matches_the_full_regression(spark, folder):
    s = pd.read_parquet(f"{folder}/house_sales.parquet").replace([np.inf, -np.inf], np.nan)
    s = s[(s.sale_price > 0) & (s.gr_liv_area > 0)].dropna(subset=["yr_sold", "year_built", "overall_qual", "neighborhood"])
    dummies = pd.get_dummies(s[["neighborhood", "yr_sold"]].astype({"yr_sold": int}).astype(str), drop_first=True).astype(float)
    x = np.column_stack([np.ones(len(s)), np.log(s.gr_liv_area), s.overall_qual, s.yr_sold - s.year_built, dummies]).astype(float)
    y = np.log(s.sale_price.to_numpy(float))
    b, *_ = np.linalg.lstsq(x, y, rcond=None)
    error = np.sqrt(((y - x @ b) ** 2).sum() / (len(x) - x.shape[1]) * np.diag(np.linalg.inv(x.T @ x)))
    years = sorted(s.yr_sold.astype(int).unique())
    last = slice(-(len(years) - 1), None)
    rows = sorted(house.house_price_index(spark, folder).collect())
    assert [(r["yr_sold"], r["n"]) for r in rows] == [(y, int((s.yr_sold == y).sum())) for y in years]
    assert tuple(rows[0])[2:] == (100, 100, 100)
    for name, side in (("price_index", 0), ("lower", -1), ("upper", 1)):
        assert [r[name] for r in rows[1:]] == pytest.approx(100 * np.exp(b[last] + side * 1.959964 * error[last]), rel=1e-7)


def test_undetermined_years_are_null(spark):
    columns = "yr_sold int, year_built int, overall_qual int, neighborhood string, sale_price double, gr_liv_area double"
    rows = [(2006 + i % 2, 1990 + i, 5, "a", 100.0 + i, 50.0 + i * i) for i in range(9)]  # made-up sales of one quality
    df = spark.createDataFrame(rows, columns)
    controls = {"quality": F.col("overall_qual")}
    got = sorted(period_index(df, F.ln("sale_price"), "yr_sold", "neighborhood", controls).collect())
    assert tuple(got[0]) == (2006, 5, 100, 100, 100) and tuple(got[1]) == (2007, 4, None, None, None)
    assert period_index(df.limit(0), F.ln("sale_price"), "yr_sold", "neighborhood", controls).count() == 0
