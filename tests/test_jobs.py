"""The whole jobs and the steps they share."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from tables import ODD, SMALL
from prepframe.plans import house


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_comparable_sales_match_comparing_every_pair(spark, folder):
    sales = pd.read_parquet(f"{folder}/house_sales.parquet").sort_values("id").reset_index(drop=True)
    levels = pd.read_parquet(f"{folder}/level_orders.parquet").query("scale == 'quality'").set_index("level").position
    district, texts, numbers = sales.neighborhood.fillna("(none)"), [], []
    for c in sales.columns.drop(["id", "sale_price"]):
        text = c == "ms_subclass" or not pd.api.types.is_numeric_dtype(sales[c])
        if text and c.endswith(("_qual", "_cond", "_qc", "_qu")):
            numbers.append(sales[c].fillna("None").map(levels).astype(float))
        elif text:
            texts.append(pd.factorize(sales[c].astype(object).where(sales[c].notna(), "None").astype(str))[0])
        else:
            numbers.append(sales[c].astype(float).replace([np.inf, -np.inf], np.nan))
    x, t = np.array(numbers), np.array(texts)
    span = np.nanmax(x, axis=1) - np.nanmin(x, axis=1)
    x = x / np.where(span > 0, span, 1)[:, None]
    year, price, want = sales.yr_sold, sales.sale_price, []
    for i in np.flatnonzero(year == year.max()):
        at = np.flatnonzero((year < year.max()) & (district == district[i]) & np.isfinite(price) & (price > 0))
        gaps = np.abs(x[:, at] - x[:, [i]])
        far = np.round((np.nansum(gaps, axis=0) + (t[:, at] != t[:, [i]]).sum(axis=0)) / (len(t) + (~np.isnan(gaps)).sum(axis=0)), 9)
        want += [(sales.id[i], n + 1, sales.id[at[j]], far[j], price[at[j]]) for n, j in enumerate(np.lexsort((at, far))[:5])]
    got = house.house_comparable_sales(spark, folder)
    assert got.columns == ["id", "rank", "comp_id", "distance", "comp_price"]
    assert sorted(map(tuple, got.collect())) == sorted(want) and want
