"""The shapes of columns against counting them in pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from tables import ODD, SMALL
from prepframe.plans import house


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_shapes_match_counts(spark, folder):
    sales = pd.read_parquet(f"{folder}/house_sales.parquet")
    got = {r["column_name"]: r for r in house.house_column_shapes(spark, folder).collect()}
    assert set(got) == set(sales.columns) - {"id"}
    for c, r in got.items():
        if pd.api.types.is_numeric_dtype(sales[c]) and c != "ms_subclass":
            x = sales[c].astype(float).replace([np.inf, -np.inf], np.nan).dropna()
            edges = [x.min() + k * ((x.max() - x.min()) / 8) for k in range(1, 8)]
            want = np.bincount(np.searchsorted(edges, x), minlength=8).tolist() if x.min() < x.max() else [len(x)]
            assert (r["n"], r["low"], r["high"], r["histogram"], r["top_levels"], r["top_counts"]) == (len(x), x.min(), x.max(), want, None, None), c
        else:
            counts = sales[c].dropna().map(lambda v: v if isinstance(v, str) else str(int(v))).value_counts()
            top = sorted(counts.items(), key=lambda p: (-p[1], p[0].encode()))[:4]
            assert (r["n"], r["histogram"], r["top_levels"], r["top_counts"]) == (counts.sum(), None, [k for k, _ in top] or None, [n for _, n in top] or None), c
