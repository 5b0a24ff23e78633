"""The test tables' folders and helpers that read and compare tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

DATA_ROOT = os.environ["TEST_DATA_DIR"]
SMALL = os.path.join(DATA_ROOT, "sf0.001")
MEDIUM = os.path.join(DATA_ROOT, "sf0.01")
ODD = os.path.join(DATA_ROOT, "odd")
TABLES = ("house_sales", "passenger_list", "level_orders")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with one view per table of ``base_dir``."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)) or getattr(v, "ndim", 0) == 1:
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row):
    return tuple((v is None, "" if v is None else str(v)) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6, abs_tol: float = 1e-9):
    """Equal column names, row counts and values, ignoring row order; doubles within a tolerance."""
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    a = sorted((tuple(_norm(v) for v in r) for r in actual.astype(object).itertuples(index=False)), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected.astype(object).itertuples(index=False)), key=_sort_key)
    for ra, re_ in zip(a, e):
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, (ra, re_)
                if x is not None:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (ra, re_)
            else:
                assert x == y, (ra, re_)


def to_pandas(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([list(r) for r in rows], columns=df.columns)
