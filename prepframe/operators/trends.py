"""Trend lines: least squares with a confidence band, per-group slopes, and LOESS.

Least-squares fits are the regression aggregates (``regr_slope`` and friends),
one partial aggregate per group.  LOESS fits at each grid point need that
point's neighbourhood radius, an order statistic of distances; it is read off one
table of ranked x values, so nothing is sorted per grid point.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prepframe.context import write_table
from prepframe.functions.columns import finite_double
from prepframe.functions.distributions import t_quantile
from prepframe.operators.joins import join_per_key
from prepframe.operators.ranks import value_ranks


def _xy(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    return df.select(*by, finite_double(x).alias("_x"), finite_double(y).alias("_y")).where(
        F.col("_x").isNotNull() & F.col("_y").isNotNull())


def fit_lines(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Per group: n, slope, intercept, r2, mean x, Sxx, residual sd, min and max x."""
    by = list(by)
    d = _xy(df, x, y, by)
    st = d.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.regr_sxx("_y", "_x").alias("sxx"), F.regr_syy("_y", "_x").alias("syy"),
        F.regr_sxy("_y", "_x").alias("sxy"), F.avg("_x").alias("mean_x"), F.avg("_y").alias("mean_y"),
        F.min("_x").alias("min_x"), F.max("_x").alias("max_x"))
    slope = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx"))
    st = st.withColumn("slope", slope).withColumn("intercept", F.col("mean_y") - F.col("slope") * F.col("mean_x"))
    r2 = F.when((F.col("sxx") > 0) & (F.col("syy") > 0), F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy")))
    rss = F.greatest(F.col("syy") - F.col("slope") * F.col("sxy"), F.lit(0.0))
    return st.withColumn("r2", r2).withColumn("s", F.when(F.col("n") > 2, F.sqrt(rss / (F.col("n") - 2))))


def linear_trend(df: DataFrame, x: str, y: str, by: Sequence[str] = (), points: int = 80,
                 level: float = 0.95) -> DataFrame:
    """Fitted line and pointwise confidence band on ``points`` evenly spaced x values per group."""
    by = list(by)
    fits = fit_lines(df, x, y, by).where((F.col("n") >= 3) & F.col("slope").isNotNull())
    fits = fits.withColumn("_t", t_quantile(F.lit(0.5 + level / 2), F.col("n") - 2))
    grid = fits.withColumn("point", F.explode(F.sequence(F.lit(1), F.lit(points))))
    gx = F.col("min_x") + (F.col("point") - 1) * (F.col("max_x") - F.col("min_x")) / (points - 1)
    g = grid.withColumn("x", gx).withColumn("fit", F.col("intercept") + F.col("slope") * F.col("x"))
    half = F.col("_t") * F.col("s") * F.sqrt(1.0 / F.col("n") + (F.col("x") - F.col("mean_x")) ** 2 / F.col("sxx"))
    return g.select(*by, F.col("point").cast("int").alias("point"), "x", "fit", (F.col("fit") - half).alias("lower"),
                    (F.col("fit") + half).alias("upper"), "slope", "intercept", F.col("n").cast("bigint").alias("n"))


def _neighbour_runs(ranked: DataFrame, by: Sequence[str], span: float) -> DataFrame:
    """(by..., start, end) of every run of q = floor(span n), at least 3, neighbouring values in sorted order.

    ``ranked`` has one row per distinct value with its count and the rows below it.  The end of a run is the value
    q - 1 places after its start, looked up inside blocks of places; a value that fills several blocks has a row in each.
    """
    size = int(ranked.sparkSession.conf.get("prepframe.rowsPerBucket", "2000000"))
    q = F.least(F.greatest(F.floor(span * F.col("n_group")), F.lit(3)), F.col("n_group"))
    last = F.col("below") + q
    block = F.explode(F.sequence(F.floor(F.col("below") / size), F.floor((F.col("below") + F.col("n") - 1) / size)))
    held = ranked.select(*by, "below", F.col("value").alias("end"), block.alias("_block")).select(
        *by, "_block", F.greatest(F.col("below") + 1, F.col("_block") * size + 1).alias("_place"), F.lit(None).cast("double").alias("start"), "end")
    asked = ranked.where(last <= F.col("n_group")).select(
        *by, F.floor((last - 1) / size).alias("_block"), last.alias("_place"), F.col("value").alias("start"), F.lit(None).cast("double").alias("end"))
    so_far = Window.partitionBy(*by, "_block").orderBy("_place", F.col("start").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = held.unionByName(asked).withColumn("end", F.last("end", ignorenulls=True).over(so_far))
    return found.where(F.col("start").isNotNull()).select(*by, "start", "end")


def loess_trend(df: DataFrame, x: str, y: str, by: Sequence[str] = (), span: float = 0.75,
                points: int = 80) -> DataFrame:
    """Local quadratic fit with tricube weights over the nearest ``span`` share of points.

    At each grid point x0: q = floor(span n) (at least 3) nearest points by
    |x - x0|, radius dmax = the q-th smallest distance, weights
    (1 - (d / dmax)^3)^3 for d < dmax.  The weighted quadratic in (x - x0) / dmax
    is solved by Cramer's rule; its constant term is the fit.  A singular
    system gives null.

    The q nearest points are neighbours in sorted order, so dmax is the least reach of any run of q neighbours, and
    the runs are the same for every grid point.  Both dmax and the sums of a fit are plain aggregates over the
    distinct values: nothing is sorted per grid point, and only one row per task, group and grid point is shuffled.
    """
    by = list(by)
    d = _xy(df, x, y, by)
    ranked, _ = value_ranks(d, "_x", by)
    ranked = write_table(ranked.where(F.col("n_group") >= 3), "trend-ranks")
    ends = ranked.groupBy(*by).agg(F.min("value").alias("mn"), F.max("value").alias("mx"))
    x0 = F.col("mn") + (F.col("point") - 1) * (F.col("mx") - F.col("mn")) / (points - 1)
    runs = join_per_key(_neighbour_runs(ranked, by, span), ends, by, "inner")
    runs = runs.withColumn("point", F.explode(F.sequence(F.lit(1), F.lit(points)))).withColumn("x0", x0)
    radii = runs.groupBy(*by, "point", "x0").agg(F.min(F.greatest(F.col("x0") - F.col("start"), F.col("end") - F.col("x0"))).alias("dmax"))
    grid = radii.groupBy(*by).agg(F.collect_list(F.struct("point", "x0", "dmax")).alias("_grid"))
    sums_y = d.groupBy(*by, "_x").agg(F.count(F.lit(1)).alias("_c"), F.sum("_y").alias("_sy"))
    w = join_per_key(sums_y, grid, by, "inner").select(*by, "_x", "_c", "_sy", F.inline("_grid"))
    w = w.withColumn("_t", (F.col("_x") - F.col("x0")) / F.when(F.col("dmax") > 0, F.col("dmax")).otherwise(F.lit(1.0)))
    near = F.abs(F.col("_x") - F.col("x0")) < F.col("dmax")
    rest = 1 - F.abs(F.col("_t") * F.col("_t") * F.col("_t"))
    w = w.withColumn("_w", F.when(near, rest * rest * rest).otherwise(F.lit(0.0)))
    cw, sy, t2 = F.col("_c") * F.col("_w"), F.col("_sy") * F.col("_w"), F.col("_t") * F.col("_t")
    sums = w.groupBy(*by, "point", "x0").agg(
        F.sum(cw).alias("s0"), F.sum(cw * F.col("_t")).alias("s1"), F.sum(cw * t2).alias("s2"),
        F.sum(cw * t2 * F.col("_t")).alias("s3"), F.sum(cw * t2 * t2).alias("s4"),
        F.sum(sy).alias("b0"), F.sum(sy * F.col("_t")).alias("b1"), F.sum(sy * t2).alias("b2"))
    s0, s1, s2, s3, s4 = (F.col(c) for c in ("s0", "s1", "s2", "s3", "s4"))
    b0, b1, b2 = F.col("b0"), F.col("b1"), F.col("b2")
    det = s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2)
    det0 = b0 * (s2 * s4 - s3 * s3) - s1 * (b1 * s4 - s3 * b2) + s2 * (b1 * s3 - s2 * b2)
    singular = F.abs(det) <= 1e-10 * F.pow(s0, 3)
    return sums.select(*by, F.col("point").cast("int").alias("point"), F.col("x0").alias("x"),
                       F.when(~singular, det0 / det).alias("fit"))


def banded_trend(df: DataFrame, x: str, y: str, points: int = 80, span: float = 0.75) -> DataFrame:
    """Local quadratic trend of ``y`` with a pointwise 95 percent band: (point, x, fit, lower, upper).

    ``x`` is a whole number with a limited range, such as an age in years.  Rows of equal ``x`` have equal weights in every
    fit, so Spark sums them up and the fits need one row per value of ``x``.  A fit needs three values with
    weight; without them it is null, and if that happens at a value of the data, so is the whole band.
    """
    rows = df.select(F.col(x).cast("long").alias("x"), finite_double(y).alias("y")).dropna()
    middle = rows.agg(F.avg("y")).first()[0]
    if middle is None:
        return df.sparkSession.createDataFrame([], "point int, x double, fit double, lower double, upper double")
    own = F.col("y") - middle
    sums = rows.groupBy("x").agg(F.count("y").alias("n"), F.sum(own).alias("sy"), F.sum(own * own).alias("syy")).orderBy("x").toPandas()
    at, n, sy, syy = (sums[c].to_numpy(dtype=float) for c in ("x", "n", "sy", "syy"))
    nearest = math.floor(span * n.sum())

    def weights(g: float) -> np.ndarray | None:
        """Weight of one row of each ``x`` in the fit at ``g``."""
        d = np.abs(at - g)
        order = np.argsort(d, kind="stable")
        reach = d[order][np.searchsorted(np.cumsum(n[order]), nearest)] if nearest else 0.0
        near = np.flatnonzero(d < reach)
        if len(near) < 3:
            return None
        u = (at[near] - g) / reach
        w = (1 - np.abs(u)**3)**3
        powers = np.stack([np.ones(len(u)), u, u * u])
        found = np.zeros(len(at))
        found[near] = w * (np.linalg.solve((powers * (n[near] * w)) @ powers.T, [1.0, 0.0, 0.0]) @ powers)
        return found

    fits = [weights(g) for g in at]
    sigma = None
    if all(w is not None for w in fits):
        smooth = np.array([w @ sy for w in fits])
        free = n.sum() - 2 * sum(n[i] * w[i] for i, w in enumerate(fits)) + sum(n[i] * (n @ w**2) for i, w in enumerate(fits))
        sigma = math.sqrt(max(0.0, float((syy - 2 * smooth * sy + n * smooth**2).sum())) / free) if free > 0 else None
    out = []
    for i, g in enumerate(np.linspace(at[0], at[-1], points).tolist()):
        w = weights(g)
        fit = None if w is None else float(w @ sy) + middle
        half = None if w is None or sigma is None else 1.959964 * sigma * math.sqrt(n @ w**2)
        out.append((i + 1, g, fit, None if half is None else fit - half, None if half is None else fit + half))
    return df.sparkSession.createDataFrame(out, "point int, x double, fit double, lower double, upper double")
