"""The tables behind common statistical charts: histograms, densities, box plots,
Q-Q plots, labelled scatter points, samples and long-form reshapes.

Charts are drawn elsewhere; these operators compute their numbers on Spark.
Kernel densities are exact sums over the distinct values, but each value only
touches the grid points within 40 bandwidths (beyond that the normal density
underflows to zero in double precision), so the work is a generator per
distinct value, not a join of the grid with the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepframe.functions.columns import finite_double
from prepframe.functions.distributions import SQRT_2PI, normal_pdf, normal_quantile_value, with_normal_quantile
from prepframe.operators.aggregate import null_safe_join
from prepframe.operators.aggregate import stats_join
from prepframe.operators.outliers import count_outside, quartiles, weighted_moments
from prepframe.operators.ranks import prefix_counts, row_positions, value_ranks

KERNEL_REACH = 40.0


def histogram(df: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """Right-closed bins of equal width (max - min) / (bins - 1), the first centred on the minimum.

    Bin 1 also holds its lower edge.  Empty bins are listed.  A constant
    column gives one bin of width 0 with a null density.
    """
    x = finite_double(col)
    vals = df.select(x.alias("x")).where(F.col("x").isNotNull())
    st = vals.agg(F.count("x").alias("n"), F.min("x").alias("mn"), F.max("x").alias("mx"))
    st = st.withColumn("w", (F.col("mx") - F.col("mn")) / (bins - 1)).withColumn(
        "origin", F.col("mn") - F.col("w") / 2)
    j = stats_join(vals, st)
    idx = F.least(F.greatest(F.ceil((F.col("x") - F.col("origin")) / F.col("w")), F.lit(1)), F.lit(bins))
    counts = j.where(F.col("w") > 0).groupBy(idx.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = st.where(F.col("w") > 0).select("n", "w", "origin", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    spread = grid.join(counts, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"),
        (F.col("origin") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        (F.col("origin") + F.col("bin") * F.col("w")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        (F.coalesce(F.col("count"), F.lit(0)) / (F.col("n") * F.col("w"))).alias("density"))
    flat = st.where((F.col("w") == 0) & (F.col("n") > 0)).select(
        F.lit(1).alias("bin"), F.col("mn").alias("lower"), F.col("mn").alias("upper"),
        F.col("n").cast("bigint").alias("count"), F.lit(None).cast("double").alias("density"))
    return spread.unionByName(flat)


def fixed_width_histogram(df: DataFrame, col: str, width: float) -> DataFrame:
    """Right-closed bins (k w - w/2, k w + w/2] centred on multiples of ``width``, empty bins included."""
    x = finite_double(col)
    vals = df.select(x.alias("x")).where(F.col("x").isNotNull())
    k = F.ceil(F.col("x") / width - 0.5).cast("long")
    counts = vals.groupBy(k.alias("k")).agg(F.count(F.lit(1)).alias("count"))
    st = counts.agg(F.min("k").alias("k0"), F.max("k").alias("k1"), F.sum("count").alias("n"))
    grid = st.select("n", F.explode(F.sequence("k0", "k1")).alias("k"))
    return grid.join(counts, "k", "left").select(
        (F.col("k") * width).alias("center"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        (F.coalesce(F.col("count"), F.lit(0)) / (F.col("n") * width)).alias("density"))


def _bandwidth(n: Column, sd: Column, iqr: Column, adjust: float) -> Column:
    spread = F.when(iqr > 0, F.least(sd, iqr / 1.34)).otherwise(sd)
    return adjust * 0.9 * spread * F.pow(n.cast("double"), -0.2)


def group_density(df: DataFrame, col: str, by: Sequence[str] = (), adjust: float = 1.0,
                  points: int = 512, shared: bool = False) -> DataFrame:
    """Gaussian kernel density per group on ``points`` grid points, with the group's quartiles.

    Bandwidth: adjust * 0.9 * min(sd, IQR / 1.34) * n^(-1/5) (sd when the IQR
    is 0); grid from min - 3 bw to max + 3 bw, or, if ``shared``, from the lowest to the highest value of
    all groups together.  Groups need two values.
    """
    by = list(by)
    groups = by or ["_all"]
    base = df if by else df.withColumn("_all", F.lit(1))
    ranked, _ = value_ranks(base, col, groups)
    q = quartiles(ranked, groups).drop("n")
    mom = weighted_moments(ranked, groups).select(*groups, "n", "sd", "min", "max")
    st = null_safe_join(q, mom, groups)
    st = st.where(F.col("n") >= 2).withColumn("bw", _bandwidth(F.col("n"), F.col("sd"), F.col("q3") - F.col("q1"), adjust))
    if shared:
        st = stats_join(st, ranked.agg(F.min("value").alias("start"), ((F.max("value") - F.min("value")) / (points - 1)).alias("step")))
    else:
        st = st.withColumns({"start": F.col("min") - 3 * F.col("bw"),
                             "step": (F.col("max") - F.col("min") + 6 * F.col("bw")) / (points - 1)})
    d = null_safe_join(ranked.select(*groups, "value", F.col("n").alias("w")),
                            st.select(*groups, "bw", "start", "step"), groups, how="inner")
    j_lo = F.greatest(F.ceil(F.try_divide(F.col("value") - KERNEL_REACH * F.col("bw") - F.col("start"), F.col("step"))), F.lit(0))
    j_hi = F.least(F.floor(F.try_divide(F.col("value") + KERNEL_REACH * F.col("bw") - F.col("start"), F.col("step"))),
                   F.lit(points - 1))
    terms = d.where(F.col("bw") > 0).select(*groups, "value", "w", "bw", "start", "step",
                                            F.explode(F.sequence(j_lo.cast("int"), j_hi.cast("int"))).alias("j"))
    gx = F.col("start") + F.col("j") * F.col("step")
    sums = terms.groupBy(*groups, "j").agg(F.sum(F.col("w") * normal_pdf((gx - F.col("value")) / F.col("bw"))).alias("_s"))
    grid = st.select(*groups, "n", "bw", "start", "step", "q1", "median", "q3",
                     F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("j"))
    out = null_safe_join(grid, sums, groups + ["j"])
    return out.select(*by, (F.col("j") + 1).cast("int").alias("point"),
                      (F.col("start") + F.col("j") * F.col("step")).alias("x"),
                      F.try_divide(F.coalesce(F.col("_s"), F.lit(0.0)), F.col("n") * F.col("bw")).alias("density"),
                      F.col("bw").alias("bandwidth"), "q1", "median", "q3")


def box_stats(df: DataFrame, col: str, by: Sequence[str] = (), coef: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at the last values inside the fences, and the count outside, per group."""
    by = list(by)
    ranked, _ = value_ranks(df, col, by)
    groups = by if by else ["_all"]
    if not by:
        ranked = ranked.withColumn("_all", F.lit(1))
    q = quartiles(ranked, groups).withColumn("iqr", F.col("q3") - F.col("q1"))
    q = q.withColumns({"lo": F.col("q1") - coef * F.col("iqr"), "hi": F.col("q3") + coef * F.col("iqr")})
    d = null_safe_join(ranked, q.select(*groups, "lo", "hi"), groups, "inner", small_right=True)
    wh = d.groupBy(*groups).agg(
        F.min(F.when(F.col("value") >= F.col("lo"), F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= F.col("hi"), F.col("value"))).alias("upper_whisker"),
        F.sum(F.when((F.col("value") < F.col("lo")) | (F.col("value") > F.col("hi")), F.col("n"))
              .otherwise(0)).cast("bigint").alias("n_out"))
    out = null_safe_join(q, wh, groups, "inner")
    cols = [*by, F.col("n").cast("bigint").alias("n"), "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_out"]
    return out.select(*cols)


def qq_points(df: DataFrame, col: str, key: str) -> DataFrame:
    """Normal Q-Q points: (key, sample, z, P, n) with the quartile line's slope and intercept.

    Positions break ties by ``key``.  P = (i - a) / (n + 1 - 2a), a = 3/8 for
    n <= 10 else 1/2; the line passes through the data quartiles.
    """
    vals = df.select(key, finite_double(col).alias("sample")).where(F.col("sample").isNotNull())
    pos = row_positions(vals, ["sample", key])
    ranked, _ = value_ranks(df.select(key, col), col)
    q = quartiles(ranked.withColumn("_all", F.lit(1)), ["_all"], probs=(0.25, 0.75), names=("q1", "q3")).drop("_all")
    z25, z75 = normal_quantile_value(0.25), normal_quantile_value(0.75)
    q = q.withColumn("b", (F.col("q3") - F.col("q1")) / (z75 - z25)).withColumn(
        "intercept", F.col("q1") - F.col("b") * z25)
    j = stats_join(pos, q.select("n", "b", "intercept"))
    a = F.when(F.col("n") <= 10, F.lit(0.375)).otherwise(F.lit(0.5))
    p = (F.col("pos") - a) / (F.col("n") + 1 - 2 * a)
    return with_normal_quantile(j.withColumn("P", p), F.col("P"), "z").withColumn(
        "line", F.col("intercept") + F.col("b") * F.col("z"))


def qq_envelope(points: DataFrame, level: float = 0.95) -> DataFrame:
    """Pointwise band around the quartile line: line +/- z_(1+level)/2 (b / phi(z)) sqrt(P(1 - P) / n)."""
    zc = normal_quantile_value(0.5 + level / 2)
    half = zc * (F.col("b") / normal_pdf(F.col("z"))) * F.sqrt(F.col("P") * (1 - F.col("P")) / F.col("n"))
    return points.withColumns({"lower": F.col("line") - half, "upper": F.col("line") + half}).withColumn(
        "outside", (F.col("sample") < F.col("lower")) | (F.col("sample") > F.col("upper")))


def labelled_points(df: DataFrame, x: str, y: str, key: str, group: str) -> DataFrame:
    """Scatter rows (key, x, y) with a readable hover label naming the group, price and area."""
    label = F.concat(
        F.coalesce(F.col(group), F.lit("(unknown)")), F.lit(": $"), F.format_number(F.col(y), 0),
        F.lit(", "), F.format_number(F.col(x), 0), F.lit(" sq ft"))
    return df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        key, F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"), label.alias("label"))


def sample_rows(df: DataFrame, key: str, n: int = 500, seed: int = 0) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, the same for the same seed and table.

    Rows are ranked by a seeded hash of the key (ties by key) and the first n
    kept: a per-partition top-n followed by one merge of n rows per partition.
    """
    order = F.xxhash64(F.lit(seed), F.col(key))
    return df.orderBy(order, F.col(key)).limit(n)


def long_form(df: DataFrame, ids: Sequence[str], cols: Sequence[str],
              variable: str = "variable", value: str = "value") -> DataFrame:
    """Wide to long (ids..., variable, value), nulls kept; one Expand over the rows."""
    return df.unpivot(list(ids), list(cols), variable, value)
