"""Outlier fences, labels and treatments.

Every statistic here is computed from one *rank table* per input: one row per
distinct (column, value) with its count ``n`` and ``below`` (values of the
column strictly smaller).  It is built once by a bucketed prefix sum (see
``ranks``), written to the shared folder, and then answers quartiles, hinges,
whiskers, moments, counts outside any fence and the medcouple without another
pass over the rows.  Treatments (clamping, nulling) are a broadcast stats join
back onto the rows.

A value is an outlier only when strictly outside a fence.  No treatment
removes rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepframe.context import write_table
from prepframe.functions.columns import finite_double
from prepframe.operators.aggregate import null_safe_join, stats_join
from prepframe.operators.medcouple import medcouple_from_ranks
from prepframe.operators.ranks import (long_values, order_statistics, prefix_counts,
                                       quantiles_from_ranks)

NAME = "column_name"


# ------------------------------------------------------------------ rank tables

def rank_table(df: DataFrame, cols: Sequence[str], name: str = NAME) -> DataFrame:
    """Materialised rank table (name, value, n, below, n_group) of the finite values of ``cols``."""
    ranked, _ = prefix_counts(long_values(df, cols, name=name), [name])
    return write_table(ranked, "ranks")


def sizes(ranked: DataFrame, groups: Sequence[str] = (NAME,)) -> DataFrame:
    return ranked.select(*groups, "n_group").distinct()


def names_table(df: DataFrame, cols: Sequence[str], name: str = NAME) -> DataFrame:
    return df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], f"{name} string, _pos int")


def quartiles(ranked: DataFrame, groups: Sequence[str] = (NAME,),
              probs: Sequence[float] = (0.25, 0.5, 0.75),
              names: Sequence[str] = ("q1", "median", "q3")) -> DataFrame:
    """Type-7 quantiles per group from a rank table: (groups..., n, names...)."""
    return quantiles_from_ranks(ranked, sizes(ranked, groups), list(groups), list(probs), list(names))


def hinges(ranked: DataFrame, groups: Sequence[str] = (NAME,)) -> DataFrame:
    """Tukey hinges per group: d = floor((n + 3) / 2) / 2, mean of order statistics floor(d), ceil(d)."""
    groups = list(groups)
    spec = sizes(ranked, groups).withColumn("_d", F.floor((F.col("n_group") + 3) / 2) / 2.0)
    targets = spec.select(*groups, "n_group", F.inline(F.array(
        F.struct(F.lit("lo").alias("_side"), F.floor("_d").alias("k")),
        F.struct(F.lit("lo").alias("_side"), F.ceil("_d").alias("k")),
        F.struct(F.lit("hi").alias("_side"), F.floor(F.col("n_group") + 1 - F.col("_d")).alias("k")),
        F.struct(F.lit("hi").alias("_side"), F.ceil(F.col("n_group") + 1 - F.col("_d")).alias("k")))))
    picked = order_statistics(ranked, targets, groups)
    return picked.groupBy(*groups).agg(
        F.avg(F.when(F.col("_side") == "lo", F.col("_stat"))).alias("hinge_lo"),
        F.avg(F.when(F.col("_side") == "hi", F.col("_stat"))).alias("hinge_hi"))


def weighted_moments(ranked: DataFrame, groups: Sequence[str] = (NAME,)) -> DataFrame:
    """n, mean, sample sd, min, max, population skewness and non-excess kurtosis per group."""
    groups = list(groups)
    base = ranked.groupBy(*groups).agg(
        F.sum("n").alias("_n"), (F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias("_mean"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    d = null_safe_join(ranked, base, groups, "inner", small_right=True)
    dev = F.col("value") - F.col("_mean")
    mom = d.groupBy(*groups).agg(
        F.first("_n").alias("n"), F.first("_mean").alias("mean"), F.first("min").alias("min"),
        F.first("max").alias("max"),
        (F.sum(F.col("n") * dev * dev) / F.first("_n")).alias("_m2"),
        (F.sum(F.col("n") * dev * dev * dev) / F.first("_n")).alias("_m3"),
        (F.sum(F.col("n") * dev * dev * dev * dev) / F.first("_n")).alias("_m4"))
    spread = F.col("min") < F.col("max")  # of equal values rounding can leave a tiny variance
    return mom.select(
        *groups, F.col("n").cast("bigint").alias("n"), "mean",
        F.when(F.col("n") > 1, F.sqrt(F.col("_m2") * F.col("n") / (F.col("n") - 1))).alias("sd"),
        "min", "max",
        F.when(spread, F.col("_m3") / F.pow(F.col("_m2"), 1.5)).alias("skewness"),
        F.when(spread, F.col("_m4") / (F.col("_m2") * F.col("_m2"))).alias("kurtosis"))


def count_outside(ranked: DataFrame, fences: DataFrame, groups: Sequence[str],
                  bounds: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Counts strictly outside each (out_name, lower_col, upper_col) fence pair, per group.

    ``fences`` has one row per group; it is broadcast onto the rank table.
    A null bound counts nothing on its side.
    """
    groups = list(groups)
    d = null_safe_join(ranked, fences, groups, "inner", small_right=True)
    aggs = []
    for out, lo, hi in bounds:
        outside = F.coalesce(F.col("value") < F.col(lo), F.lit(False)) if lo else F.lit(False)
        if hi:
            outside = outside | F.coalesce(F.col("value") > F.col(hi), F.lit(False))
        aggs.append(F.sum(F.when(outside, F.col("n")).otherwise(0)).cast("bigint").alias(out))
    return d.groupBy(*groups).agg(*aggs)


def adjusted_bounds(q1: Column, q3: Column, iqr: Column, mc: Column, coef: float = 1.5) -> tuple[Column, Column]:
    """Skew-adjusted boxplot fences (Hubert and Vandervieren 2008)."""
    lower = F.when(mc >= 0, q1 - coef * F.exp(-4.0 * mc) * iqr).otherwise(q1 - coef * F.exp(-3.0 * mc) * iqr)
    upper = F.when(mc >= 0, q3 + coef * F.exp(3.0 * mc) * iqr).otherwise(q3 + coef * F.exp(4.0 * mc) * iqr)
    return lower, upper


# ------------------------------------------------------------------ fence tables

def tukey_fences(df: DataFrame, cols: Sequence[str], coef: float = 1.5) -> DataFrame:
    """Classic fences q1 - coef iqr, q3 + coef iqr with the count and percent strictly outside."""
    ranked = rank_table(df, cols)
    q = quartiles(ranked, probs=(0.25, 0.75), names=("q1", "q3")).withColumn("iqr", F.col("q3") - F.col("q1"))
    q = q.withColumns({"lower": F.col("q1") - coef * F.col("iqr"), "upper": F.col("q3") + coef * F.col("iqr")})
    out = count_outside(ranked, q.select(NAME, "lower", "upper"), [NAME], [("n_out", "lower", "upper")])
    res = names_table(df, cols).join(q, NAME, "left").join(out, NAME, "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return res.select(NAME, n.alias("n"), "q1", "q3", "iqr", "lower", "upper",
                      F.when(n > 0, F.coalesce(F.col("n_out"), F.lit(0))).cast("bigint").alias("n_out"),
                      F.try_divide(100.0 * F.col("n_out"), n.cast("double")).alias("pct_out"))


def fence_stats(df: DataFrame, cols: Sequence[str], with_hinges: bool = False) -> tuple[DataFrame, DataFrame]:
    """(rank table, per-column stats) with n, q1, median, q3, iqr, mc and adjusted fences.

    With ``with_hinges`` the adjusted fences use Tukey's hinges instead of the
    quartiles, as the package form of the adjusted boxplot does.
    """
    ranked = rank_table(df, cols)
    q = quartiles(ranked)
    mc = medcouple_from_ranks(ranked, q.select(NAME, "n", "median"), NAME).select(NAME, F.col("medcouple").alias("mc"))
    st = q.join(mc, NAME, "left").withColumn("iqr", F.col("q3") - F.col("q1"))
    if with_hinges:
        st = st.join(hinges(ranked), NAME, "left").withColumn("h", F.col("hinge_hi") - F.col("hinge_lo"))
        lo, hi = adjusted_bounds(F.col("hinge_lo"), F.col("hinge_hi"), F.col("h"), F.col("mc"))
    else:
        lo, hi = adjusted_bounds(F.col("q1"), F.col("q3"), F.col("iqr"), F.col("mc"))
    st = st.withColumns({"adj_lower": lo, "adj_upper": hi,
                         "lower": F.col("q1") - 1.5 * F.col("iqr"), "upper": F.col("q3") + 1.5 * F.col("iqr")})
    return ranked, write_table(st, "fences")


def adjusted_fences(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Skew-adjusted fences from quartiles and medcouple, with counts strictly below and above."""
    ranked, st = fence_stats(df, cols)
    low = count_outside(ranked, st.select(NAME, "adj_lower"), [NAME], [("n_low", "adj_lower", None)])
    high = count_outside(ranked, st.select(NAME, "adj_upper"), [NAME], [("n_high", None, "adj_upper")])
    res = names_table(df, cols).join(st, NAME, "left").join(low, NAME, "left").join(high, NAME, "left")
    return res.select(NAME, F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "q1", "q3", "mc",
                      F.col("adj_lower").alias("lower"), F.col("adj_upper").alias("upper"),
                      "n_low", "n_high")


def outlier_report(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Quartiles, fences, counts outside 1.5 and 3 IQR, skewness and medcouple per column."""
    ranked, st = fence_stats(df, cols)
    st3 = st.select(NAME, "lower", "upper", (F.col("q1") - 3 * F.col("iqr")).alias("l3"),
                    (F.col("q3") + 3 * F.col("iqr")).alias("u3"))
    counts = count_outside(ranked, st3, [NAME], [("n_out_15", "lower", "upper"), ("n_out_3", "l3", "u3")])
    mom = weighted_moments(ranked).select(NAME, "skewness")
    res = (names_table(df, cols).join(st, NAME, "left").join(counts, NAME, "left").join(mom, NAME, "left"))
    return res.select(NAME, F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "q1", "median", "q3", "iqr",
                      "lower", "upper", "n_out_15", "n_out_3", "skewness", F.col("mc").alias("medcouple"))


def compare_fences(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Classic against adjusted outlier counts per column, most skewed (by |mc|) first."""
    ranked, st = fence_stats(df, cols)
    counts = count_outside(ranked, st.select(NAME, "lower", "upper", "adj_lower", "adj_upper"), [NAME],
                           [("n_classic", "lower", "upper"), ("n_adjusted", "adj_lower", "adj_upper")])
    res = names_table(df, cols).join(st.select(NAME, "mc"), NAME, "left").join(counts, NAME, "left")
    return res.select(NAME, "mc", "n_classic", "n_adjusted",
                      (F.col("n_classic") - F.col("n_adjusted")).alias("difference")).orderBy(
        F.desc_nulls_last(F.abs("mc")), NAME)


def approx_fences(df: DataFrame, cols: Sequence[str], rank_error: float = 0.001, coef: float = 1.5) -> DataFrame:
    """Tukey fences from approximate quartiles (rank error below ``rank_error`` n), exact counts.

    One sketch pass (``percentile_approx`` with accuracy ten times finer than
    the bound) and one counting pass, both plain partial aggregates: no rank
    table, no shuffle of the values.
    """
    cols = list(cols)
    accuracy = int(10 / rank_error)
    long = long_values(df, cols, with_buckets=False)
    q = long.groupBy(NAME).agg(
        F.count("value").alias("n"),
        F.percentile_approx("value", [0.25, 0.75], accuracy).alias("_q"))
    q = q.select(NAME, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))
    q = q.withColumns({"lower": F.col("q1") - coef * (F.col("q3") - F.col("q1")),
                       "upper": F.col("q3") + coef * (F.col("q3") - F.col("q1"))})
    counted = long.join(F.broadcast(q.select(NAME, "lower", "upper")), NAME).groupBy(NAME).agg(
        F.count_if((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))).alias("n_out"))
    res = names_table(df, cols).join(q, NAME, "left").join(counted, NAME, "left")
    return res.select(NAME, F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "q1", "q3", "lower", "upper",
                      F.when(F.col("n") > 0, F.coalesce("n_out", F.lit(0))).cast("bigint").alias("n_out"))


# ------------------------------------------------------------------ row labels and treatments

def _wide(st: DataFrame, cols: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """One row with ``<col>__<field>`` for every column and field of a per-column stats table."""
    return st.agg(*[F.max(F.when(F.col(NAME) == c, F.col(f))).alias(f"{c}__{f}")
                    for c in cols for f in fields])


def label_by_method(df: DataFrame, col: str, key: str) -> DataFrame:
    """Per row: 'both', 'classic', 'adjusted' or 'normal' by strict classic and adjusted fences."""
    _, st = fence_stats(df, [col])
    w = _wide(st, [col], ["lower", "upper", "adj_lower", "adj_upper"])
    x = finite_double(col)
    j = stats_join(df.select(key, x.alias("_x")), w)
    classic = (F.col("_x") < F.col(f"{col}__lower")) | (F.col("_x") > F.col(f"{col}__upper"))
    adjusted = (F.col("_x") < F.col(f"{col}__adj_lower")) | (F.col("_x") > F.col(f"{col}__adj_upper"))
    label = (F.when(F.col("_x").isNull(), F.lit(None).cast("string"))
             .when(classic & adjusted, "both").when(classic, "classic").when(adjusted, "adjusted")
             .otherwise("normal"))
    return j.select(key, label.alias("label"))


def label_bivariate(df: DataFrame, x: str, y: str, key: str) -> DataFrame:
    """Per row, first match wins: both_high, area_high_price_low, area_high, price_high, normal.

    ``x`` plays the area and ``y`` the price; only high ``x`` combines with low
    ``y``, so a row that is only a low outlier is labelled normal.
    """
    _, st = fence_stats(df, [x, y])
    w = _wide(st, [x, y], ["adj_lower", "adj_upper"])
    j = stats_join(df.select(key, finite_double(x).alias("_x"), finite_double(y).alias("_y")), w)
    x_hi = F.coalesce(F.col("_x") > F.col(f"{x}__adj_upper"), F.lit(False))
    y_hi = F.coalesce(F.col("_y") > F.col(f"{y}__adj_upper"), F.lit(False))
    y_lo = F.coalesce(F.col("_y") < F.col(f"{y}__adj_lower"), F.lit(False))
    label = (F.when(x_hi & y_hi, "both_high").when(x_hi & y_lo, "area_high_price_low")
             .when(x_hi, "area_high").when(y_hi, "price_high").otherwise("normal"))
    return j.select(key, label.alias("label"))


def list_outliers(df: DataFrame, col: str, context: Sequence[str], key: str) -> DataFrame:
    """Rows with ``col`` strictly above the upper adjusted fence, largest first, with context."""
    _, st = fence_stats(df, [col])
    w = _wide(st, [col], ["adj_upper"])
    j = stats_join(df, w).where(finite_double(col) > F.col(f"{col}__adj_upper"))
    return j.select(key, col, *context).orderBy(F.desc(col), key)


def winsorize_bounds(ranked: DataFrame, lo: float, hi: float) -> DataFrame:
    return quartiles(ranked, probs=(lo, hi), names=("lo", "hi"))


def clamp(x: Column, lo: Column, hi: Column) -> Column:
    """Clamp to [lo, hi]; null stays null."""
    return F.when(x.isNotNull(), F.least(F.greatest(x, lo), hi))


def winsorize(df: DataFrame, cols: Sequence[str], lo: float = 0.01, hi: float = 0.99) -> DataFrame:
    """Clamp each column to its exact ``lo`` and ``hi`` quantiles; nulls stay null."""
    cols = list(cols)
    ranked = rank_table(df, cols)
    w = _wide(winsorize_bounds(ranked, lo, hi), cols, ["lo", "hi"])
    j = stats_join(df, w)
    out = j.withColumns({c: clamp(finite_double(c), F.col(f"{c}__lo"), F.col(f"{c}__hi")) for c in cols})
    return out.drop(*[f"{c}__{f}" for c in cols for f in ("lo", "hi")])


def winsorize_effect(df: DataFrame, cols: Sequence[str], lo: float = 0.01, hi: float = 0.99) -> DataFrame:
    """Max, sd, skewness and Tukey count per column before and after clamping.

    The after side is derived from the rank table: clamping is monotone, so
    clamped distinct values keep their rank ranges and both phases share one
    table of (column, phase, value, n, below).
    """
    cols = list(cols)
    ranked = rank_table(df, cols)
    b = winsorize_bounds(ranked, lo, hi).select(NAME, "lo", "hi")
    after = ranked.join(F.broadcast(b), NAME).select(
        NAME, F.lit("after").alias("phase"), clamp(F.col("value"), F.col("lo"), F.col("hi")).alias("value"),
        "n", "below", "n_group")
    both = ranked.select(NAME, F.lit("before").alias("phase"), "value", "n", "below", "n_group").unionByName(after)
    g = [NAME, "phase"]
    q = quartiles(both, g, probs=(0.25, 0.75), names=("q1", "q3"))
    q = q.select(*g, (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lower"),
                 (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("upper"))
    counts = count_outside(both, q, g, [("n_tukey", "lower", "upper")])
    mom = weighted_moments(both, g)
    return mom.join(counts, g, "left").select(NAME, "phase", "max", "sd", "skewness", "n_tukey")


def outliers_to_null(df: DataFrame, cols: Sequence[str], with_hinges: bool = True) -> DataFrame:
    """Null the cells strictly outside the skew-adjusted fences (hinge form by default)."""
    cols = list(cols)
    _, st = fence_stats(df, cols, with_hinges=with_hinges)
    w = _wide(st, cols, ["adj_lower", "adj_upper"])
    j = stats_join(df, w)
    out = j.withColumns({
        c: F.when((F.col(c) < F.col(f"{c}__adj_lower")) | (F.col(c) > F.col(f"{c}__adj_upper")),
                  F.lit(None).cast(df.schema[c].dataType)).otherwise(F.col(c))
        for c in cols})
    return out.drop(*[f"{c}__{f}" for c in cols for f in ("adj_lower", "adj_upper")])
