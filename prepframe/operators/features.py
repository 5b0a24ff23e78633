"""Feature transforms: logs, Box-Cox, z-scores, min-max scaling, variance filters, shape effects."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepframe.functions.columns import finite_double
from prepframe.operators.aggregate import shape_moments, stats_join

# Box-Cox grid: -2.0 to 2.0 in exact tenths.
BOXCOX_GRID = [round(-2.0 + 0.1 * i, 1) for i in range(41)]


def safe_log(arg: Column) -> Column:
    """Natural log, null unless the argument is finite and above 0."""
    a = finite_double(arg)
    return F.when(a > 0, F.log(a))


def log_features(df: DataFrame, cols: Sequence[str], offset: float = 1.0, suffix: str = "_log") -> DataFrame:
    """Add ``<col><suffix>`` = ln(x + offset), null when x is missing or the argument is not above 0."""
    return df.withColumns({c + suffix: safe_log(F.col(c) + offset) for c in cols})


def derive(df: DataFrame, layers: Sequence[Mapping[str, Column]]) -> DataFrame:
    """Add or replace columns layer by layer; a layer may use columns of earlier layers."""
    for layer in layers:
        df = df.withColumns(dict(layer))
    return df


def flag(predicate: Column, yes: str = "Sí", no: str = "No") -> Column:
    """Two-way text flag that stays null when the predicate is null."""
    return F.when(predicate, F.lit(yes)).when(~predicate, F.lit(no))


def boxcox_profile(df: DataFrame, col: str, grid: Sequence[float] = BOXCOX_GRID) -> DataFrame:
    """Profile log-likelihood -(n/2) ln(sum (y - mean y)^2) of the Box-Cox transform per lambda.

    Values are divided by their geometric mean first.  One aggregate computes
    every lambda's variance; ``best`` marks the first maximum.
    """
    x = finite_double(col)
    pos = df.select(x.alias("x")).where(F.col("x") > 0)
    gm = pos.agg(F.exp(F.avg(F.log("x"))).alias("_g"), F.count("x").alias("_n"))
    z = stats_join(pos, gm).select((F.col("x") / F.col("_g")).alias("z"), "_n")

    def y(lam: float) -> Column:
        return F.log("z") if lam == 0 else (F.pow(F.col("z"), F.lit(lam)) - 1.0) / lam

    row = z.agg(F.first("_n").alias("n"), *[F.var_pop(y(lam)).alias(f"v{i}") for i, lam in enumerate(grid)])
    packed = F.array(*[F.struct(F.lit(float(lam)).alias("lambda"), F.col(f"v{i}").alias("v"))
                       for i, lam in enumerate(grid)])
    prof = row.select("n", F.inline(packed)).select(
        "lambda", (-(F.col("n") / 2.0) * F.log(F.col("n") * F.col("v"))).alias("loglik"))
    best = prof.agg(F.min_by("lambda", F.struct(-F.col("loglik"), F.col("lambda"))).alias("_best"))
    return stats_join(prof, best).select("lambda", "loglik", (F.col("lambda") == F.col("_best")).alias("best"))


def boxcox(df: DataFrame, col: str, out: str, lam: Column) -> DataFrame:
    """(x^lambda - 1) / lambda, or ln x at lambda 0; null unless x is finite and above 0."""
    x = finite_double(col)
    val = F.when(lam == 0, F.log(x)).otherwise((F.pow(x, lam) - 1.0) / lam)
    return df.withColumn(out, F.when(x > 0, val))


def zscores(df: DataFrame, cols: Sequence[str], suffix: str = "_z") -> DataFrame:
    """(x - mean) / sample sd per column; null when x is missing or sd is 0 or undefined."""
    cols = list(cols)
    st = df.agg(*[F.avg(finite_double(c)).alias(f"_m{i}") for i, c in enumerate(cols)],
                *[F.stddev_samp(finite_double(c)).alias(f"_s{i}") for i, c in enumerate(cols)])
    j = stats_join(df, st)
    out = j.withColumns({c + suffix: F.when(F.col(f"_s{i}") > 0, (finite_double(c) - F.col(f"_m{i}")) / F.col(f"_s{i}"))
                         for i, c in enumerate(cols)})
    return out.drop(*[f"_m{i}" for i in range(len(cols))], *[f"_s{i}" for i in range(len(cols))])


def minmax(df: DataFrame, cols: Sequence[str], suffix: str = "_mm") -> DataFrame:
    """(x - min) / (max - min) per column; 0 for a constant column; null for a missing x."""
    cols = list(cols)
    st = df.agg(*[F.min(finite_double(c)).alias(f"_lo{i}") for i, c in enumerate(cols)],
                *[F.max(finite_double(c)).alias(f"_hi{i}") for i, c in enumerate(cols)])
    j = stats_join(df, st)
    exprs = {}
    for i, c in enumerate(cols):
        x, lo, hi = finite_double(c), F.col(f"_lo{i}"), F.col(f"_hi{i}")
        exprs[c + suffix] = F.when(x.isNotNull(), F.when(hi > lo, (x - lo) / (hi - lo)).otherwise(F.lit(0.0)))
    return j.withColumns(exprs).drop(*[f"_lo{i}" for i in range(len(cols))], *[f"_hi{i}" for i in range(len(cols))])


def low_variance_columns(df: DataFrame, cols: Sequence[str], threshold: float = 1.0) -> DataFrame:
    """Columns whose sample variance of finite values is below ``threshold`` or undefined."""
    cols = list(cols)
    row = df.agg(*[F.var_samp(finite_double(c)).alias(f"v{i}") for i, c in enumerate(cols)])
    long = row.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"v{i}").alias("variance"))
                                         for i, c in enumerate(cols)])))
    return long.where(F.col("variance").isNull() | (F.col("variance") < threshold))


def transform_effect(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Skewness and kurtosis of each column raw and after ln(x + 1), stacked by phase."""
    cols = list(cols)
    parts = []
    for c in cols:
        x = finite_double(c)
        parts.append(F.struct(F.lit(c).alias("column_name"), F.lit("raw").alias("phase"), x.alias("v")))
        parts.append(F.struct(F.lit(c).alias("column_name"), F.lit("log").alias("phase"), safe_log(x + 1.0).alias("v")))
    long = df.select(F.inline(F.array(*parts)))
    return long.groupBy("column_name", "phase").agg(
        F.count("v").cast("bigint").alias("n"), *shape_moments(F.col("v")))


def with_dummies(df: DataFrame, cols: Sequence[str], out: str = "dummies") -> DataFrame:
    """Add an array with a 0 or 1 for every level but the first of each column, in the columns' order.

    Null gives zeros.  The new column's metadata keeps the level lists, also in written tables.  Levels are found in one
    pass per column and belong to nominal columns with few of them.
    """
    levels = {c: [r[0] for r in df.select(c).where(F.col(c).isNotNull()).distinct().orderBy(c).collect()] for c in cols}
    flags = [F.coalesce((F.col(c) == v).cast("int"), F.lit(0)) for c in cols for v in levels[c][1:]]
    return df.withColumn(out, F.array(*flags).cast("array<int>").alias(out, metadata={"levels": levels}))
