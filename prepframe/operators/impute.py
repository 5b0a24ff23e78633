"""Missing-value fills: constants, medians, modes, per-group medians and modes.

Every fill is a statistics table joined back to the rows: one row for a
column statistic (broadcast to every task), one row per group for a group
statistic (a null key is a group of its own).
Observed cells are never changed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepframe.functions.columns import finite_double
from prepframe.operators.aggregate import stats_join
from prepframe.operators.joins import join_per_key
from prepframe.operators.ranks import group_quantiles
from prepframe.operators.stacking import stacked


def fill_constant(df: DataFrame, values: Mapping[str, object], blank_text: bool = False) -> DataFrame:
    """Replace nulls (and, with ``blank_text``, empty strings) by a constant per column."""
    fills = {}
    for c, v in values.items():
        x = F.col(c)
        missing = x.isNull() | (x == F.lit("")) if blank_text and isinstance(v, str) else x.isNull()
        fills[c] = F.when(missing, F.lit(v).cast(df.schema[c].dataType)).otherwise(x)
    return df.withColumns(fills)


def column_medians(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row with ``<col>`` = exact median (mean of the middle two) of each column's finite values."""
    cols = list(cols)
    out = None
    for c in cols:
        q = group_quantiles(df, c, [0.5], [c])
        out = q.select(c) if out is None else out.crossJoin(q.select(c))
    return out


def fill_median(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill nulls with the column's exact median, as double."""
    cols = list(cols)
    med = column_medians(df, cols).select(*[F.col(c).alias(f"_med_{c}") for c in cols])
    joined = stats_join(df, med)
    return joined.withColumns({c: F.coalesce(finite_double(c), F.col(f"_med_{c}")) for c in cols}).drop(
        *[f"_med_{c}" for c in cols])


def column_modes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row with each column's most frequent non-null value; ties to the lowest value.

    Counts per (column, value) are a plain shuffle aggregate, so one dominant
    value costs nothing extra.
    """
    cols = list(cols)
    counts = stacked(df, [F.struct(F.lit(c).alias("_c"), F.col(c).cast("string").alias("_v")) for c in cols]).where(F.col("_v").isNotNull()).groupBy("_c", "_v").agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy("_c").agg(F.min_by("_v", F.struct(-F.col("_n"), F.col("_v"))).alias("_mode"))
    return best.agg(*[F.max(F.when(F.col("_c") == c, F.col("_mode"))).alias(c) for c in cols])


def fill_mode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill nulls with the column's most frequent value (ties to the first in code-point order)."""
    cols = list(cols)
    modes = column_modes(df, cols).select(*[F.col(c).alias(f"_mode_{c}") for c in cols])
    joined = stats_join(df, modes)
    return joined.withColumns({
        c: F.coalesce(F.col(c), F.col(f"_mode_{c}").cast(df.schema[c].dataType)) for c in cols
    }).drop(*[f"_mode_{c}" for c in cols])


def fill_group_median(df: DataFrame, col: str, by: Sequence[str]) -> DataFrame:
    """Fill nulls in ``col`` with the exact median of its group, as double.

    A group with no value stays null.  The median table has one row per group.
    """
    by = list(by)
    med = group_quantiles(df, col, [0.5], ["_gmed"], by=by).drop("n")
    joined = join_per_key(df, med, by)
    return joined.withColumn(col, F.coalesce(F.col(col).cast("double"), F.col("_gmed"))).drop("_gmed")


def group_modes(df: DataFrame, col: str, by: Sequence[str]) -> DataFrame:
    """Most frequent non-null value of ``col`` per group (ties to the lowest), one row per group."""
    by = list(by)
    counts = df.where(F.col(col).isNotNull()).groupBy(*by, col).agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(*by).agg(F.min_by(col, F.struct(-F.col("_n"), F.col(col))).alias("_gmode"))


def fill_group_mode(df: DataFrame, col: str, by: Sequence[str]) -> DataFrame:
    """Fill nulls in ``col`` with its group's most frequent value."""
    by = list(by)
    joined = join_per_key(df, group_modes(df, col, by), by)
    return joined.withColumn(col, F.coalesce(F.col(col), F.col("_gmode"))).drop("_gmode")


def presence_flags(df: DataFrame, cols: Sequence[str], suffix: str = "_present") -> DataFrame:
    """Add a 0/1 has-a-value flag per column, keeping the column."""
    return df.withColumns({c + suffix: F.col(c).isNotNull().cast("int") for c in cols})


def compare_summary(versions: Mapping[str, DataFrame], col: str) -> DataFrame:
    """Missing count, mean and maximum of ``col`` in each named version, stacked by ``method``."""
    parts = []
    for name, d in versions.items():
        x: Column = finite_double(col)
        parts.append(d.agg(F.lit(name).alias("method"), F.count(F.lit(1)).alias("n_rows"),
                           F.count_if(x.isNull()).cast("bigint").alias("n_missing"),
                           F.avg(x).alias("mean"), F.max(x).alias("max")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
