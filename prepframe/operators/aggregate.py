"""Grouped aggregates, contingency tables and frequency tables.

All of these are hash aggregates: Spark adds a partial aggregate before each
shuffle, so a hot key costs one row per map task, not one row per input row.
Where a result needs totals (percentages, margins) the totals come from a
window over the already aggregated table, which is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prepframe.functions.columns import finite_double
from prepframe.operators.stacking import stacked


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left",
                    small_right: bool = False) -> DataFrame:
    """Join on ``keys`` treating null as an ordinary value; keeps the left key columns.

    ``small_right`` marks ``right`` as a per-group statistics table (one row per
    group), which is broadcast instead of shuffling ``left``.
    """
    keys = list(keys)
    if not keys:
        return left.crossJoin(F.broadcast(right))
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    r = F.broadcast(r) if small_right else r
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(r, on=cond, how=how).drop(*[f"_r_{k}" for k in keys])


def stats_join(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Attach a one-row statistics table to every row (broadcast, no shuffle of ``df``)."""
    return df.crossJoin(F.broadcast(stats))


def group_stats(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Count, mean, min, max, sample sd and variance of the finite values of ``col``."""
    x = finite_double(col)
    return df.groupBy(*by).agg(
        F.count(x).alias("n"), F.avg(x).alias("mean"), F.min(x).alias("min"),
        F.max(x).alias("max"), F.stddev_samp(x).alias("sd"), F.var_samp(x).alias("variance"))


def shape_moments(x: Column) -> list[Column]:
    """Population skewness m3 / m2^1.5 and non-excess kurtosis m4 / m2^2 of ``x``.

    Null when the values are constant (m2 = 0) or absent.
    """
    spread = F.var_pop(x) > 0
    return [F.when(spread, F.skewness(x)).alias("skewness"),
            F.when(spread, F.kurtosis(x) + 3.0).alias("kurtosis")]


def crosstab(df: DataFrame, row: str, col: str) -> DataFrame:
    """Counts of every (row, col) level pair over the levels present, zero cells included.

    Rows with a null on either side are left out.  The level grid is the
    product of two small distinct-level tables.
    """
    kept = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    counts = kept.groupBy(row, col).agg(F.count(F.lit(1)).alias("n"))
    rows = counts.select(row).distinct()
    cols = counts.select(col).distinct()
    grid = rows.crossJoin(F.broadcast(cols))
    return (grid.join(counts, on=[row, col], how="left")
            .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint")))


def crosstab_margins(df: DataFrame, row: str, col: str, total: str = "Total") -> DataFrame:
    """``crosstab`` plus row totals, column totals and the grand total, levels as text."""
    cells = crosstab(df, row, col)
    as_text = cells.select(F.col(row).cast("string").alias("_r"), F.col(col).cast("string").alias("_c"), "n")
    cube = as_text.cube("_r", "_c").agg(F.sum("n").alias("n"),
                                        F.grouping("_r").alias("_gr"), F.grouping("_c").alias("_gc"))
    return cube.select(
        F.when(F.col("_gr") == 1, F.lit(total)).otherwise(F.col("_r")).alias("class"),
        F.when(F.col("_gc") == 1, F.lit(total)).otherwise(F.col("_c")).alias("outcome"),
        F.col("n").cast("bigint").alias("n"))


def crosstab_percent(cells: DataFrame, margin: str, out: str = "pct") -> DataFrame:
    """Percent of each cell within its ``margin`` level (row or column percentages).

    Null when the margin level has no rows.
    """
    total = F.sum("n").over(Window.partitionBy(margin))
    return cells.withColumn(out, F.try_divide(100.0 * F.col("n"), total.cast("double")))


def outcome_shares(df: DataFrame, by: Sequence[str], outcome: str) -> DataFrame:
    """Share of each outcome within its group: the data of a 100 percent stacked bar."""
    by = list(by)
    counts = df.groupBy(*by, outcome).agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy(*by)))


def frequency_table(df: DataFrame, col: str) -> DataFrame:
    """Count, percent, cumulative count and cumulative percent per level, in level order.

    Levels sort ascending with null last.  The running sums are over the
    per-level table (one row per level), never over the input rows.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    all_rows = F.sum("n").over(Window.partitionBy())
    running = Window.orderBy(F.asc_nulls_last(col)).rowsBetween(Window.unboundedPreceding, 0)
    return counts.select(
        col, "n",
        (100.0 * F.col("n") / all_rows).alias("pct"),
        F.sum("n").over(running).alias("cum_n"),
        (100.0 * F.sum("n").over(running) / all_rows).alias("cum_pct"))


def long_text(df: DataFrame, cols: Sequence[str], name: str = "column_name",
              value: str = "level") -> DataFrame:
    """Text columns stacked to (name, value) in one pass, nulls kept."""
    return stacked(df, [F.struct(F.lit(c).alias(name), F.col(c).cast("string").alias(value)) for c in cols])


def top_levels(df: DataFrame, cols: Sequence[str], k: int = 15) -> DataFrame:
    """The ``k`` most frequent values of every column, null counted as a value.

    Ties go to the value first in code-point order, null last.  The per-column
    limit is a ranking over the (column, level) count table.
    """
    counts = long_text(df, cols).groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc_nulls_last("level"))
    return (counts.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("column_name", "rank", "level", "n"))


def _as_text(df: DataFrame, c: str) -> Column:
    """A value as text that is equal for equal values; adding 0.0 makes one zero of 0.0 and -0.0."""
    value = F.col(c) + F.lit(0.0).cast(df.schema[c].dataType) if df.schema[c].dataType.typeName() in ("double", "float") else F.col(c)
    return value.cast("string")


def distinct_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct non-null values per column, plus one when the column holds a null.

    Computed as a count of distinct (column, value) pairs in one shuffle, so
    memory does not depend on how many distinct values a single column holds.
    Values are compared in their own type (doubles by value, text exactly).
    """
    cols = list(cols)
    parts = []
    for c in cols:
        parts.append(F.struct(F.lit(c).alias("column_name"),
                              F.col(c).isNull().alias("is_null"),
                              _as_text(df, c).alias("v")))
    pairs = stacked(df, parts).distinct()
    return pairs.groupBy("column_name").agg(F.count(F.lit(1)).cast("bigint").alias("n_distinct"))


def dominant_share(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Percent of non-null rows holding each column's most frequent value.

    Two aggregation levels: (column, value) counts, then max and sum per column.
    """
    cols = list(cols)
    parts = [F.struct(F.lit(c).alias("column_name"),
                      _as_text(df, c).alias("v"))
             for c in cols]
    counts = stacked(df, parts).where(F.col("v").isNotNull()).groupBy("column_name", "v").agg(
        F.count(F.lit(1)).alias("n"))
    per_col = counts.groupBy("column_name").agg(F.sum("n").alias("n_nonnull"), F.max("n").alias("top_count"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = names.join(F.broadcast(per_col), "column_name", "left")
    return out.select(
        "column_name",
        F.coalesce(F.col("n_nonnull"), F.lit(0)).cast("bigint").alias("n_nonnull"),
        F.coalesce(F.col("top_count"), F.lit(0)).cast("bigint").alias("top_count"),
        F.try_divide(100.0 * F.col("top_count"), F.col("n_nonnull").cast("double")).alias("dominant_pct"))
