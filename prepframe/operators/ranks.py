"""Distributed ranks, order statistics and exact quantiles.

A window ordered over a whole column runs in one task, and Spark's exact
``percentile`` keeps every distinct value of a group in one buffer.  Both
break when one group holds a large share of a big table.  The operators here
compute exact ranks with bounded tasks instead:

1. Cut points per column come from one ``percentile_approx`` pass (a bounded
   sketch per partition).  They only balance the work; results stay exact.
2. ``Bucketizer`` assigns each value its bucket by binary search (JVM side).
3. Rows are reduced to counts per (group, bucket, value) with map-side
   partial aggregation, so a hot value becomes one row with a large count.
4. A running sum inside each (group, bucket) window gives the rows below a
   value within its bucket; a running sum over the small per-bucket totals
   table gives each bucket's offset.

The result, one row per distinct (group, value) with ``n`` and ``below``
(rows of the group strictly smaller), answers every rank question exactly:
midranks, order statistics, type-7 quantiles, hinges, ECDF steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prepframe.context import rank_buckets
from prepframe.functions.columns import finite_double
from prepframe.operators.joins import join_per_key
from prepframe.operators.stacking import stacked

BUCKET = "_bucket"
INF = float("inf")


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column | None:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def add_buckets(df: DataFrame, cols: Sequence[str], buckets: int | None = None,
                prefix: str = "_b_") -> DataFrame:
    """Add ``prefix + col`` bucket numbers that are monotone in each column's value.

    Non-finite values get a null bucket.  The bucket count follows the row
    count (see ``rank_buckets``); with one bucket no further pass is made.
    Cut points come from ``percentile_approx`` over a sample of about a
    hundred rows per bucket: they only balance the rank windows.
    """
    cols = list(cols)
    spark = df.sparkSession
    if buckets is None:
        rows = df.count()
        n_buckets = rank_buckets(spark, rows)
    else:
        rows, n_buckets = None, buckets
    if n_buckets <= 1 or not cols:
        return df.withColumns({prefix + c: F.when(finite_double(c).isNotNull(), F.lit(0.0))
                               for c in cols})
    probs = [i / n_buckets for i in range(1, n_buckets)]
    accuracy = max(1000, 10 * n_buckets)
    source = df
    if rows:
        fraction = min(1.0, 100.0 * n_buckets / rows)
        if fraction < 1.0:
            source = df.sample(fraction=fraction, seed=17)
    cut_row = source.agg(*[
        F.percentile_approx(finite_double(c), probs, accuracy).alias(f"c{i}")
        for i, c in enumerate(cols)
    ]).first()
    splits = []
    for i, _ in enumerate(cols):
        cuts = sorted({float(v) for v in (cut_row[f"c{i}"] or []) if v is not None})
        splits.append([-INF] + (cuts or [0.0]) + [INF])
    tmp_in = [f"_bv_{i}" for i in range(len(cols))]
    tmp_out = [prefix + c for c in cols]
    # Adding zero makes -0.0 the same value as 0.0, as it is in grouping and joins but not in the binary search.
    staged = df.withColumns({t: finite_double(c) + 0.0 for t, c in zip(tmp_in, cols)})
    bucketizer = Bucketizer(splitsArray=splits, inputCols=tmp_in, outputCols=tmp_out,
                            handleInvalid="keep")
    return bucketizer.transform(staged).drop(*tmp_in)


def long_values(df: DataFrame, cols: Sequence[str], ids: Sequence[str] = (),
                name: str = "column_name", value: str = "value",
                with_buckets: bool = True, buckets: int | None = None) -> DataFrame:
    """Finite values of ``cols`` in long form: (ids..., name, value[, _bucket])."""
    base = add_buckets(df, cols, buckets) if with_buckets else df
    cells = [F.struct(F.lit(c).alias(name), finite_double(c).alias(value), *([F.col("_b_" + c).alias(BUCKET)] if with_buckets else []))
             for c in cols]
    return stacked(base, cells, ids).where(F.col(value).isNotNull())


def prefix_counts(long_df: DataFrame, groups: Sequence[str], value: str = "value",
                  bucket: str = BUCKET, flags: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Exact rank table of ``value`` within each group.

    Returns ``(ranked, sizes)``:

    * ``ranked``: one row per distinct (groups..., value) with ``n`` (rows with
      that value) and ``below`` (rows of the group with a smaller value).
    * ``sizes``: one row per group with ``n_group``.

    For each boolean column in ``flags``, ``n_<flag>`` and ``below_<flag>`` count
    only the rows where it is true, so one table ranks many subsets of the rows.
    ``bucket`` must be non-decreasing in ``value`` (see ``add_buckets``).
    """
    groups = list(groups)
    ends = ["", *[f"_{f}" for f in flags]]
    counts = long_df.groupBy(*groups, bucket, value).agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.col(f)).alias(f"n_{f}") for f in flags])
    in_bucket = Window.partitionBy(*groups, bucket).orderBy(value).rowsBetween(
        Window.unboundedPreceding, -1)
    local = counts.withColumns({f"_below_in{e}": F.coalesce(F.sum(f"n{e}").over(in_bucket), F.lit(0)) for e in ends})
    totals = counts.groupBy(*groups, bucket).agg(*[F.sum(f"n{e}").alias(f"_bn{e}") for e in ends])
    across = Window.partitionBy(*groups).orderBy(bucket)
    offsets = totals.select(
        *groups, bucket,
        *[F.coalesce(F.sum(f"_bn{e}").over(across.rowsBetween(Window.unboundedPreceding, -1)),
                     F.lit(0)).alias(f"_off{e}") for e in ends],
        F.sum("_bn").over(Window.partitionBy(*groups)).alias("n_group"),
    )
    joined = local.join(offsets, on=_null_safe_on(local, offsets, groups + [bucket]))
    ranked = joined.select(
        *[local[g] for g in groups], local[value], *[local[f"n{e}"] for e in ends],
        *[(offsets[f"_off{e}"] + local[f"_below_in{e}"]).alias(f"below{e}") for e in ends],
        offsets["n_group"],
    )
    sizes = offsets.select(*groups, "n_group").distinct()
    return ranked, sizes


def order_statistics(ranked: DataFrame, targets: DataFrame, groups: Sequence[str],
                     k: str = "k", value: str = "value") -> DataFrame:
    """Value of the k-th smallest row (1-based) for each target row.

    ``targets`` holds (groups..., k, any other columns) and is small (one row per
    group and requested rank), so it is broadcast.
    """
    groups = list(groups)
    t = F.broadcast(targets)
    cond = (ranked["below"] < t[k]) & (t[k] <= ranked["below"] + ranked["n"])
    keys = _null_safe_on(ranked, targets, groups)
    cond = cond if keys is None else keys & cond
    return ranked.join(t, on=cond).select(t["*"], ranked[value].alias("_stat"))


def quantiles_from_ranks(ranked: DataFrame, sizes: DataFrame, groups: Sequence[str],
                         probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Type-7 quantiles (position 1 + (n - 1)p, linear interpolation) per group.

    Returns (groups..., n, names...) for groups with at least one value.
    """
    groups = list(groups)
    spec = F.array(*[F.struct(F.lit(i).alias("_pi"), F.lit(float(p)).alias("_p"))
                     for i, p in enumerate(probs)])
    targets = (sizes.select(*groups, "n_group", F.explode(spec).alias("_t"))
               .select(*groups, "n_group", "_t._pi", "_t._p")
               .withColumn("_h", 1.0 + (F.col("n_group") - 1) * F.col("_p"))
               .withColumn("_klo", F.floor("_h"))
               .withColumn("_khi", F.ceil("_h"))
               .withColumn("k", F.explode(F.array_distinct(F.array("_klo", "_khi")))))
    picked = order_statistics(ranked, targets, groups)
    per_prob = picked.groupBy(*groups, "n_group", "_pi", "_h", "_klo").agg(
        F.max(F.when(F.col("k") == F.col("_klo"), F.col("_stat"))).alias("_lo"),
        F.max(F.when(F.col("k") == F.col("_khi"), F.col("_stat"))).alias("_hi"),
    ).withColumn("_q", F.col("_lo") + (F.col("_h") - F.col("_klo")) * (F.col("_hi") - F.col("_lo")))
    return per_prob.groupBy(*groups).agg(
        F.first("n_group").alias("n"),
        *[F.max(F.when(F.col("_pi") == i, F.col("_q"))).alias(nm) for i, nm in enumerate(names)],
    )


def column_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                     names: Sequence[str], name: str = "column_name") -> DataFrame:
    """Exact type-7 quantiles of the finite values of each column: (name, n, names...)."""
    long = long_values(df, cols, name=name)
    ranked, sizes = prefix_counts(long, [name])
    return quantiles_from_ranks(ranked, sizes, [name], probs, names)


def group_quantiles(df: DataFrame, col: str, probs: Sequence[float], names: Sequence[str],
                    by: Sequence[str] = ()) -> DataFrame:
    """Exact type-7 quantiles of the finite values of ``col`` per group of ``by``.

    Null group keys form their own group.  Buckets come from global cut
    points of ``col``, so a group holding most rows is still split across
    many tasks.
    """
    by = list(by)
    staged = add_buckets(df.select(*by, col), [col])
    long = staged.select(*by, finite_double(col).alias("value"),
                         F.col("_b_" + col).alias(BUCKET)).where(F.col("value").isNotNull())
    ranked, sizes = prefix_counts(long, by)
    return quantiles_from_ranks(ranked, sizes, by, probs, names)


def value_ranks(df: DataFrame, col: str, by: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Rank table (by..., value, n, below, n_group) of the finite values of ``col``."""
    by = list(by)
    staged = add_buckets(df.select(*by, col), [col])
    long = staged.select(*by, finite_double(col).alias("value"),
                         F.col("_b_" + col).alias(BUCKET)).where(F.col("value").isNotNull())
    return prefix_counts(long, by)


def midranks(df: DataFrame, col: str, key: str, by: Sequence[str] = (),
             out: str = "rank") -> DataFrame:
    """Average rank of each row's finite ``col`` value within its group (ties share).

    Returns (key, out) for every input row; null where the value is not finite.
    """
    by = list(by)
    ranked, _ = value_ranks(df, col, by)
    ranks = ranked.select(*by, "value", (F.col("below") + (F.col("n") + 1) / 2.0).alias(out))
    rows = df.select(key, *by, finite_double(col).alias("value"))
    return join_per_key(rows, ranks, [*by, "value"]).select(key, out)


def group_cut_points(df: DataFrame, group: str, value: str, n_buckets: int) -> dict:
    """Per-group cut points (``n_buckets - 1`` approximate quantiles) of ``value``.

    One ``percentile_approx`` aggregate grouped by ``group``; the result has one
    row per group and is collected (it is as small as the number of groups).
    """
    if n_buckets <= 1:
        return {}
    probs = [i / n_buckets for i in range(1, n_buckets)]
    rows = df.groupBy(group).agg(
        F.percentile_approx(F.col(value), probs, max(1000, 10 * n_buckets)).alias("_cuts")).collect()
    return {r[group]: sorted({float(v) for v in (r["_cuts"] or []) if v is not None}) for r in rows}


def bucketize_by_group(df: DataFrame, group: str, value: str, cuts: dict, out: str = BUCKET) -> DataFrame:
    """Bucket number of ``value`` under the cut points of its own group.

    ``cuts`` is either a dict of cut points per group or one list shared by
    every group.

    Each group gets its own Bucketizer input column, so the lookup is a binary
    search in the JVM.  Groups without cut points (and an empty ``cuts``) use
    bucket 0.
    """
    if not cuts:
        return df.withColumn(out, F.lit(0.0))
    if isinstance(cuts, (list, tuple)):
        splits = [-INF] + list(cuts) + [INF]
        return Bucketizer(splits=splits, inputCol="_gb_in", outputCol=out, handleInvalid="keep").transform(
            df.withColumn("_gb_in", finite_double(value) + 0.0)).drop("_gb_in")
    keys = list(cuts)
    ins = [f"_gb_in_{i}" for i in range(len(keys))]
    outs = [f"_gb_out_{i}" for i in range(len(keys))]
    staged = df.withColumns({
        i: F.when(F.col(group) == F.lit(k), finite_double(value) + 0.0) for i, k in zip(ins, keys)})
    splits = [[-INF] + (cuts[k] or [0.0]) + [INF] for k in keys]
    bucketed = Bucketizer(splitsArray=splits, inputCols=ins, outputCols=outs,
                          handleInvalid="keep").transform(staged)
    return bucketed.withColumn(out, F.coalesce(*[F.col(o) for o in outs], F.lit(0.0))).drop(*ins, *outs)


def weight_at_or_below(points: DataFrame, queries: DataFrame, group: str, cuts: dict,
                       value: str = "value", weight: str = "w") -> DataFrame:
    """For every query row, the total ``weight`` of points of its group with value <= its value.

    ``points``: (group, value, weight).  ``queries``: (group, value, other columns).
    Points and queries are stacked, bucketed by value under the group's cut
    points, and a running sum inside each (group, bucket) window plus the
    small per-bucket offset table gives the as-of total.  Points sort before
    queries of equal value, so equality counts.
    Returns the query columns plus ``w_le``.
    """
    qcols = [c for c in queries.columns if c not in (group, value)]
    p = points.select(F.col(group), F.col(value).alias("_x"), F.col(weight).cast("bigint").alias("_w"),
                      F.lit(0).alias("_isq"), *[F.lit(None).alias(c) for c in qcols])
    q = queries.select(F.col(group), F.col(value).alias("_x"), F.lit(0).cast("bigint").alias("_w"),
                       F.lit(1).alias("_isq"), *[F.col(c) for c in qcols])
    stacked = bucketize_by_group(p.unionByName(q), group, "_x", cuts)
    within = Window.partitionBy(group, BUCKET).orderBy("_x", "_isq").rowsBetween(
        Window.unboundedPreceding, 0)
    running = stacked.withColumn("_in", F.sum("_w").over(within))
    # Queries weigh nothing but give every bucket they fall in a row, so its offset is known even
    # where the bucket holds no point.
    totals = stacked.groupBy(group, BUCKET).agg(F.sum("_w").alias("_bw"))
    offsets = totals.select(group, BUCKET, F.coalesce(F.sum("_bw").over(
        Window.partitionBy(group).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_off"))
    qrows = running.where(F.col("_isq") == 1)
    joined = qrows.join(offsets, on=[group, BUCKET], how="left")
    return joined.select(F.col(group), F.col("_x").alias(value), *qcols,
                         (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_in")).alias("w_le"))


def row_positions(df: DataFrame, order_cols: Sequence, out: str = "pos") -> DataFrame:
    """Every row with its 1-based position in the order of ``order_cols`` (which must be unique).

    A global sort range-partitions the rows across tasks (a hot value is split
    because the sort key includes a unique column), each task numbers its rows
    with ``monotonically_increasing_id``, and the result is written to the
    shared folder so the numbering is fixed.  Per-partition row counts (one
    row per partition) become offsets that are broadcast back.
    """
    from prepframe.context import write_table

    numbered = df.orderBy(*order_cols).withColumn("_mid", F.monotonically_increasing_id())
    tab = write_table(numbered, "positions").withColumn("_part", F.shiftrightunsigned("_mid", 33))
    counts = tab.groupBy("_part").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.select("_part", F.coalesce(F.sum("_c").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    joined = tab.join(F.broadcast(offsets), "_part")
    local = F.col("_mid") - F.shiftleft(F.col("_part"), 33)
    return joined.withColumn(out, F.col("_off") + local + 1).drop("_mid", "_part", "_off")


def global_cut_points(df: DataFrame, value: str, n_buckets: int) -> list:
    """Cut points of ``value`` over all rows (``n_buckets - 1`` approximate quantiles)."""
    if n_buckets <= 1:
        return []
    probs = [i / n_buckets for i in range(1, n_buckets)]
    row = df.agg(F.percentile_approx(finite_double(value), probs, max(1000, 10 * n_buckets)).alias("c")).first()
    return sorted({float(v) for v in (row["c"] or []) if v is not None})
