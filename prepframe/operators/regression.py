"""Regressions whose sums Spark computes and whose small systems of equations the driver solves."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepframe.context import write_table

NORMAL_95 = 1.959964


def logistic_odds(df: DataFrame, outcome: Column, terms: Mapping[str, Column], steps: int = 40) -> DataFrame:
    """Odds ratios of a logistic regression with their 95 percent intervals: (term, n, odds_ratio, lower, upper).

    ``outcome`` is 0 or 1 and no value may be null.  Rows with equal values are counted once and for all, so each of
    Newton's steps sums over distinct rows only.  If the likelihood has no single finite maximum (a term that
    separates the outcomes or depends on the others, or no rows), the estimates are null.
    """
    names = list(terms)
    xs = ["_x0", *[f"_x{i + 1}" for i in range(len(names))]]
    rows = df.select(F.lit(1.0).alias("_x0"), *[terms[t].cast("double").alias(x) for t, x in zip(names, xs[1:])],
                     outcome.cast("double").alias("_y"))
    rows = write_table(rows.groupBy(*xs, "_y").agg(F.count(F.lit(1)).alias("_n")), "regression-rows")
    size = rows.agg(F.sum("_n"), *[F.max(F.abs(F.col(x))) for x in xs]).first()
    scale = np.array([s or 1.0 for s in size[1:]])
    b, odds, p = np.zeros(len(xs)), None, len(xs)
    for _ in range(steps if size[0] else 0):
        eta = sum((F.lit(float(c / s)) * F.col(x) for c, s, x in zip(b, scale, xs)), F.lit(0.0))
        staged = rows.withColumn("_p", 1 / (1 + F.exp(-eta))).withColumn("_w", F.col("_n") * F.col("_p") * (1 - F.col("_p")))
        sums = staged.agg(*[F.sum(F.col("_n") * (F.col("_y") - F.col("_p")) * F.col(x)) for x in xs],
                          *[F.sum(F.col("_w") * F.col(xs[i]) * F.col(xs[j])) for i in range(p) for j in range(i, p)]).first()
        gradient, information = np.array(sums[:p]) / scale, np.zeros((p, p))
        information[np.triu_indices(p)] = sums[p:]
        information = (information + np.triu(information, 1).T) / np.outer(scale, scale)
        # Towards a separated outcome the information vanishes in some direction while the steps stay long.
        if not np.isfinite(information).all() or np.linalg.eigvalsh(information / size[0])[0] < 1e-11:
            break
        step = np.linalg.solve(information, gradient)
        b = b + step * min(1.0, 20 / np.abs(step).max()) if step.any() else b
        if np.abs(step).max() < 1e-9:
            odds = b / scale, np.sqrt(np.diag(np.linalg.inv(information))) / scale
            break
    found = [(t, int(size[0] or 0), *([None] * 3 if odds is None else [float(np.exp(odds[0][i] + z * odds[1][i])) for z in (0, -NORMAL_95, NORMAL_95)]))
             for i, t in enumerate(names, 1)]
    return df.sparkSession.createDataFrame(found, "term string, n bigint, odds_ratio double, lower double, upper double")
