"""An index of how an amount moved from period to period, other things being equal."""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepframe.functions.columns import finite_double


def period_index(df: DataFrame, log_amount: Column, period: str, group: str, controls: Mapping[str, Column], z: float = 1.959964) -> DataFrame:
    """(period, n, index, lower, upper): 100 for the first period, the others as a regression of the log amount gives them.

    The regression has the ``controls``, a constant for each ``group`` and one for each later period.  Rows that
    lack any of these are left out.  The groups' constants never appear: taking each group's mean off all columns
    gives the same coefficients, so one row of sums per group is all that is added up, however many groups there
    are.  If the rows don't determine every coefficient, the later periods are null; without rows to spare, only
    their bounds are.
    """
    named = {"_y": log_amount, **{f"_x{i}": c for i, c in enumerate(controls.values())}}
    rows = df.select(F.col(period), F.col(group).alias("_group"), *[finite_double(c).alias(n) for n, c in named.items()]).dropna()
    middle = rows.agg(*[F.avg(n).alias(n) for n in named]).first()
    sizes = {r[0]: r[1] for r in rows.groupBy(period).count().orderBy(period).collect()}
    schema = f"{period} {df.schema[period].dataType.simpleString()}, n bigint, index double, lower double, upper double"
    if not sizes:
        return df.sparkSession.createDataFrame([], schema)
    first, *later = sizes
    # Taking off the overall means first keeps the sums small, so little is lost to rounding.
    terms = [*[F.col(n) - middle[n] for n in list(named)[1:]], *[(F.col(period) == p).cast("double") for p in later], F.col("_y") - middle["_y"]]
    pairs = [(i, j) for i in range(len(terms)) for j in range(i, len(terms))]
    sums = rows.groupBy("_group").agg(F.count("*").alias("n"), *[F.sum(t).alias(f"s{i}") for i, t in enumerate(terms)],
                                      *[F.sum(terms[i] * terms[j]).alias(f"p{i}_{j}") for i, j in pairs])
    within = sums.agg(F.sum("n").alias("n"), F.count("*").alias("groups"),
                      *[F.sum(F.col(f"p{i}_{j}") - F.col(f"s{i}") * F.col(f"s{j}") / F.col("n")).alias(f"w{i}_{j}") for i, j in pairs]).first()
    full = np.array([[within[f"w{min(i, j)}_{max(i, j)}"] for j in range(len(terms))] for i in range(len(terms))])
    cross, own = full[:-1, :-1], full[:-1, -1]
    scale = np.sqrt(np.maximum(np.diag(cross), 0))
    spare = within["n"] - within["groups"] - len(cross)
    out = [(first, sizes[first], 100.0, 100.0, 100.0)]
    known = bool((scale > 1e-9 * math.sqrt(within["n"])).all()) and np.linalg.matrix_rank(cross / np.outer(scale, scale), tol=1e-9) == len(cross)
    if known and later:
        inverse = np.linalg.inv(cross / np.outer(scale, scale)) / np.outer(scale, scale)
        found = inverse @ own
        error = np.sqrt(max(full[-1, -1] - found @ own, 0.0) / spare * np.diag(inverse)) if spare > 0 else None
    for k, p in enumerate(later, len(controls)):
        value = [100 * math.exp(found[k])] if known else [None]
        value += [100 * math.exp(found[k] + side * z * error[k]) for side in (-1, 1)] if known and spare > 0 else [None, None]
        out.append((p, sizes[p], *value))
    return df.sparkSession.createDataFrame(out, schema)
