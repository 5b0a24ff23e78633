"""Joining rows to a table with one row per key, whatever the share of rows that one key holds.

A small table is broadcast, after its written rows have been counted.  For a larger one, the rows of common keys
meet a broadcast extract of it and never shuffle; only the other rows are shuffled by their key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepframe.context import write_table

#: A key is common if more than one row in so many holds it, so there are fewer common keys than this.
SHARES = 1000


def same_keys(keys: Sequence[str], prefix: str) -> Column:
    """Equality of each key with its prefixed counterpart; null is an ordinary value."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(prefix + k))
    return cond


def join_per_key(rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """``rows`` with the other columns of ``table``, which has at most one row per combination of ``keys``.

    ``how`` is ``left`` or ``inner``.  Nulls match nulls.  Tables of up to ``prepframe.broadcastRows`` rows
    (200,000 by default) are broadcast.
    """
    keys = list(keys)
    added = [c for c in table.columns if c not in keys]
    named = write_table(table.select(*[F.col(k).alias(f"_t_{k}") for k in keys], *added, F.lit(True).alias("_met")), "keyed")
    gone = ["_met", *[f"_t_{k}" for k in keys]]
    match = same_keys(keys, "_t_")
    if named.count() <= int(rows.sparkSession.conf.get("prepframe.broadcastRows", "200000")):
        return rows.join(F.broadcast(named), match, how).drop(*gone)
    common = rows.groupBy(*keys).agg(F.count("*").alias("_n")).where(F.col("_n") > rows.count() / SHARES)
    common = write_table(common.join(named, match, "left").select(*[F.col(k).alias(f"_c_{k}") for k in keys], *added, "_met", "_n"), "common-keys")
    marked = rows.join(F.broadcast(common), same_keys(keys, "_c_"), "left")
    settled = marked.where("_n IS NOT NULL" if how == "left" else "_met")
    rest = rows.join(F.broadcast(common.select(*[f"_c_{k}" for k in keys])), same_keys(keys, "_c_"), "left_anti")
    return settled.select(*rows.columns, *added).unionByName(rest.join(named, match, how).select(*rows.columns, *added))
