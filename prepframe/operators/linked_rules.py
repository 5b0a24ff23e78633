"""Consistency rules that share columns: which fields of a row to change, and to what.

A rule is a linear comparison of number columns.  Changing one field to mend a rule can break another, so the
rules are first completed by all rules they imply: eliminating a column from a pair of rules gives one that holds
for the others, whatever that column's value (Fourier-Motzkin elimination).  With these, a set of fields can mend
a row exactly if it meets every broken rule, given or implied (Fellegi and Holt), so the fewest fields are a
smallest set that hits them all.  Rows with the same broken rules share it; it is searched once for each pattern.

New values are then read off the same rules: with the fields before it settled and those after it left open, a
field may take any value between the bounds that the rules leave it.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import combinations
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepframe.functions.columns import finite_double
from prepframe.operators.joins import join_per_key


class Rule(NamedTuple):
    """The sum of factor times column is at most ``limit``, or below it if ``strict``."""

    factors: tuple[tuple[str, Fraction], ...]
    limit: Fraction
    strict: bool = False
    #: The part of the limit that only allows for rounding; new values avoid it where they can.
    slack: Fraction = Fraction(0)


def at_most(factors: Mapping[str, float | Fraction], limit: float | Fraction = 0, strict: bool = False, slack: float | Fraction = 0) -> Rule:
    """Rule that a weighted sum of columns is at most ``limit`` and ``slack``, scaled so that its first factor is 1 or -1."""
    exact = {c: Fraction(str(f)) for c, f in sorted(factors.items()) if f}
    size = abs(next(iter(exact.values()))) if exact else Fraction(1)
    limit, slack = Fraction(str(limit)), Fraction(str(slack))
    return Rule(tuple((c, f / size) for c, f in exact.items()), (limit + slack) / size, strict, slack / size)


def at_least(column: str, limit: float = 0, strict: bool = False) -> Rule:
    return at_most({column: -1}, -limit, strict)


def ordered(*columns: str) -> list[Rule]:
    """Rules that each column is at most the next."""
    return [at_most({a: 1, b: -1}) for a, b in zip(columns, columns[1:])]


def sums_to(total: str, parts: Sequence[str], tolerance: float = 0) -> list[Rule]:
    """Rules that ``total`` is the sum of ``parts``, give or take ``tolerance``."""
    return [at_most({total: sign, **{p: -sign for p in parts}}, slack=tolerance) for sign in (1, -1)]


def _tightest(rules: Sequence[Rule]) -> list[Rule]:
    """Of rules with the same factors the one with the least limit; rules without columns are checked and dropped."""
    best: dict[tuple, Rule] = {}
    for r in rules:
        if not r.factors:
            if r.limit < 0 or (r.strict and r.limit == 0):
                raise ValueError("the rules contradict each other: no row can keep them all")
            continue
        known = best.get(r.factors)
        if known is None or (r.limit, not r.strict) < (known.limit, not known.strict):
            best[r.factors] = r
    return list(best.values())


def _without(rules: Sequence[Rule], column: str) -> list[Rule]:
    """What ``rules`` say about the other columns when ``column`` may have any value."""
    above, below, rest = [], [], []
    for r in rules:
        factor = dict(r.factors).get(column, 0)
        (above if factor > 0 else below if factor < 0 else rest).append((r, factor))
    for r, f in above:
        for s, g in below:
            both = {c: dict(r.factors).get(c, Fraction(0)) / f - dict(s.factors).get(c, Fraction(0)) / g for c in {*dict(r.factors), *dict(s.factors)}}
            slack = r.slack / f - s.slack / g
            rest.append((at_most(both, r.limit / f - s.limit / g - slack, r.strict or s.strict, slack), 0))
    return _tightest([r for r, _ in rest])


def linked_groups(rules: Sequence[Rule]) -> list[set[str]]:
    """The columns of rules that share columns, directly or through others."""
    groups: list[set[str]] = []
    for r in rules:
        own = {c for c, _ in r.factors}
        groups = [g for g in groups if not g & own] + [own.union(*(g for g in groups if g & own))]
    return groups


def complete(rules: Sequence[Rule]) -> list[Rule]:
    """``rules`` and all rules that follow from them for fewer columns.

    The work doubles with each column of a linked group, so groups should stay below about fifteen columns.
    """
    found: list[Rule] = []
    for group in linked_groups(rules):
        left = {frozenset(): _tightest([r for r in rules if r.factors and {c for c, _ in r.factors} <= group])}
        for size in range(1, len(group) + 1):
            for gone in map(frozenset, combinations(sorted(group), size)):
                last = max(gone)
                left[gone] = _without(left[gone - {last}], last)
        found += [r for own in left.values() for r in own]
    return sorted(_tightest(found))


#: Prefix of the columns that hold each field as a finite number.
NUMBER = "_number_"


def _with_numbers(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    fields = {c for r in rules for c, _ in r.factors}
    return df.withColumns({NUMBER + c: finite_double(c) for c in df.columns if c in fields})


def _total(rule: Rule, skipped: str | None = None) -> Column:
    """The rule's sum, without the ``skipped`` column; null if a number is missing."""
    terms = [F.col(NUMBER + c) if f == 1 else -F.col(NUMBER + c) if f == -1 else float(f) * F.col(NUMBER + c) for c, f in rule.factors if c != skipped]
    return sum(terms[1:], terms[0]) if terms else F.lit(0.0)


def _broken(rules: Sequence[Rule]) -> Column:
    """Numbers of the rules that a row breaks; a rule with a missing value can't be broken."""
    fails = [_total(r) >= float(r.limit) if r.strict else _total(r) > float(r.limit) for r in rules]
    return F.array_compact(F.array(*[F.when(fail, F.lit(i)) for i, fail in enumerate(fails)]))


def smallest_hitting_set(sets: Sequence[set[str]], order: Sequence[str]) -> list[str]:
    """The fewest columns of which each set holds one; of several such choices the first in ``order``."""
    chosen: list[str] = []
    groups: list[list[set[str]]] = []
    for own in sets:
        touching = [g for g in groups if any(own & other for other in g)]
        groups = [g for g in groups if g not in touching] + [[own, *(s for g in touching for s in g)]]
    for group in groups:
        columns = sorted(set().union(*group), key=order.index)
        chosen += next(c for n in range(1, len(columns) + 1) for c in combinations(columns, n) if all(s & set(c) for s in group))
    return sorted(chosen, key=order.index)


def localize_linked(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``df`` with ``changed``: the fewest fields to change so that the row can keep all ``rules``, in table order.

    Missing values are never changed: they may stand for any value that lets the row pass.
    """
    known = complete(rules)
    columns = [{c for c, _ in r.factors} for r in known]
    order = df.columns

    def choose(patterns: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in patterns:
            part["changed"] = [smallest_hitting_set([columns[i] for i in numbers], order) for numbers in part["_broken"]]
            yield part

    marked = _with_numbers(df, known).withColumn("_broken", _broken(known)).select(*order, "_broken")
    patterns = marked.select("_broken").distinct().mapInPandas(choose, "_broken array<int>, changed array<string>")
    return join_per_key(marked, patterns, ["_broken"]).drop("_broken")


def repair_linked(located: DataFrame, rules: Sequence[Rule], preferred: Mapping[str, Column] | None = None) -> DataFrame:
    """``located`` with new values in its ``changed`` fields, so that every row keeps all ``rules``.

    Each field takes its ``preferred`` value (by default the one it has) or the nearest value that the rules
    allow, given the fields that stay and those already settled.  Whole-number columns need rules whose bounds
    are whole numbers.  Only rows with changed fields go through the search for new values.
    """
    known, preferred = complete(rules), dict(preferred or {})
    changes = F.coalesce(F.size("changed") > 0, F.lit(False))
    opened = _with_numbers(located.where(changes), known)
    fields = [c for c in located.columns if NUMBER + c in opened.columns]
    opened = opened.withColumns({f"_wish_{c}": F.coalesce(finite_double(preferred[c]), F.col(NUMBER + c)) if c in preferred else F.col(NUMBER + c)
                                 for c in fields})
    opened = opened.withColumns({NUMBER + c: F.when(~F.array_contains("changed", c), F.col(NUMBER + c)) for c in fields})
    for c in fields:
        about = [(r, dict(r.factors)[c]) for r in known if c in dict(r.factors)]

        def nearest_bound(side: int, exact: bool) -> Column:
            """Least upper (``side`` 1) or greatest lower bound; a rule with fields that are still open gives null and is passed over."""
            bounds = [(float(r.limit - r.slack * exact) - _total(r, c)) / float(f) for r, f in about if f * side > 0]
            return (F.least if side > 0 else F.greatest)(*bounds, F.lit(None).cast("double"), F.lit(None).cast("double"))

        value = F.col(f"_wish_{c}")
        for exact in sorted({bool(r.slack) for r, _ in about} | {False}, reverse=True):
            value = F.greatest(F.least(value, nearest_bound(1, exact)), nearest_bound(-1, exact))
        if any(r.strict for r, _ in about):  # a strict bound itself is not allowed: go halfway to the other bound, or one beyond
            low, high = nearest_bound(-1, False), nearest_bound(1, False)
            value = F.when((value <= low) | (value >= high), F.coalesce((low + high) / 2, low + 1, high - 1)).otherwise(value)
        opened = opened.withColumn(NUMBER + c, F.when(F.array_contains("changed", c), value).otherwise(F.col(NUMBER + c)))
    new = {c: F.when(F.array_contains("changed", c), F.col(NUMBER + c).cast(located.schema[c].dataType)).otherwise(F.col(c)) for c in fields}
    return located.where(~changes).unionByName(opened.withColumns(new).select(located.columns))


def described(rule: Rule) -> str:
    """A rule as text, such as ``-1 b +1 a <= 0``."""
    return f"{' '.join(f'{float(f):+g} {c}' for c, f in rule.factors)} {'<' if rule.strict else '<='} {float(rule.limit):g}"


def breaking_rows(df: DataFrame, rules: Sequence[Rule], key: str) -> DataFrame:
    """(rule, key): the rows that break each of the given rules."""
    names = F.array(*[F.lit(described(r)) for r in rules])
    return _with_numbers(df, rules).select(F.explode(_broken(rules)).alias("_rule"), key).select(F.get(names, F.col("_rule")).alias("rule"), key)
