"""Fewest fields to change under rules that share columns, against trying all subsets."""

from __future__ import annotations

import math
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from prepframe.operators import linked_rules as lr

RULES = [*lr.ordered("a", "b", "c"), *lr.sums_to("d", ["e", "f"], 0.001), lr.at_least("d"), lr.at_least("e"), lr.at_least("f", 1, strict=True)]
COLUMNS = ["a", "b", "c", "d", "e", "f"]


def can_pass(row: dict) -> bool:
    """Whether values for the missing fields exist that keep RULES, worked out by hand for these rules."""
    a, b, c, d, e, f = (row[k] for k in COLUMNS)
    chain = [x for x in (a, b, c) if x is not None]
    if chain != sorted(chain) or any(x is not None and x < 0 for x in (d, e)) or (f is not None and f <= 1):
        return False
    if d is None:
        return True
    if e is not None and f is not None:
        return abs(d - e - f) <= 0.001
    if e is None and f is None:
        return d > 1 - 0.001
    return d - (e if e is not None else f) >= -0.001 if e is None else d - e > 1 - 0.001


def fewest(row: dict) -> int:
    present = [c for c in COLUMNS if row[c] is not None]
    return next(n for n in range(len(present) + 1) for s in combinations(present, n) if can_pass({**row, **dict.fromkeys(s)}))


@pytest.fixture(scope="module")
def repaired(spark):
    draw = random.Random(1)
    rows = [(i, *[None if draw.random() < 0.15 else float(draw.randint(-1, 4)) for _ in COLUMNS]) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, " + ", ".join(f"{c} double" for c in COLUMNS))
    done = lr.repair_linked(lr.localize_linked(df, RULES), RULES)
    return {r["id"]: r.asDict() for r in df.collect()}, [r.asDict() for r in done.collect()], done


def test_as_few_fields_change_as_any_subset_allows(repaired):
    given, rows, _ = repaired
    assert len(rows) == len(given)
    for r in rows:
        old = given[r["id"]]
        assert len(r["changed"]) == fewest(old) and can_pass(r), (old, r)
        assert all((r[c] != old[c]) == (c in r["changed"]) for c in COLUMNS) and all(r[c] is not None for c in r["changed"])


def test_a_second_repair_changes_nothing(repaired):
    _, _, done = repaired
    assert lr.localize_linked(done.drop("changed"), RULES).where("size(changed) > 0").count() == 0


def test_contradicting_rules_are_refused():
    with pytest.raises(ValueError):
        lr.complete([lr.at_least("a", 2), lr.at_most({"a": 1}, 1)])


def test_rows_without_changes_skip_the_search_for_new_values(spark):
    @F.udf("double")
    def wish(changed):
        assert changed, "searched for a row that stays as it is"
        return 5.0

    located = spark.createDataFrame([(1, 2.0, []), (2, -1.0, ["a"]), (3, 4.0, None)], "id long, a double, changed array<string>")
    repaired = lr.repair_linked(located, [lr.at_least("a", 0)], {"a": wish("changed")})
    assert {r["id"]: r["a"] for r in repaired.collect()} == {1: 2.0, 2: 5.0, 3: 4.0}
