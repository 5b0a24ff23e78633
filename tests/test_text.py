"""Quoted text in ranges of a few bytes against Python's own reader and Spark's reader of whole files."""

from __future__ import annotations

import csv

import numpy as np
import pytest

from prepframe.sources.tables import read_csv, read_delimited


@pytest.fixture
def small_ranges(spark):
    """Ranges of 150 bytes, so that fields begin and end in different tasks."""
    settings = {"spark.sql.files.maxPartitionBytes": "150", "spark.sql.files.openCostInBytes": "1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_line_breaks_in_fields_across_ranges(spark, tmp_path, small_ranges):
    rng = np.random.default_rng(4)
    # Made-up texts of characters that delimited text gives a meaning, some longer than several ranges.
    alphabet = np.array(["a", "ü", ";", '"', "\n", "\r", " ", "\\", "'"])
    texts = ["".join(rng.choice(alphabet, size)) for size in [*rng.integers(1, 40, 150), 700, 1500]]
    want = []
    for part in range(3):
        with open(tmp_path / f"part{part}.csv", "w", encoding="utf-8", newline="") as f:
            out = csv.writer(f, delimiter=";", quoting=csv.QUOTE_NONNUMERIC, lineterminator="\n")
            out.writerow(["id", "text", "more\nwords"])
            rows = [(i, t, t[::-1]) for i, t in enumerate(texts) if i % 3 == part]
            out.writerows(rows)
            want += rows
    df = read_delimited(spark, str(tmp_path), ";")
    assert df.columns == ["id", "text", "more\nwords"]
    assert sorted((int(r[0]), r[1], r[2]) for r in df.collect()) == sorted(want)


def test_quotes_in_unquoted_fields_open_nothing(spark, tmp_path, small_ranges):
    # Made-up sizes in inches, with a quote at the end or in the middle of a field.
    rows = [f'{i},{i}" pipe,{i}",x' if i % 3 else f'{i},"{i} ""wide""\nand long",,NA' for i in range(60)]
    (tmp_path / "sizes.csv").write_text("id,a,b,c\n" + "\n\n".join(rows) + "\n", encoding="utf-8")
    whole = spark.read.options(header=True, nullValue="NA", escape='"', multiLine=True, inferSchema=True).csv(str(tmp_path))
    got = read_csv(spark, str(tmp_path))
    assert got.schema == whole.schema and got.count() == 60
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)


def test_one_file_is_read_by_several_tasks(spark, tmp_path, small_ranges):
    (tmp_path / "one.csv").write_text("id,t\n" + "".join(f'{i},"line\n{i}"\n' for i in range(100)), encoding="utf-8")
    df = read_csv(spark, str(tmp_path / "one.csv"), spark.range(0).selectExpr("id", "'' AS t").schema)
    assert df.rdd.getNumPartitions() > 3
    assert sorted(map(tuple, df.collect())) == [(i, f"line\n{i}") for i in range(100)]


def test_text_with_a_header_only(spark, tmp_path):
    (tmp_path / "none.csv").write_text("id,t\n", encoding="utf-8")
    assert read_csv(spark, str(tmp_path)).count() == 0 and read_csv(spark, str(tmp_path)).columns == ["id", "t"]
