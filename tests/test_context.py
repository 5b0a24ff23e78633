"""Tables that operators write along the way, and what remains of them."""

from __future__ import annotations

import os

import pytest

from prepframe.context import delete_table, scratch_tables, shared_dir, write_table


def folders(spark) -> set[str]:
    path = os.path.join(shared_dir(spark).removeprefix("file:"), "tables")
    return set(os.listdir(path)) if os.path.isdir(path) else set()


def test_scratch_tables_go_with_their_block(spark):
    before = folders(spark)
    with scratch_tables(spark) as keep_outer:
        outer = write_table(spark.range(3), "outer")
        with scratch_tables(spark) as keep:
            write_table(spark.range(4), "inner")
            kept = keep(write_table(spark.range(5), "kept"))
        assert {f.split("-")[0] for f in folders(spark) - before} == {"outer", "kept"}
        assert (outer.count(), kept.count()) == (3, 5)
        keep_outer(kept)
    assert {f.split("-")[0] for f in folders(spark) - before} == {"kept"} and kept.count() == 5
    delete_table(kept)
    assert folders(spark) == before


def test_scratch_tables_go_after_an_error(spark):
    before = folders(spark)
    with pytest.raises(ZeroDivisionError), scratch_tables(spark):
        write_table(spark.range(3), "lost")
        1 / 0
    assert folders(spark) == before


def test_only_written_tables_can_be_deleted(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/own")
    with pytest.raises(KeyError):
        delete_table(spark.read.parquet(f"{tmp_path}/own"))
    assert spark.read.parquet(f"{tmp_path}/own").count() == 3
