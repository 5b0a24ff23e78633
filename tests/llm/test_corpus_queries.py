"""The queries over a folder: which rows they ask about, hold out and count."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from prepframe.llm import queries

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def texts(spark):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{FOLDER}/documents.parquet").collect()}


def test_quality_holds_out_a_third_by_checksum(spark, texts):
    rows = queries.document_quality(spark, FOLDER).collect()
    assert {r["doc_id"]: r["held_out"] for r in rows} == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in texts}
    assert all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.5) for r in rows)


def test_taken_words_are_whole_copies(spark, texts):
    rows = queries.documents_mixed(spark, FOLDER).collect()
    assert {r["doc_id"]: r["size"] for r in rows} == {i: len(t.encode().split()) for i, t in texts.items()}
    assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in rows) and any(r["taken"] for r in rows)


def test_every_hundredth_vector_is_asked_for_its_ten_best(spark):
    table = spark.read.parquet(f"{FOLDER}/embeddings.parquet")
    column = next(f.name for f in table.schema if f.dataType.typeName() == "array")
    rows = {r["vec_id"]: np.floor(1024 * np.array(r[column], float)) for r in table.collect()
            if r[column] is not None and all(x is not None and np.isfinite(x) for x in r[column])}
    want = []
    for q in rows:
        if q % 100 == 0:
            best = sorted((-int(rows[q] @ v), i) for i, v in rows.items() if i != q)[:10]
            want += [(q, n + 1, i, -score) for n, (score, i) in enumerate(best)]
    got = queries.nearest_vectors(spark, FOLDER).select("query_id", "rank", "vec_id", "score").collect()
    assert sorted(map(tuple, got)) == sorted(want) and want
