"""The corpus pipeline on made-up documents, and the row filters that it uses."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from prepframe.llm import exact_dedup, simhash


def test_row_filters_keep_one_whole_row_each(odd_docs):
    kept = exact_dedup.drop_exact_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    texts = {r["text"] or "" for r in odd_docs.collect()}
    assert Counter(r["text"] or "" for r in kept.collect()) == Counter(texts)
    groups = {r["component_id"] for r in simhash.near_duplicates(kept).collect()}
    assert Counter(r["doc_id"] for r in simhash.drop_near_duplicates(kept).collect()) == Counter(groups)


def test_stages_run_on_odd_rows_and_on_none(spark, odd_docs, no_docs, tmp_path):
    labels = [(r["doc_id"], int(i % 4 > 0), 0) for i, r in enumerate(odd_docs.collect())]
    for name, docs in (("odd", odd_docs), ("none", no_docs)):
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
    got = corpus_pipeline.run(spark, f"{tmp_path}/odd").collect()
    assert got and all(r["round_trip"] for r in got)
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
