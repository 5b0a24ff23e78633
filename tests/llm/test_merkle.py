"""The manifest against digests computed one by one, on made-up documents."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from prepframe.llm import merkle

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def digest(row: dict) -> str:
    return sha(*["-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in FIELDS])


def climb(nodes: list[tuple[str, list]]) -> tuple[str, list]:
    """(root, [(leaf's number, siblings, function that folds another leaf)]) of nodes in order."""
    paths = {i: [] for i in range(len(nodes))}
    level = [(d, [i]) for i, d in enumerate(nodes)]
    while len(level) > 1:
        above = []
        for at in range(0, len(level), 16):
            run = level[at:at + 16]
            for k, (_, below) in enumerate(run):
                for i in below:
                    paths[i].append(([d for d, _ in run[:k]], [d for d, _ in run[k + 1:]]))
            above.append((sha(*[d for d, _ in run]), [i for _, below in run for i in below]))
        level = above
    return level[0][0], paths


def fold(leaf: str, path: list) -> str:
    for left, right in path:
        leaf = sha(*left, leaf, *right)
    return leaf


def brute_force(rows: list[dict]) -> dict:
    sources = sorted({r["source"] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((r for r in rows if r["source"] == s), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, digest(r))) for s in sources}
    grown = {s: climb([digest(r) for r in own]) for s, own in trees.items()}
    root, upper = climb([grown[s][0] for s in sources])
    found = []
    for n, s in enumerate(sources):
        for i, r in enumerate(trees[s]):
            path = grown[s][1][i] + upper[n]
            copy = fold(digest({**r, "text": r["back"]}), path)
            found.append((r["doc_id"], digest(r), grown[s][0], root, sha(*[d for left, right in path for d in left + right]), copy, copy == root))
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up rows: one source of 300 documents, one of 17, single ones, many small ones, nulls everywhere, a repeated row."""
    rows = [(i, f"Text {i} é" if i % 7 else None, "en" if i % 3 else None, ["big", "big", "mid", None][0 if i < 300 else 2 if i < 317 else 3], i)
            for i in range(320)]
    rows += [(1000 + i, "", None, f"s{i:02d}", None) for i in range(20)] + [(None, "lost", None, "", 5), rows[3]]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, columns).repartition(4)
    return docs.withColumn("back", F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))).withColumn("digest", F.lit(1))


def test_manifest_matches_digests_computed_one_by_one(documents):
    want = brute_force([r.asDict() for r in documents.collect()])
    got = sorted(map(tuple, merkle.manifest(documents, received="back").collect()), key=str)
    assert got == want
    assert {r[-1] for r in got} == {True, False}


def test_untouched_documents_are_verified_in_any_order(documents):
    first, again = merkle.manifest(documents), merkle.manifest(documents.orderBy(F.desc("doc_id")))
    rows = first.collect()
    assert all(r["verified"] for r in rows) and len({r["root"] for r in rows}) == 1
    assert sorted(map(str, rows)) == sorted(map(str, again.collect()))


def test_one_document_and_no_documents(documents, no_docs):
    one = merkle.manifest(documents.where("doc_id = 1")).collect()
    assert len(one) == 1 and one[0]["leaf"] == one[0]["subroot"] == one[0]["root"] and one[0]["proof_sha256"] == sha()
    assert merkle.manifest(no_docs).count() == 0
