"""Periodic runs against a search of every period, on made-up texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from prepframe.llm import periodic, queries


def search(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by walking along the words once for each period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = at = 0
        for at in range(len(words) - period + 1):
            if at == len(words) - period or words[at] != words[at + period]:
                length = at - start + period
                if length >= max(24, 3 * period):
                    found.setdefault((start, length), period)
                start = at + 1
    return sorted((*run, period) for run, period in found.items())


def repetitive(draw: random.Random) -> list[int]:
    """Made-up words: loops of random phrases between random words."""
    words, kinds = [], draw.choice([1, 2, 3, 50])
    while len(words) < draw.choice([0, 30, 200, 300]):
        phrase = [draw.randrange(kinds) for _ in range(draw.randint(1, 25))]
        words += (phrase * 100)[:draw.randint(1, 5 * len(phrase) + 25)]
    return words


def test_runs_match_a_search_of_every_period(monkeypatch):
    draw = random.Random(3)
    texts = [repetitive(draw) for _ in range(300)]
    want = [(i, *run) for i, words in enumerate(texts) for run in search(words)]
    assert len(want) > 100
    for block in (periodic.BLOCK, 7):
        monkeypatch.setattr(periodic, "BLOCK", block)
        assert list(map(tuple, periodic.find_runs([np.array(t, np.int32) for t in texts]).tolist())) == want


def test_every_document_is_reported(spark, odd_docs, no_docs, monkeypatch):
    draw = random.Random(4)
    rows = [(1000 + i, " ".join(f"w{w}" for w in repetitive(draw)) + "\n") for i in range(40)]
    docs = odd_docs.select("doc_id", "text", "size").unionByName(spark.createDataFrame(rows, "doc_id long, text string"), allowMissingColumns=True)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = []
    for r in docs.collect():
        words = [w.decode() for w in (r["text"] or "").encode().split()]
        runs = search(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        best = max(runs, key=lambda run: (run[1] / run[2], -run[0], -run[2]), default=(None, None, None))
        want.append((r["doc_id"], len(runs), *best, best[1] and 1000 * best[1] // best[2], sha("".join("%d,%d,%d\n" % run for run in runs)),
                     sha(" ".join(w for i, w in enumerate(words) if i not in dropped))))
    assert sorted(map(tuple, queries.run_report(docs).collect())) == sorted(want)
    assert queries.run_report(no_docs).count() == 0
