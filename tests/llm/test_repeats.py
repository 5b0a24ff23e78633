"""Repeated passages against looking every string up in a table."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import groupby

import pytest

from prepframe.llm import repeats


def plain_removal(texts: list[bytes], length: int) -> list[tuple[int, int, int, str]]:
    seen, out = set(), []
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if text[i:i + length] in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(text[i:i + length])
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out.append((len(text), sum(gone), sum(g for g, _ in groupby(gone)), hashlib.sha256(kept).hexdigest()))
    return out


def made_up_passages() -> list[str | None]:
    """Invented texts that share passages, lines of under 100 bytes, copies with changes, and runs of one letter."""
    draw = random.Random(8)
    fresh = lambda n: "".join(draw.choices("abcdefgh é\n", k=n))
    passages, line = [fresh(draw.randint(60, 400)) for _ in range(12)], fresh(70)
    texts: list[str | None] = []
    for _ in range(150):
        parts = [draw.choice([fresh(draw.randint(1, 200)), draw.choice(passages), line, draw.choice(passages)[5:-7]]) for _ in range(draw.randint(1, 6))]
        texts.append("".join(parts))
    for text in texts[:40]:
        at = draw.randrange(len(text))
        texts += [text, text[:at] + "#" + text[at + 1:]]
    return texts + [None, "", "x" * 99, "x" * 100, "x" * 1000, "xy" * 400, "\0" * 300, "a\0" * 150, fresh(50_000), passages[0] * 3]


@pytest.mark.parametrize(("many", "chunk"), [(500, repeats.CHUNK), (3, repeats.CHUNK), (500, 700)])
def test_removal_matches_looking_up_every_string(spark, monkeypatch, many, chunk):
    monkeypatch.setattr(repeats, "MANY", many)
    monkeypatch.setattr(repeats, "CHUNK", chunk)  # longer texts are cut into slices
    texts = made_up_passages()
    docs = spark.createDataFrame([(i, t, "7") for i, t in enumerate(texts)], "doc_id long, text string, key string").repartition(6)
    got = {r["doc_id"]: r for r in repeats.remove_repeats(docs).collect()}
    want = plain_removal([(t or "").encode() for t in texts], 100)
    for i, row in enumerate(want):
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"], got[i]["kept_sha256"]) == row, i
    assert len(got) == len(texts)


def fresh_text(draw: random.Random, n: int) -> str:
    return "".join(draw.choices("abcdefgh", k=n))


def assert_removal(spark, texts: list[str]) -> None:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in repeats.remove_repeats(docs).collect()}
    assert got == dict(enumerate(plain_removal([t.encode() for t in texts], 100)))


def test_a_short_run_in_one_document_repeats_itself(spark):
    draw = random.Random(11)
    assert_removal(spark, [fresh_text(draw, 300) + "xy" * 60 + fresh_text(draw, 300)])
    # Invented phrases of 1 to 40 bytes, each said again until it fills a little over 100 bytes.
    phrases = [fresh_text(draw, n) for n in range(1, 41)]
    assert_removal(spark, [fresh_text(draw, 300) + (p * 150)[:draw.randint(101 + len(p), 163)] + fresh_text(draw, 300) for p in phrases])


def test_runs_of_one_letter_in_many_contexts(spark, monkeypatch):
    monkeypatch.setattr(repeats, "MANY", 3)
    draw = random.Random(12)
    # Made-up lines of one letter; the letters beside them differ, so that only the lines themselves repeat.
    beside = draw.sample("ABCDEFGHIJKLMNOPQRSTUVWXYZ", 26)
    assert_removal(spark, [fresh_text(draw, 150) + beside[i] + letter * draw.randint(100, 260) + beside[-i] + fresh_text(draw, 150)
                           for letter in "-=_.*# ~" for i in range(1, 13)])


def test_repeated_ids_nulls_and_no_rows(spark, no_docs):
    text = "".join(random.Random(9).choices("abcdefgh", k=300))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, None)], "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["n_removed"]) for r in repeats.remove_repeats(docs).collect())
    assert got == [(0, 0), (1, 300), (1, 300), (2, 0)]
    assert repeats.remove_repeats(no_docs).count() == 0


def test_maximal_repeats_have_all_occurrences():
    draw = random.Random(10)
    for _ in range(60):
        texts = ["".join(draw.choices("ab", k=draw.randint(1, 14))) for _ in range(draw.randint(1, 5))]
        want = set()
        for word in {t[i:j] for t in texts for i in range(len(t)) for j in range(i + 3, len(t) + 1)}:
            places = [(n, m.start()) for n, t in enumerate(texts) for m in re.finditer(f"(?={word})", t)]
            before = [texts[n][i - 1] if i else (n, i) for n, i in places]
            after = [texts[n][i + len(word)] if i + len(word) < len(texts[n]) else (n, i) for n, i in places]
            if len(places) > 1 and len(set(before)) > 1 and len(set(after)) > 1:
                want.add((len(word), frozenset(places)))
        got = {(size, frozenset(zip(own.tolist(), start.tolist()))) for size, own, start in repeats.maximal_repeats([t.encode() for t in texts], 3)}
        assert got == want
