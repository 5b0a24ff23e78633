"""Token counts against the tokenizers library, on made-up texts."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from prepframe.llm import token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def vocabulary():
    return token_counts.load_vocabulary(PATH)


def library_counts(texts: list[str]) -> list[int]:
    return [len(e.ids) for e in Tokenizer.from_file(PATH).encode_batch(texts, add_special_tokens=False)]


def test_counts_match_the_library(vocabulary):
    draw = random.Random(1)
    parts = ["a", "b", "'s", "'ll", "'", " ", "  ", "\n", "\t", "é", "中", "<|endoftext|>", "<|end", "1", "!", "the", "ing", " ", "\x1c", "\x85", "-"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(3000)]
    texts += [f"a{c}b {c}!{c}{c} 1{c}1" for c in map(chr, range(0x3000))]
    assert token_counts.TokenCounter(vocabulary).count(texts) == library_counts(texts)


def test_long_words_and_texts_match_the_library(vocabulary, monkeypatch):
    draw = random.Random(2)
    texts = ["x" * 30_001, "ab" * 5000, "".join(draw.choices("etaoin", k=5000)), " " * 5000, "中文字" * 2000,
             " ".join("".join(draw.choices("etaoin", k=draw.randint(1, 9))) for _ in range(5000)) + "  \n"]
    want = library_counts(texts)
    assert token_counts.TokenCounter(vocabulary).count(texts) == want
    monkeypatch.setattr(token_counts, "SLICE", 100)
    monkeypatch.setattr(token_counts, "REMEMBERED", 50)
    assert token_counts.TokenCounter(vocabulary).count(texts) == want


def test_every_document_is_counted(odd_docs, no_docs, vocabulary):
    rows = odd_docs.collect()
    texts = [r["text"] or "" for r in rows]
    want = [(r["doc_id"], len(t.encode()), n, n > 10) for r, t, n in zip(rows, texts, library_counts(texts))]
    assert sorted(map(tuple, token_counts.count_tokens(odd_docs, vocabulary, limit=10).collect())) == sorted(want)
    assert token_counts.count_tokens(no_docs, vocabulary).count() == 0
