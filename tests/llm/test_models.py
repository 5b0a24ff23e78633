"""Quality, toxicity and SentencePiece pieces: held-out accuracy, brute force and round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from prepframe.llm import pieces, quality, toxicity

#: Invented insults for the test's documents.
RUDE = ("blockhead", "nitwit")


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents: shouting is of low quality, and a rude sentence makes a document toxic."""
    draw = random.Random(6)
    words = ["".join(draw.choices("aeioumnrst", k=draw.randint(2, 7))) for _ in range(300)]
    docs, labels = [], []
    for i in range(600):
        lines = [" ".join(draw.choices(words, k=8)) + "." for _ in range(draw.randint(2, 12))]
        rude, loud = draw.random() < 0.3, draw.random() < 0.4
        if rude:
            at = draw.randrange(len(lines))
            lines[at] = f"you {draw.choice(RUDE)} {lines[at]}"
        docs.append((i, " ".join(lines).upper() if loud else " ".join(lines)))
        labels.append((i, int(not loud), int(rude)))
    docs += [(1000, None), (1001, ""), (1002, "x" * 100_000), (None, "a b"), (0, docs[0][1])]
    labels += [(0, None, None), (5000, 1, 1), labels[1], (None, 1, 0)]
    return (spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS label", "2 AS score"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def held_out(result, labels, column):
    truth = {r["doc_id"]: r[column] for r in labels.collect() if r[column] is not None}
    return np.mean([r["predicted"] == truth[r["doc_id"]] for r in result if r["doc_id"] in truth and (r["doc_id"] or 0) % 3 == 1])


def test_quality_of_held_out_documents(labelled):
    docs, labels = labelled
    model = quality.fit_quality(docs, labels.where("doc_id % 3 <> 1"))
    got = quality.score_quality(docs, model).collect()
    assert len(got) == docs.count() and all(0 <= r["score"] <= 1 for r in got)
    assert held_out(got, labels, "quality") > 0.97


def test_additive_model_learns_an_interaction():
    x = np.random.default_rng(1).uniform(-1, 1, (4000, 3))
    y = (x[:, 0] * x[:, 1] > 0).astype(float)
    model = quality.AdditiveModel().fit(x[:3000], y[:3000])
    assert np.mean((model.predict(x[3000:]) >= 0.5) == y[3000:]) > 0.9


def test_toxicity_of_held_out_documents_and_their_sentences(labelled):
    docs, labels = labelled
    model = toxicity.fit_toxicity(docs, labels.where("doc_id % 3 <> 1"))
    got = toxicity.score_toxicity(docs, model).collect()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert len(got) == docs.count() and held_out(got, labels, "toxic") > 0.97
    rude = [(texts[r["doc_id"]][w["start"]:w["end"]].lower(), r) for r in got for w in r["worst"]]
    assert np.mean([any(w in sentence for w in RUDE) for sentence, _ in rude]) > 0.97


def test_models_without_labels_or_rows(spark, labelled, no_docs):
    docs, labels = labelled
    for fit, score in ((quality.fit_quality, quality.score_quality), (toxicity.fit_toxicity, toxicity.score_toxicity)):
        assert score(docs, fit(docs, labels.limit(0))).count() == docs.count()
        assert score(no_docs, fit(no_docs, labels)).count() == 0


VOCABULARY = [("<unk>", 0.0, "control"), *[(f"<0x{b:02X}>", 0.0, "byte") for b in range(256)],
              *[(p, -float(3 + i % 7) * (1 + len(p)) / (1 + i % 3), "piece") for i, p in enumerate(
                  ["▁", "▁▁", "a", "b", "c", "ab", "abc", "bc", "▁a", "▁ab", "bca", "aa", "aaaa", "ca", "é", "cab", "▁b", "."])]]


def test_pieces_have_the_best_score_and_decode(spark):
    draw = random.Random(7)
    texts = ["".join(draw.choices("aabbccé .x\n▁漢", k=draw.randint(0, 40))) for _ in range(300)] + [None, "", " ", "abc" * 5000, "\x00"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = pieces.encode_documents(table, VOCABULARY)
    scores = {p: s for p, s, kind in VOCABULARY if kind == "piece"}
    lone = min(scores.values()) - 10

    def best(text: str) -> float:
        most = [0.0]
        for end in range(1, len(text) + 1):
            most.append(max([most[-1] + lone] + [most[end - len(p)] + s for p, s in scores.items() if text[:end].endswith(p)]))
        return most[-1]

    for r in encoded.collect():
        text, own = texts[r["doc_id"]] or "", [VOCABULARY[i] for i in r["piece_ids"]]
        assert r["round_trip"] and r["n_pieces"] == len(own)
        if len(text) < 100 and text:
            fallen = sum(c not in scores for c in text.replace("▁", "?").replace(" ", "▁"))
            found = sum(s for _, s, kind in own if kind == "piece") + lone * fallen
            assert found == pytest.approx(best("▁" + text.replace("▁", "?").replace(" ", "▁")))
    assert {r["doc_id"]: r["text"] for r in pieces.decode_documents(encoded, VOCABULARY).collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_public_vocabulary_decodes_alike(odd_docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, segmenter = sentencepiece.SentencePieceProcessor(model_file=path), pieces.Segmenter(pieces.load_pieces(path))
    for r in odd_docs.where("text IS NOT NULL AND text NOT LIKE '%\\0%'").limit(50).collect():
        assert model.decode(segmenter.encode([r["text"]])[0].tolist()) == r["text"]
