"""Token counts of whole texts under a byte-level byte-pair vocabulary.

Texts are cut into pre-tokens, which no merge crosses.  The distinct new pre-tokens of a batch are held as one
ragged array of symbols.  In each round every pre-token applies its pair of lowest rank, all of them side by
side; a pre-token without a pair that the vocabulary merges is done, and its symbols are its tokens.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepframe.llm.common import text_slices

#: The split of byte-level vocabularies: contractions, then letters, digits or signs after one blank, then white space.
PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: White space and the word after it: pre-tokens never go from a word into the white space behind it.
SEGMENTS = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
#: Characters whose new segments are counted together.
SLICE = 1 << 20
#: Segments whose counts a task remembers.
REMEMBERED = 500_000
#: Pre-tokens of more bytes are merged one at a time, with their pairs kept by rank.
LONG = 1000
#: Rank of a pair that the vocabulary doesn't merge.
NEVER = np.iinfo(np.int32).max


class Vocabulary(NamedTuple):
    """Merges of a vocabulary, by pair in ascending order of ``pairs`` (left symbol << 32 | right symbol)."""

    #: Symbol of each byte.
    symbols: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    #: Symbol that the merge of each rank makes.
    merged: np.ndarray
    #: Strings that are one token wherever they occur in a text.
    added: list[str]


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes for the characters from U+0100 on.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(rest)) for b in range(256)]


def load_vocabulary(path: str) -> Vocabulary:
    """The merges of a byte-level byte-pair vocabulary in a ``tokenizers`` JSON file."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    steps = spec["pre_tokenizer"] or {}
    if spec["model"]["type"] != "BPE" or steps.get("type") != "ByteLevel" or steps.get("add_prefix_space") or spec["normalizer"]:
        raise ValueError(f"{path} is not a plain byte-level byte-pair vocabulary")
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
        raise ValueError(f"{path} has added tokens that depend on the text around them")
    ids = spec["model"]["vocab"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
    order = np.argsort(pairs)
    return Vocabulary(np.array([ids[c] for c in byte_characters()], np.int64), pairs[order], order.astype(np.int32),
                      np.array([ids[a + b] for a, b in merges], np.int64), [t["content"] for t in spec["added_tokens"]])


def _every_other(chained: np.ndarray) -> np.ndarray:
    """Which of some neighbouring pairs to merge: of pairs that overlap in a row, the first, third and so on.

    ``chained`` tells for each pair whether it overlaps the one before it.
    """
    at = np.arange(len(chained))
    return (at - np.maximum.accumulate(np.where(chained, 0, at))) % 2 == 0


class TokenCounter(dict):
    """Maps a segment of text to its number of tokens."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.added = re.compile("|".join(map(re.escape, sorted(vocabulary.added, key=len, reverse=True))) or r"(?!)")

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair, known = left << 32 | right, self.vocabulary.pairs
        at = np.minimum(np.searchsorted(known, pair), len(known) - 1)
        return np.where(known[at] == pair, self.vocabulary.ranks[at], NEVER)

    def merge_ragged(self, words: list[bytes]) -> np.ndarray:
        """Tokens of each word; all words take one merge step at a time together."""
        counts = np.array([len(w) for w in words])
        symbols = self.vocabulary.symbols[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), counts)
        last = np.append(owner[1:] != owner[:-1], True)
        ranks = np.where(last, NEVER, self._ranks(symbols, np.append(symbols[1:], 0)))
        while len(symbols):
            starts = np.flatnonzero(np.append(True, last[:-1]))
            lowest = np.minimum.reduceat(ranks, starts)
            lowest = np.repeat(lowest, np.diff(np.append(starts, len(symbols))))
            at = np.flatnonzero((ranks == lowest) & (ranks < NEVER))
            at = at[_every_other(np.append(False, np.diff(at) == 1))] if len(at) else at
            symbols[at] = self.vocabulary.merged[ranks[at]]
            last[at] = last[at + 1]
            counts -= np.bincount(owner[at], minlength=len(words))
            keep = lowest < NEVER  # words without a merge are done
            keep[at + 1] = False
            place = np.cumsum(keep) - 1
            symbols, owner, last, ranks = symbols[keep], owner[keep], last[keep], ranks[keep]
            beside = np.zeros(len(symbols), bool)
            beside[place[at]] = beside[np.maximum(place[at] - 1, 0)] = True
            fresh = np.flatnonzero(beside)
            ranks[fresh] = np.where(last[fresh], NEVER, self._ranks(symbols[fresh], symbols[np.minimum(fresh + 1, len(symbols) - 1)]))
        return counts

    def merge_long(self, word: bytes) -> int:
        """Tokens of one long word: the same merges, with the places of each pair waiting under its rank."""
        n = count = len(word)
        symbols = np.append(self.vocabulary.symbols[np.frombuffer(word, np.uint8)], -1)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        ranks = np.full(n + 1, NEVER, np.int32)
        waiting: dict[int, list[np.ndarray]] = {}
        heap: list[int] = []

        def wait(places: np.ndarray) -> None:
            ranks[places] = own = self._ranks(symbols[places], symbols[after[places]])
            places = places[order := np.argsort(own, kind="stable")]
            own = own[order]
            for part in np.split(np.arange(len(own)), np.flatnonzero(np.diff(own)) + 1):
                rank = int(own[part[0]])
                if rank < NEVER:
                    if rank not in waiting:
                        heapq.heappush(heap, rank)
                    waiting.setdefault(rank, []).append(places[part])

        wait(np.arange(n))
        while heap:
            rank = heapq.heappop(heap)
            at = np.unique(np.concatenate(waiting.pop(rank)))
            at = at[ranks[at] == rank]
            if not len(at):
                continue
            at = at[_every_other(np.append(False, after[at[:-1]] == at[1:]))]
            gone = after[at]
            symbols[at], ranks[gone], count = self.vocabulary.merged[rank], NEVER, count - len(at)
            after[at] = after[gone]
            before[after[at]] = at
            wait(np.unique(np.concatenate([at, before[at[before[at] >= 0]]])))
        return count

    def learn(self, segments: list[str]) -> None:
        """Count the tokens of new segments."""
        parted = [[p.encode() for p in PRE_TOKENS.findall(s)] for s in segments]
        words = list(set().union(*parted))
        short = [w for w in words if len(w) <= LONG]
        counts = dict(zip(short, self.merge_ragged(short).tolist())) if short else {}
        counts |= {w: self.merge_long(w) for w in words if len(w) > LONG}
        self.update((s, sum(map(counts.__getitem__, p))) for s, p in zip(segments, parted))

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        totals, pending, room = [0] * len(texts), [], SLICE
        for i, text in enumerate(texts):
            plain = self.added.split(text)
            totals[i] += len(plain) - 1
            for part in plain:
                for piece in text_slices(part, SLICE):
                    pending.append((i, SEGMENTS.findall(piece)))
                    room -= len(piece)
                    if room < 0:
                        self._settle(pending, totals)
                        pending, room = [], SLICE
        self._settle(pending, totals)
        return totals

    def _settle(self, pending: list[tuple[int, list[str]]], totals: list[int]) -> None:
        if len(self) > REMEMBERED:
            self.clear()
        if new := set().union(*(segments for _, segments in pending)) - self.keys():
            self.learn(list(new))
        for i, segments in pending:
            totals[i] += sum(map(self.__getitem__, segments))


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, limit: int = 1024) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every whole text.

    ``n_bytes`` is the text's length in UTF-8; ``over_limit`` tells whether it has more than ``limit`` tokens.
    Null and empty texts have none.  Repeated rows stay; no rows give no rows; other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                counts = pa.array(counter.count(part.column("text").to_pylist()), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("n_bytes"), counts],
                                                 names=["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    counted = rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
