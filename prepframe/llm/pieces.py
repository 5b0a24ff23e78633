"""SentencePiece encoding and decoding with an Aho-Corasick automaton and a single Viterbi pass.

The automaton reports, for each position of a text, all pieces that end there.  As it moves on, the best
score of each position is settled from the best scores where those pieces start.  Characters without a
piece fall back to pieces of single bytes, so decoding gives back the exact text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK = "▁"
#: Stands for a blank mark that is part of the text itself; no valid text holds it.
MARK = "\udc81"
#: Segments whose pieces a task remembers, and the length up to which segments are settled side by side.
REMEMBERED = 400_000
SHORT = 64


def load_pieces(path: str) -> list[tuple[str, float, str]]:
    """(piece, score, kind) by id from a SentencePiece model file; kind is ``piece``, ``byte`` or ``control``.

    Scores of byte-pair models only state the order of merges.  They are replaced by the log-frequency that
    Zipf's law gives a piece of that place.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    kinds = ["control" if model.is_control(i) or model.is_unknown(i) or model.is_unused(i) else "byte" if model.is_byte(i) else "piece"
             for i in range(model.get_piece_size())]
    scores = [model.get_score(i) for i in range(len(kinds))]
    if all(s == int(s) for s in scores):
        total = math.log(sum(1 / i for i in range(1, len(scores) + 1)))
        place = 0
        for i, kind in enumerate(kinds):
            place += kind == "piece"
            scores[i] = -math.log(max(1, place)) - total
    return [(model.id_to_piece(i), scores[i], kind) for i, kind in enumerate(kinds)]


class Automaton:
    """Aho-Corasick automaton over the pieces of two or more characters, as arrays by state.

    ``step`` has the next state by state and character class, ``ends`` the piece that ends in a state, and
    ``link`` the next shorter piece that ends there as well.
    """

    def __init__(self, pieces: dict[str, int]):
        chars = sorted(set("".join(pieces)))
        self.classes = np.zeros(0x110000, np.uint16)
        self.classes[[ord(c) for c in chars]] = np.arange(1, len(chars) + 1)
        states = [""] + sorted({p[:k] for p in pieces for k in range(1, len(p) + 1)}, key=lambda p: (len(p), p))
        number = {p: i for i, p in enumerate(states)}
        before = np.array([number[p[:-1]] for p in states])
        last = self.classes[[ord(p[-1:] or "\0") for p in states]]
        depth = np.array([len(p) for p in states])
        self.step = np.zeros((len(states), len(chars) + 1), np.int32)
        piece = np.array([pieces.get(p, -1) for p in states])
        shorter, found = np.zeros(len(states), np.int32), np.zeros(len(states), np.int32)
        for level in range(depth.max() + 1):
            own, after = np.flatnonzero(depth == level), np.flatnonzero(depth == level + 1)
            if level:
                self.step[own] = self.step[shorter[own]]
                shorter[after] = self.step[before[after], last[after]]
            self.step[before[after], last[after]] = after
            found[after] = np.where(piece[after] >= 0, after, found[shorter[after]])
        #: By state: the longest piece that ends there, as the state where it is complete; 0 for none.
        self.longest, self.link, self.ends = found, found[shorter], piece


class Segmenter(dict):
    """Maps a segment of text to the ids of its best pieces, as the bytes of 32-bit numbers."""

    def __init__(self, pieces: list[tuple[str, float, str]]):
        super().__init__()
        own = {piece: i for i, (piece, _, kind) in enumerate(pieces) if kind == "piece"}
        self.automaton = Automaton({p: i for p, i in own.items() if len(p) > 1})
        self.bytes = {int(piece[3:5], 16): i for i, (piece, _, kind) in enumerate(pieces) if kind == "byte"}
        self.unknown = len(pieces)
        self.lengths = np.array([len(p) for p, _, _ in pieces] + [1])
        self.scores = np.array([s for _, s, _ in pieces] + [min((pieces[i][1] for i in own.values()), default=0.0) - 10.0])
        self.single = np.full(0x110000, self.unknown, np.int32)
        for piece, i in own.items():
            if len(piece) == 1:
                self.single[ord(piece)] = i
        self.surface = [bytes([int(p[3:5], 16)]) if k == "byte" else p.replace(BLANK, " ").encode() if k == "piece" else b"" for p, _, k in pieces]
        # No piece goes on over a blank or, in most vocabularies, a line's end: segments between them are independent.
        line = "" if any("\n" in p for p in own if len(p) > 1) else "\n"
        joined = any(BLANK in p.lstrip(BLANK) for p in own)
        self.segments = re.compile("(?s).+" if joined else f"{BLANK}*[^{BLANK}{line}]+|{BLANK}+" + "|\n" * bool(line))

    def best(self, text: str) -> list[int]:
        """Ids of the pieces with the highest total score, for one long segment."""
        a, state, score, back = self.automaton, 0, [0.0], [0]
        codes = np.array([ord(c) for c in text])
        for at, (kind, single) in enumerate(zip(a.classes[codes].tolist(), self.single[codes].tolist())):
            state = int(a.step[state, kind])
            most, chosen, end = score[at] + float(self.scores[single]), single, int(a.longest[state])
            while end:
                i = int(a.ends[end])
                if (reached := score[at + 1 - int(self.lengths[i])] + float(self.scores[i])) > most:
                    most, chosen = reached, i
                end = int(a.link[end])
            score.append(most)
            back.append(chosen)
        out, at = [], len(text)
        while at:
            out.append(back[at])
            at -= int(self.lengths[back[at]])
        return out[::-1]

    def learn(self, segments: list[str]) -> None:
        """Remember the pieces of short segments, which pass through the automaton side by side."""
        segments = sorted(segments, key=len, reverse=True)
        a, text = self.automaton, "\n".join(segments)
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds, single = a.classes[codes], self.single[codes]
        sizes = np.fromiter(map(len, segments), np.int64, len(segments))
        first = np.cumsum(sizes + 1) - sizes - 1
        score, back, state = np.zeros(len(codes) + 1), np.zeros(len(codes) + 1, np.int64), np.zeros(len(segments), np.int32)
        for t in range(int(sizes[0])):
            at = first[:np.searchsorted(-sizes, -t)] + t
            state = a.step[state[:len(at)], kinds[at]]
            chosen = single[at]
            most = score[at] + self.scores[chosen]
            end = a.longest[state]
            while len(rest := np.flatnonzero(end)):
                i = a.ends[end[rest]]
                reached = score[at[rest] + 1 - self.lengths[i]] + self.scores[i]
                better = reached > most[rest]
                most[rest[better]], chosen[rest[better]] = reached[better], i[better]
                end[rest] = a.link[end[rest]]
            score[at + 1], back[at + 1] = most, chosen
        used, at, start = np.zeros(len(codes) + 1, bool), first + sizes, first
        while len(at):
            used[at] = True
            at = at - self.lengths[back[at]]
            at, start = at[at > start], start[at > start]
        ids = back[used].astype(np.int32)
        upto = np.cumsum(used)[first + sizes]
        known, packed = ids != self.unknown, ids.tobytes()
        whole = np.logical_and.reduceat(known, np.append(0, upto[:-1])).tolist()
        for segment, i, j, all_known in zip(segments, [0, *upto.tolist()], upto.tolist(), whole):
            self[segment] = packed[4 * i:4 * j] if all_known else self._ids(segment, ids[i:j].tolist())

    def _ids(self, segment: str, pieces: list[int]) -> bytes:
        """The ids as bytes, with byte pieces for characters that have no piece."""
        at, out = 0, []
        for i in pieces:
            own = BLANK if segment[at] == MARK else segment[at].replace(BLANK, " ")
            out += [i] if i != self.unknown else [self.bytes[b] for b in own.encode()]
            at += int(self.lengths[i])
        return np.array(out, np.int32).tobytes()

    def __missing__(self, segment: str) -> bytes:
        ids = self._ids(segment, self.best(segment))
        if len(segment) <= SHORT:
            self[segment] = ids
        return ids

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        parted = [self.segments.findall(BLANK + t.replace(BLANK, MARK).replace(" ", BLANK)) if t else [] for t in texts]
        if len(self) > REMEMBERED:
            self.clear()
        if new := [s for s in set().union(*parted) - self.keys() if len(s) <= SHORT and "\n" not in s]:
            self.learn(new)
        return [np.frombuffer(b"".join(map(self.__getitem__, p)), np.int32) for p in parted]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.surface.__getitem__, ids.tolist()))[1:].decode(errors="replace")


def encode_documents(docs: DataFrame, pieces: list[tuple[str, float, str]]) -> DataFrame:
    """(doc_id, piece_ids, n_pieces, round_trip) of every whole text.

    ``round_trip`` tells whether decoding gives the text back.  Null and empty texts have no pieces.
    The vocabulary needs a piece for each byte.  Repeated rows stay; no rows give no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(pieces)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = part.column("text").to_pylist()
                ids = segmenter.encode(texts)
                sizes = np.array([len(i) for i in ids])
                listed = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), pa.array(np.concatenate(ids)))
                same = [segmenter.decode(i) == t for i, t in zip(ids, texts)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), listed, pa.array(sizes.astype(np.int64)), pa.array(same)],
                                                 names=["doc_id", "piece_ids", "n_pieces", "round_trip"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_id long, piece_ids array<int>, n_pieces long, round_trip boolean")


def decode_documents(encoded: DataFrame, pieces: list[tuple[str, float, str]]) -> DataFrame:
    """(doc_id, text) from the ``piece_ids`` of ``encode_documents``; null ids give an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(pieces)
        for batch in batches:
            texts = [segmenter.decode(np.array(ids or [], np.int32)) for ids in batch.column("piece_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "piece_ids").mapInArrow(run, "doc_id long, text string")
