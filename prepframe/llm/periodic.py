"""Stretches in which a text repeats the same words over and over, found as runs of a smallest period.

The words of many texts form one array of numbers.  Two places are compared by their longest common extension:
only suffixes at the places of a difference cover are sorted, and any two places reach two sorted ones within a
few words, which are compared one by one.  From there a range minimum over the sorted suffixes' common prefixes
gives the rest.

A run of period q spans several multiples of q, so it is enough to compare neighbouring points of a grid whose
step grows with q: over all periods these are about n log n pairs for n words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepframe.llm.common import text_slices

#: A perfect difference set: every distance modulo CYCLE is the difference of two of its members.
CYCLE, COVER = 21, np.array([0, 1, 4, 14, 16])
#: A run has at least so many words and holds its period at least so many times.
LEAST_WORDS, LEAST_TIMES = 24, 3
#: Words that are indexed together, unless one text has more, and pairs of places compared at once.
GROUP_WORDS, BLOCK = 200_000, 1 << 20


class Extensions:
    """Longest common extensions of an array of numbers that ends with one it holds nowhere else."""

    def __init__(self, words: np.ndarray):
        self.words = np.append(words, np.zeros(CYCLE, words.dtype))
        first = np.arange(CYCLE)
        covered = np.isin((first[:, None] + first) % CYCLE, COVER)
        #: By two places' remainders: how many words further on both are sampled.
        self.ahead = np.argmax(covered[:, None, :] & covered[None, :, :], axis=2)
        # Samples are numbered by remainder, then place, so the next sample lies CYCLE words on.
        places = np.concatenate([np.arange(c, len(words), CYCLE) for c in COVER])
        self.base = np.zeros(CYCLE, np.int64)
        self.base[COVER] = np.cumsum([0, *[len(range(c, len(words), CYCLE)) for c in COVER[:-1]]])
        ranks = [self._first_ranks(places)]
        while (top := ranks[-1]).max() + 1 < len(top):
            step = 1 << (len(ranks) - 1)
            after = np.append(top[step:], np.zeros(min(step, len(top)), top.dtype))
            ranks.append(np.unique(top * len(top) + after, return_inverse=True)[1])
        self.rank = ranks[-1]
        order = np.argsort(self.rank)
        one, two, common = order[:-1].copy(), order[1:].copy(), np.zeros(max(len(order) - 1, 0), np.int64)
        for level in range(len(ranks) - 2, -1, -1):
            same = np.flatnonzero(ranks[level][one] == ranks[level][two])
            for side in (one, two):
                side[same] += 1 << level
            common[same] += CYCLE << level
        common += self._few(places[one], places[two], np.full(len(one), CYCLE))
        self.lowest = [common]
        while len(self.lowest[-1]) > (step := 1 << (len(self.lowest) - 1)):
            self.lowest.append(np.minimum(self.lowest[-1][:-step], self.lowest[-1][step:]))

    def _first_ranks(self, places: np.ndarray) -> np.ndarray:
        """Ranks of the samples by their first CYCLE words, one word after the other."""
        ranks = np.zeros(len(places), np.int64)
        for k in range(CYCLE):
            value = np.unique(self.words[places + k], return_inverse=True)[1]
            ranks = np.unique(ranks * len(places) + value, return_inverse=True)[1]
        return ranks

    def _few(self, one: np.ndarray, two: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from two places on, of the first ``most``, which are CYCLE or fewer."""
        same, going = np.zeros(len(one), np.int64), np.arange(len(one))
        for k in range(CYCLE):
            going = going[most[going] > k]
            going = going[self.words[one[going] + k] == self.words[two[going] + k]]
            if not len(going):
                break
            same[going] += 1
        return same

    def common(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Equal words from the places ``one`` and ``two`` on; no pair may be one place twice."""
        ahead = self.ahead[one % CYCLE, two % CYCLE]
        same = self._few(one, two, ahead)
        on = np.flatnonzero(same == ahead)
        a, b = one[on] + ahead[on], two[on] + ahead[on]
        a, b = self.rank[self.base[a % CYCLE] + a // CYCLE], self.rank[self.base[b % CYCLE] + b // CYCLE]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((high - low).astype(float))[1] - 1
        for k in np.unique(level):
            own = np.flatnonzero(level == k)
            table = self.lowest[k]
            same[on[own]] += np.minimum(table[low[own]], table[high[own] - (1 << k)])
        return same


def _grid(begins: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Blocks of (text, period, step, least equal words, place) that hold a point of every run."""
    periods = np.where(sizes >= LEAST_WORDS, sizes // LEAST_TIMES, 0)
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    # Places whose word recurs a period later, in the shortest run of that period.
    matches = np.maximum(LEAST_WORDS - period, (LEAST_TIMES - 1) * period)
    step = matches // 2
    least = matches - step + 1
    points = np.maximum(sizes[text] - period - least, -1) // step + 1
    ends = np.cumsum(points)
    start = 0
    while start < len(text):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + BLOCK, "right")))
        own = np.repeat(np.arange(start, stop), points[start:stop])
        nth = np.arange(len(own)) - np.repeat(np.cumsum(points[start:stop]) - points[start:stop], points[start:stop])
        yield text[own], period[own], step[own], least[own], begins[text[own]] + nth * step[own]
        start = stop


def find_runs(texts: list[np.ndarray]) -> np.ndarray:
    """Rows (text, start, length, period) of all runs in texts given as numbers of words, in that order."""
    sizes = np.array([len(t) for t in texts], np.int64)
    # A number of its own ends each text, so nothing is equal beyond it.
    words = np.concatenate([part for i, t in enumerate(texts) for part in (t, [-1 - i])]).astype(np.int64)
    begins = np.cumsum(sizes + 1) - sizes - 1
    index, found = Extensions(words), [np.zeros((0, 4), np.int64)]
    for text, period, step, least, place in _grid(begins, sizes):
        hit = words[place] == words[place + period]
        text, period, step, least, place = (x[hit] for x in (text, period, step, least, place))
        same = index.common(place, place + period)
        hit = same >= least
        text, period, step, place, same = (x[hit] for x in (text, period, step, place, same))
        # The first grid point of a run stands for the others.
        joined = (text[1:] == text[:-1]) & (period[1:] == period[:-1]) & (place[1:] == place[:-1] + step[1:]) & (same[:-1] >= step[1:])
        hit = np.append(True, ~joined)[:len(text)]
        text, period, step, place, same = (x[hit] for x in (text, period, step, place, same))
        back, most = np.zeros(len(text), np.int64), np.minimum(step, place - begins[text])
        while len(open_ := np.flatnonzero(back < most)):
            half = (back[open_] + most[open_] + 1) // 2
            fits = index.common(place[open_] - half, place[open_] - half + period[open_]) >= half
            back[open_] = np.where(fits, half, back[open_])
            most[open_] = np.where(fits, most[open_], half - 1)
        length = back + same + period
        run = np.stack([text, place - back - begins[text], length, period], axis=1)
        found.append(run[length >= np.maximum(LEAST_WORDS, LEAST_TIMES * period)])
    runs = np.concatenate(found)
    runs = runs[np.lexsort(runs.T[::-1])]
    # Multiples of a period give the same stretch again.
    again = (runs[1:, :3] == runs[:-1, :3]).all(axis=1)
    return runs[np.append(True, ~again)[:len(runs)]]


def _settle(group: list[tuple[int, np.ndarray]], vocabulary: dict[bytes, int]) -> pa.RecordBatch:
    """The output rows of some texts."""
    runs, words = find_runs([numbers for _, numbers in group]), list(vocabulary)
    bounds = np.searchsorted(runs[:, 0], np.arange(len(group) + 1))
    collapsed = []
    for i, (_, numbers) in enumerate(group):
        change = np.zeros(len(numbers) + 1, np.int64)
        _, start, length, period = runs[bounds[i]:bounds[i + 1]].T
        np.add.at(change, start + period, 1)
        np.add.at(change, start + length, -1)
        kept = numbers[np.cumsum(change[:-1]) == 0]
        collapsed.append(b" ".join(b" ".join(map(words.__getitem__, kept[at:at + BLOCK].tolist())) for at in range(0, len(kept), BLOCK)))
    fields = [pa.array(runs[:, k]) for k in (1, 2, 3)]
    return pa.RecordBatch.from_arrays(
        [pa.array([key for key, _ in group], pa.int64()),
         pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"])),
         pa.array(collapsed, pa.binary()).cast(pa.string())], names=["doc_id", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed): the periodic runs of every whole text, and the text with one period of each.

    A run is a stretch of 24 words or more that holds its smallest period at least three times and that no
    neighbouring word continues.  ``runs`` has each run's first word (from 0), length and period in words, in
    that order.  ``collapsed`` has the words that no run holds behind its first period, joined by blanks.

    Null and empty texts have no runs and an empty ``collapsed``.  Repeated rows stay; no rows give no rows;
    other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held, vocabulary = [], 0, defaultdict()
        vocabulary.default_factory = vocabulary.__len__
        for batch in batches:
            texts = batch.column("text")
            for i, key in enumerate(batch.column("doc_id").to_pylist()):
                parts = [np.fromiter(map(vocabulary.__getitem__, part.encode().split()), np.int32) for part in text_slices(texts[i].as_py())]
                group.append((key, np.concatenate(parts)))
                held += len(group[-1][1])
                if held >= GROUP_WORDS or len(group) == 10_000:
                    yield _settle(group, vocabulary)
                    group, held = [], 0
                    vocabulary.clear()
        if group:
            yield _settle(group, vocabulary)

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
