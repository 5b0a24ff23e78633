"""Near duplicates by SimHash fingerprints, found with vantage-point trees.

Fingerprints within ``distance`` bits differ by at most half of it in one of their halves.  Per half, a
vantage-point tree built on a bounded sample deals all distinct fingerprints into shards by their Hamming
distance to vantage points.  Each fingerprint lives in one shard and visits those that the triangle
inequality can't rule out.  A shard goes on splitting in the same way and compares what is left on the
complete fingerprints.  Of the links it finds it returns a spanning forest, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepframe.context import write_table
from prepframe.llm.common import small_side
from prepframe.llm.components import components

SEED = 42
HALVES = (np.uint64(0xFFFFFFFF00000000), np.uint64(0x00000000FFFFFFFF))
WHOLE = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Distinct fingerprints that build a tree, and those that a shard should hold while the sample allows it.
SAMPLE = 20_000
SHARD = 8_192
#: A shard's parts of this size are compared directly.
LEAF = 512
BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """Bits set in over half of the text's shingle hashes, repeats included; 0 without words."""
    import xxhash

    words = text.lower().split()  # for bytes: A-Z, and the six ASCII white spaces
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - shingle + 1]
    pieces = map(joined.__getitem__, map(slice, starts.tolist(), ends[shingle - 1:].tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(SEED)), np.uint64, len(starts))
    columns = hashes.view(np.uint8).reshape(-1, 8) + (np.arange(8) * 256)
    by_byte = np.bincount(columns.ravel(), minlength=2048).reshape(8, 256)
    return int.from_bytes(np.packbits((by_byte @ BITS) * 2 > len(starts), axis=1, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, code): the fingerprint of every whole text as a signed long; null counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            codes = np.fromiter((fingerprint(t.as_buffer().to_pybytes(), shingle) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(codes.view(np.int64))], names=["doc_id", "code"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_id long, code long")


def apart(a: np.ndarray, b: np.ndarray, mask: np.uint64) -> np.ndarray:
    return np.bitwise_count((a ^ b) & mask).astype(np.int16)


def vantage(codes: np.ndarray, mask: np.uint64, reach: int, full: int, draw: np.random.Generator) -> tuple | None:
    """(vantage point, mask, reach, limit) of the split that sends the fewest codes to both sides; None if none parts them.

    Where the masked bits are all alike, complete fingerprints are used, which may differ in ``full`` bits.
    """
    best = None
    for at, near in ((mask, reach), (WHOLE, full)):
        for point in draw.choice(codes, min(8, len(codes)), replace=False):
            d = apart(codes, point, at)
            limit = int(np.median(d)) - (np.median(d) == d.max())
            inside = np.mean(d <= limit)
            cost = np.mean(np.abs(d - limit) <= near) + 2 * abs(inside - 0.5)
            if 0 < inside < 1 and (best is None or cost < best[0]):
                best = cost, (point, at, near, limit)
        if best and best[0] < 1.2:
            break
    return best and best[1]


def grow(sample: np.ndarray, per_code: float, mask: np.uint64, reach: int, full: int, draw) -> tuple | None:
    """Tree of splits whose leaves hold about ``SHARD`` codes, ``per_code`` times their part of the sample."""
    split = vantage(sample, mask, reach, full, draw) if len(sample) * per_code > SHARD and len(sample) > 16 else None
    if split is None:
        return None
    inside = apart(sample, split[0], split[1]) <= split[3]
    return split, grow(sample[inside], per_code, mask, reach, full, draw), grow(sample[~inside], per_code, mask, reach, full, draw)


def deal(tree: tuple | None, codes: np.ndarray, home: np.ndarray, path: int = 1) -> Iterator[tuple]:
    """(leaf, codes, whether they live there) for every leaf that the codes live in or must visit."""
    if not len(codes):
        return
    if tree is None:
        yield path, codes, home
        return
    (point, mask, near, limit), left, right = tree
    d = apart(codes, point, mask)
    inside = d <= limit
    # Of two linked codes that part here, the inner one visits the outer side; visitors go wherever a link may be.
    go = np.where(home, inside, d <= limit + near)
    yield from deal(left, codes[go], home[go], 2 * path)
    go = d > limit - near
    yield from deal(right, codes[go], (home & ~inside)[go], 2 * path + 1)


def join_links(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of a[i] and b[i] in ``parent``, all at once."""
    while len(a):
        for end in (a, b):
            while (parent[parent[end]] != parent[end]).any():
                parent[end] = parent[parent[end]]
        a, b = parent[a], parent[b]
        apart_yet = a != b
        a, b = np.maximum(a, b)[apart_yet], np.minimum(a, b)[apart_yet]
        np.minimum.at(parent, a, b)


def link_shard(codes: np.ndarray, home: np.ndarray, mask: np.uint64, reach: int, distance: int) -> np.ndarray:
    """For each code the position of its group's first code; links need an end that lives in the shard."""
    parent, draw = np.arange(len(codes)), np.random.default_rng(SEED)

    def search(own: np.ndarray, other: np.ndarray) -> None:
        """Links among ``own`` and between ``own`` and ``other``."""
        split = vantage(codes[own], mask, reach, distance, draw) if len(own) > LEAF else None
        if not len(own):
            return
        if split is None:
            every = np.concatenate([own, other])
            for i in range(0, len(own), LEAF):
                part = own[i:i + LEAF]
                for j in range(i, len(every), 16 * LEAF):
                    rest = every[j:j + 16 * LEAF]
                    x, y = np.nonzero(np.bitwise_count(codes[part][:, None] ^ codes[rest]) <= distance)
                    join_links(parent, part[x], rest[y])
            return
        point, at, near, limit = split
        d, e = apart(codes[own], point, at), apart(codes[other], point, at)
        search(own[d <= limit], other[e <= limit + near])
        search(own[d > limit], np.concatenate([other[e > limit - near], own[(d <= limit) & (d > limit - near)]]))

    search(np.flatnonzero(home), np.flatnonzero(~home))
    while (parent[parent] != parent).any():
        parent = parent[parent]
    return parent


def linked_fingerprints(codes: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that join all fingerprints ``code`` at ``distance`` or fewer bits.  Codes are distinct."""
    total = codes.count()
    drawn = codes.orderBy(F.xxhash64("code", F.lit(SEED)), "code").limit(SAMPLE).collect()
    sample = np.array([r["code"] for r in drawn], dtype=np.int64).view(np.uint64)
    reach, draw = distance // 2, np.random.default_rng(SEED)
    trees = [grow(sample, total / max(1, len(sample)), mask, reach, distance, draw) for mask in HALVES]

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("code").to_numpy().view(np.uint64)
            for half, tree in enumerate(trees):
                for leaf, found, home in deal(tree, own, np.ones(len(own), bool)):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), 2 * leaf + half)), pa.array(found.view(np.int64)), pa.array(home)],
                                                     names=["shard", "code", "home"])

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        own = shard["code"].to_numpy().view(np.uint64)
        parent = link_shard(own, shard["home"].to_numpy(), HALVES[shard["shard"].iat[0] % 2], reach, distance)
        linked = np.flatnonzero(parent != np.arange(len(own)))
        return pd.DataFrame({"a": own[linked].view(np.int64), "b": own[parent[linked]].view(np.int64)})

    return codes.mapInArrow(scatter, "shard long, code long, home boolean").groupBy("shard").applyInPandas(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    Documents are linked if their fingerprints differ in ``distance`` bits or fewer; ``component_id`` is the
    smallest doc_id that links lead to.  Texts without words have fingerprint 0 and are linked like others;
    null counts as empty.  Repeated rows stay; a null doc_id is a component's id only if all are null; no
    rows give no rows.
    """
    marked = write_table(fingerprints(docs, shingle), "fingerprints")
    codes = write_table(marked.groupBy("code").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    roots = components(linked_fingerprints(codes.select("code"), distance))
    rooted = write_table(codes.join(roots.withColumnRenamed("node", "code"), "code", "left")
                         .select("code", "least", F.coalesce("root", "code").alias("root")), "rooted-fingerprints")
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return (marked.join(rooted.join(groups, "root").select("code", "component_id"), "code")
            .select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """The rows of ``docs``, with all columns, of the smallest doc_id in each group of near duplicates.

    Rows with a null doc_id stay.
    """
    found = near_duplicates(docs, shingle, distance)
    dropped = write_table(found.where("doc_id <> component_id").select("doc_id").distinct(), "near-duplicates")
    return docs.join(small_side(dropped, dropped.count()), "doc_id", "left_anti").select(docs.columns)
