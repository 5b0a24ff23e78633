"""Repeated passages by enhanced suffix arrays with a stack scan.

A suffix array of a whole corpus can't be sorted in one place, so its suffixes are first brought together by
content.  Every string of ``length`` bytes is filed under the smallest hash of the 64-byte strings in it;
equal strings get equal keys, and neighbouring ones mostly share a key, so they travel as one *frame*.

* Equal frames of a key are copies; all but the first are covered by earlier text.
* Keys with different frames get the frames' bytes.  Their suffix array is scanned with a stack for intervals
  of a common prefix, and each interval whose suffixes differ in the byte before is a maximal repeat with all
  its occurrences.
* Keys with very many different frames, such as a common short line among changing text, are refined until
  each string has its own key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepframe.context import write_table

#: Bytes of the strings whose hashes are keys.
KEY = 64
#: Strings in a frame at most.
RUN = 64
#: Frames that one suffix array holds, unless a single key has more.
TOGETHER = 500
#: A key with more different frames is refined.
MANY = 5000
#: A key is dealt by content as well if more sampled frames (of one document in 64) than this hold it.
COMMON = 100
#: Bytes that a task hashes at once.
CHUNK = 2 << 20
_DRAWN = np.random.default_rng(20).integers(0, 1 << 64, (3, 256), np.uint64, endpoint=False)
_ODD = _DRAWN[2] | np.uint64(1)
_BACK = np.uint64(pow(int(_ODD[0]), -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * _ODD[1]
    return x ^ (x >> np.uint64(32))


def frames(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int, key: int = KEY) -> tuple[np.ndarray, ...]:
    """(document, start, end, key, content hash) of all frames of the texts ``data[starts[i]:ends[i]]``.

    With a ``key`` of ``length`` every string is a frame of its own.
    """
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    forth, back = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_DRAWN[1][data] * forth[:len(data)], out=sums[1:])
    hashes = mixed((sums[key:] - sums[:-key]) * back[:len(data) - key + 1])
    least, size, reach = hashes, 1, length - key + 1
    while 2 * size <= reach:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < reach:
        least = np.minimum(least[:size - reach], least[reach - size:])
    new = np.ones(len(least) + 1, bool)
    # A frame also ends after the place of its key: in a run of a short phrase the key comes again within the next
    # string, so equal strings never share a frame, which would hide them where it is the only one of its key.
    new[1:-1] = (least[1:] != least[:-1]) | (hashes[:len(least) - 1] == least[:-1])
    new[starts[starts < len(new)]] = True
    stops = ends - length + 1
    new[stops[(stops >= 0) & (stops < len(new))]] = True
    a = np.flatnonzero(new)
    size = np.diff(a)
    more = (size - 1) // RUN
    if more.any():
        long = np.flatnonzero(more)
        steps = np.arange(more[long].sum()) - np.repeat(np.cumsum(more[long]) - more[long], more[long]) + 1
        a = np.sort(np.concatenate([a, np.repeat(a[long], more[long]) + RUN * steps]))
    a, e = a[:-1], a[1:] - 1 + length
    doc = np.searchsorted(starts, a, side="right") - 1
    whole = e <= ends[doc]
    doc, a, e = doc[whole], a[whole], e[whole]
    content = mixed((sums[e] - sums[a]) * back[a] + (e - a).astype(np.uint64) * _ODD[2])
    return doc, a, e, least[a], content


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, modulo 2**64; those of the usual sizes are kept."""
    n = 2 * CHUNK * -(-n // (2 * CHUNK))
    if n not in _POWERS:
        _POWERS.clear()
        _POWERS[n] = tuple(np.cumprod(np.append(np.uint64(1), np.full(n - 1, base))) for base in (_ODD[0], _BACK))
    return _POWERS[n]


def pack(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Start and size of a span in one number that orders by start."""
    return (start.astype(np.int64) << 31) | (end - start).astype(np.int64)


def unpack(span: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return span >> 31, (span >> 31) + (span & ((1 << 31) - 1))


def union(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """The spans with overlapping and adjoining ones of a document united."""
    if not len(doc):
        return doc, start, end
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    first = np.append(True, doc[1:] != doc[:-1])
    group = np.cumsum(first) - 1
    lift = group * (int(end.max()) + 1)  # so that one running maximum serves all documents
    reach = np.maximum.accumulate(end + lift) - lift
    new = first | np.append(True, start[1:] > reach[:-1])
    last = np.append(new[1:], True)
    return doc[new], start[new], reach[last]


def copies(key: np.ndarray, content: np.ndarray, doc: np.ndarray, span: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, whether it is the first of its content) of frames sorted by key, content and place."""
    order = np.lexsort((span, doc, content, key))
    k, c = key[order], content[order]
    return order, np.append(np.ones(min(1, len(k)), bool), (k[1:] != k[:-1]) | (c[1:] != c[:-1]))


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))


def _framed(length: int, key: int):
    """Frames of whole texts as (key, content, doc_id, span, done); ``done``: covered by an earlier text nearby."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = batch.column("text"), batch.column("doc_id").to_numpy()
            whole = pc.binary_length(texts).to_numpy().astype(np.int64)
            # A long text is cut into slices; each holds the strings that start in its first CHUNK bytes.
            slices = np.maximum(1, -(-(whole - length + 1) // CHUNK))
            row = np.repeat(np.arange(len(whole)), slices)
            offset = (np.arange(len(row)) - np.repeat(np.cumsum(slices) - slices, slices)) * CHUNK
            sizes = np.minimum(whole[row] - offset, CHUNK + length - 1)
            groups = np.cumsum(sizes) // CHUNK
            for g in np.unique(groups):
                own = np.flatnonzero((groups == g) & (sizes > 0))
                data = np.frombuffer(b"".join(texts[int(row[i])].as_buffer().slice(int(offset[i]), int(sizes[i])) for i in own), np.uint8)
                ends = np.cumsum(sizes[own], dtype=np.int64)
                starts = ends - sizes[own]
                doc, a, e, least, content = frames(data, starts, ends, length, key)
                shift = offset[own][doc] - starts[doc]
                doc, span = ids[row[own]][doc], pack(a + shift, e + shift)
                order, first = copies(least, content, doc, span)
                kept = np.sort(order[first])  # neighbours compress well
                yield _batch(key=least[kept].view(np.int64), content=content[kept].view(np.int64), doc_id=doc[kept], span=span[kept], done=np.zeros(len(kept), bool))
                rest = order[~first]
                doc, a, e = union(doc[rest], *unpack(span[rest]))
                yield _batch(key=doc, content=a, doc_id=doc, span=pack(a, e), done=np.ones(len(doc), bool))
    return run


def _compared(spread: frozenset):
    """From frames of whole keys: covered spans, and the first frames of keys that hold different ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), schema=FRAMES)
        key, content, doc, span, done = (table[c].to_numpy() for c in table.column_names)
        order, first = copies(key[~done], content[~done], doc[~done], span[~done])
        open_ = np.flatnonzero(~done)[order]
        rest = np.concatenate([np.flatnonzero(done), open_[~first]])
        d, a, e = union(doc[rest], *unpack(span[rest]))
        yield _batch(doc_id=d, span=pack(a, e), key=np.zeros(len(d), np.int64), state=np.zeros(len(d), np.int32))
        kept = open_[first]
        _, own, n = np.unique(key[kept], return_inverse=True, return_counts=True)
        many = (n[own] > MANY) | np.isin(key[kept], list(spread)) if len(kept) else np.zeros(0, bool)
        differ = (n[own] > 1) | many if len(kept) else many
        kept, many = kept[differ], many[differ]
        yield _batch(doc_id=doc[kept], span=span[kept], key=key[kept], state=1 + many.astype(np.int32))
    return run


FRAMES = pa.schema([("key", pa.int64()), ("content", pa.int64()), ("doc_id", pa.int64()), ("span", pa.int64()), ("done", pa.bool_())])
FRAME_COLUMNS = "key long, content long, doc_id long, span long, done boolean"


def maximal_repeats(texts: list[bytes], least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, texts, starts) of every maximal repeat of ``least`` or more bytes, with all its occurrences.

    The start of a text counts as different from any byte.
    """
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    counts = np.maximum(0, sizes - least + 1)
    own = np.repeat(np.arange(len(texts)), counts)
    start = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    if len(own) < 2:
        return
    width = int(sizes.max())
    data = np.frombuffer(b"".join(t.ljust(2 * width, b"\0") for t in texts), np.uint8).reshape(len(texts), 2 * width)
    suffixes = np.lib.stride_tricks.sliding_window_view(data, width, axis=1)[own, start]
    order = np.argsort(suffixes.view(f"S{width}").ravel(), kind="stable")
    own, start, suffixes = own[order], start[order], suffixes[order]
    before = np.where(start > 0, data[own, np.maximum(start - 1, 0)].astype(np.int64), -1 - np.arange(len(own)))
    left = sizes[own] - start
    unlike = suffixes[1:] != suffixes[:-1]
    common = np.where(unlike.any(axis=1), unlike.argmax(axis=1), width)
    common = np.minimum(common, np.minimum(left[1:], left[:-1]))
    turns = np.append(0, np.cumsum(before[1:] != before[:-1]))  # equal at both ends: one byte stands before all
    stack: list[tuple[int, int]] = []  # (common prefix, first suffix) of the open intervals
    for i in np.flatnonzero((common >= least) | (np.append(0, common[:-1]) >= least)).tolist() + [len(common)]:
        now, first = (int(common[i]) if i < len(common) else 0), i
        while stack and stack[-1][0] > now:
            size, first = stack.pop()
            if turns[i] != turns[first]:
                yield size, own[first:i + 1], start[first:i + 1]
        if now >= least and (not stack or stack[-1][0] < now):
            stack.append((now, first))


def _scanned(length: int):
    """Covered spans from the suffix arrays of each key's frames, and from strings with keys of their own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), schema=STRINGS)
        single = table.filter(pc.is_null(table["bytes"]))
        key, content, doc, span = (single[c].to_numpy() for c in STRINGS.names[:4])
        order, first = copies(key, content, doc, span)
        d, a, e = union(doc[order[~first]], *unpack(span[order[~first]]))
        yield _batch(doc_id=d, span=pack(a, e))
        table = table.filter(pc.is_valid(table["bytes"])).sort_by([("key", "ascending"), ("doc_id", "ascending"), ("span", "ascending")])
        key, doc, at = (table[c].to_numpy() for c in ("key", "doc_id", "span"))
        at, _ = unpack(at)
        edges = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, int)
        begin = 0
        for end in [*edges[1:].tolist(), len(key)]:
            if end - begin < TOGETHER and end < len(key):
                continue
            found = []
            for size, own, start in maximal_repeats(table["bytes"][begin:end].to_pylist(), length):
                place = at[begin:end][own] + start
                later = np.lexsort((place, doc[begin:end][own]))[1:]
                found.append((doc[begin:end][own[later]], place[later], place[later] + size))
            if found:
                d, a, e = union(*(np.concatenate(c) for c in zip(*found)))
                yield _batch(doc_id=d, span=pack(a, e))
            begin = end
    return run


STRINGS = pa.schema([("key", pa.int64()), ("content", pa.int64()), ("doc_id", pa.int64()), ("span", pa.int64()), ("bytes", pa.binary())])


def covered_spans(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, span) of all bytes that a string of ``length`` bytes covers which also starts earlier.

    ``docs`` has doc_id, unique and not null, and text, not null.  Spans may overlap.
    """
    hashed = docs.mapInArrow(_framed(length, KEY), FRAME_COLUMNS)
    # Only for even partitions: keys that a part of the documents shows to be common are dealt by content as well.
    some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(64)) == 0).mapInArrow(_framed(length, KEY), FRAME_COLUMNS)
    common = [r["key"] for r in some.where("NOT done").groupBy("key").count().where(F.col("count") > COMMON).orderBy(F.desc("count"), "key").limit(1000).collect()]
    dealt = hashed.repartition("key", F.when(F.col("key").isin(common) | F.col("done"), F.col("content")))
    found = write_table(dealt.mapInArrow(_compared(frozenset(common)), "doc_id long, span long, key long, state int"), "frames")

    asked = found.where("state > 0").groupBy("doc_id").agg(F.collect_list(F.struct("span", "key", "state")).alias("frames"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, wanted in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("frames")):
                text, rows = text.as_buffer().to_pybytes(), wanted.values.flatten()
                start, end = unpack(rows[0].to_numpy())
                keys, split = rows[1].to_numpy(), rows[2].to_numpy() > 1
                plain = np.flatnonzero(~split)
                n = len(plain)
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys[plain]), pa.array(np.zeros(n, np.int64)), pa.array(np.full(n, doc)), pa.array(pack(start[plain], end[plain])),
                    pa.array([text[a:b] for a, b in zip(start[plain].tolist(), end[plain].tolist())], pa.binary())], names=["key", "content", "doc_id", "span", "bytes"])
                if split.any():
                    parts = [text[a:b] for a, b in zip(start[split].tolist(), end[split].tolist())]
                    stops = np.cumsum([len(p) for p in parts])
                    begins = stops - [len(p) for p in parts]
                    own, a, e, key, content = frames(np.frombuffer(b"".join(parts), np.uint8), begins, stops, length, length)
                    a = a - begins[own] + start[split][own]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(key.view(np.int64)), pa.array(content.view(np.int64)), pa.array(np.full(len(a), doc)), pa.array(pack(a, a + length)),
                        pa.nulls(len(a), pa.binary())], names=["key", "content", "doc_id", "span", "bytes"])

    strings = (docs.join(asked, "doc_id").select("doc_id", "text", "frames")
               .mapInArrow(cut, "key long, content long, doc_id long, span long, bytes binary"))
    scanned = strings.repartition("key", "content").mapInArrow(_scanned(length), "doc_id long, span long")
    return found.where("state = 0").select("doc_id", "span").union(scanned)


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """One row per document without the passages that earlier text has.

    A byte goes if a string of ``length`` bytes covers it that also starts earlier: in a document with a
    smaller doc_id, or before it in the same one.  Columns: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and
    spans, the removed (start, end) in bytes.  Null texts count as empty.  Rows that share a doc_id or have none
    are told apart by their order; no rows give no rows.
    """
    # Ids that can't be null keep both joins of the texts alike, and Spark shuffles the texts once for the two.
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    count = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    names = None
    if count[0] != count[1]:
        named = docs.select(F.col("doc_id").cast("long").alias("name"), F.coalesce("text", F.lit("")).alias("text")).orderBy("name", "text")
        named = write_table(named.withColumn("doc_id", F.monotonically_increasing_id()), "numbered-documents")
        names, rows = named.select("doc_id", "name"), named.select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    spans = covered_spans(rows, length).groupBy("doc_id").agg(F.collect_list("span").alias("spans"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, own in zip(batch.column("text"), batch.column("spans")):
                text, found = text.as_buffer().to_pybytes(), own.values.to_numpy() if own.is_valid else np.zeros(0, np.int64)
                _, start, end = union(np.zeros(len(found), np.int64), *unpack(found))
                a, e = start.tolist(), end.tolist()
                rest = hashlib.sha256()
                for i, j in zip([0, *e], [*a, len(text)]):
                    rest.update(text[i:j])
                out.append((len(text), sum(e) - sum(a), len(a), rest.hexdigest(), [{"start": i, "end": j} for i, j in zip(a, e)]))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array([r[i] for r in out], kind) for i, kind in enumerate(kinds)]],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])

    result = rows.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<struct<start:long,end:long>>")
    return result if names is None else result.join(names, "doc_id").drop("doc_id").select(F.col("name").alias("doc_id"), *result.columns[1:])
