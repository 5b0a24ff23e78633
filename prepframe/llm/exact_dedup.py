"""Exact duplicates by a Grace hash table over complete texts.

Texts are dealt to tasks by their hash.  Each task keeps distinct texts in an open-addressing table
that compares complete content; once the table is full, texts it doesn't hold go to spill files, dealt
by further hash bits, and each file is resolved the same way.  Spill files are scratch of one task
attempt: a lost task is simply run again.

A text that many rows share would fill one task.  Such texts (at most ``SHARES`` of them can exist) are
dealt to several tasks by document as well, and the few representatives found there are resolved once more.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepframe.context import write_table
from prepframe.llm.common import shuffle_partitions, small_side

#: A text is split over several tasks if more than one in so many rows holds it.
SHARES = 4096
#: Bytes of distinct texts that one task's table holds before it spills.
TABLE_BYTES = 128 << 20
FAN_OUT = 16
LOWEST = -(1 << 63)


class ContentTable:
    """Open addressing with linear probing; each entry is a distinct text with its rows' totals."""

    def __init__(self, room: int):
        self.room, self.mask = room, 1023
        self.slots = array("q", [-1]) * 1024
        self.texts: list[bytes] = []
        self.hashes, self.keep, self.leader, self.count = array("q"), array("q"), array("q"), array("q")

    def place(self, text: bytes, code: int) -> int:
        """Entry of ``text``, added if there is room; -1 if there is none."""
        at = (code ^ (code >> 32)) & self.mask
        while (entry := self.slots[at]) >= 0:
            if self.hashes[entry] == code and self.texts[entry] == text:
                return entry
            at = (at + 1) & self.mask
        if self.texts and self.room < len(text):
            return -1
        self.room -= len(text)
        self.slots[at] = entry = len(self.texts)
        self.texts.append(text)
        self.hashes.append(code)
        self.keep.append(LOWEST)
        self.leader.append(-1)
        self.count.append(0)
        if 2 * len(self.texts) > self.mask:
            self._grow()
        return entry

    def _grow(self) -> None:
        self.mask = 2 * self.mask + 1
        self.slots = array("q", [-1]) * (self.mask + 1)
        for entry, code in enumerate(self.hashes):
            at = (code ^ (code >> 32)) & self.mask
            while self.slots[at] >= 0:
                at = (at + 1) & self.mask
            self.slots[at] = entry


def resolve(records: Iterator[tuple[int, bytes, int, int]], room: int, level: int = 0) -> Iterator[tuple]:
    """Yield (table, ids, entries) for each filled table over records of (id, text, hash, weight)."""
    table, ids, entries = ContentTable(room), array("q"), array("q")
    spills: dict[int, object] = {}
    for record in records:
        key, text, code, weight = record
        entry = table.place(text, code)
        if entry < 0:
            part = (code >> (4 * level % 60)) % FAN_OUT
            if part not in spills:
                spills[part] = tempfile.TemporaryFile()
            pickle.dump(record, spills[part], protocol=5)
            continue
        if table.leader[entry] < 0 or key > table.keep[entry]:
            table.keep[entry], table.leader[entry] = key, len(ids)
        table.count[entry] += weight
        ids.append(key)
        entries.append(entry)
    yield table, ids, entries
    del table, ids, entries
    for spill in spills.values():
        with spill:
            spill.seek(0)
            yield from resolve(_reread(spill), room, level + 1)


def _reread(spill) -> Iterator[tuple]:
    while True:
        try:
            yield pickle.load(spill)
        except EOFError:
            return


SCHEMA = "doc_id long, keep_id long, group_size long, leader boolean, text_sha256 string, code long, hot_text string"


def _resolver(room: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot: set[int] = set()

        def records():
            for batch in batches:
                texts, codes = batch.column("text"), batch.column("code").to_pylist()
                hot.update(c for c, h in zip(codes, batch.column("hot").to_pylist()) if h)
                ids = batch.column("doc_id").fill_null(LOWEST).to_pylist()
                for i, (key, code, weight) in enumerate(zip(ids, codes, batch.column("weight").to_pylist())):
                    yield key, texts[i].as_buffer().to_pybytes(), code, weight

        for table, ids, entries in resolve(records(), room):
            digests = [hashlib.sha256(text).hexdigest() for text in table.texts]
            for start in range(0, len(ids), 20_000):
                part = range(start, min(start + 20_000, len(ids)))
                own = [entries[i] for i in part]
                leads = [table.leader[e] == i for i, e in zip(part, own)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([None if ids[i] == LOWEST else ids[i] for i in part], pa.int64()),
                    pa.array([None if table.keep[e] == LOWEST else table.keep[e] for e in own], pa.int64()),
                    pa.array([table.count[e] for e in own], pa.int64()), pa.array(leads, pa.bool_()),
                    pa.array([digests[e] for e in own], pa.string()), pa.array([table.hashes[e] for e in own], pa.int64()),
                    pa.array([table.texts[e].decode() if lead and table.hashes[e] in hot else None
                              for e, lead in zip(own, leads)], pa.string()),
                ], names=["doc_id", "keep_id", "group_size", "leader", "text_sha256", "code", "hot_text"])
    return run


def exact_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per document with the document that stays of those with an identical text.

    Null texts count as empty.  The largest ``doc_id`` of a group stays; null ids come before all others,
    and of repeated rows with one id exactly one stays.  Columns: doc_id, keep_id, group_size, kept,
    text_sha256.  Other columns of ``docs`` are not read; no rows give no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("code"))
    tasks = shuffle_partitions(docs)
    total = docs.count()
    counts = rows.groupBy("code").count().where((F.col("count") > 1) & (F.col("count") > total / SHARES))
    pieces = {r["code"]: 1 + 4 * tasks * r["count"] // total for r in counts.collect()}
    hot = docs.sparkSession.createDataFrame(list(pieces.items()) or [(0, 0)], "code long, pieces long")
    dealt = (rows.join(F.broadcast(hot.where("pieces > 0")), "code", "left")
             .withColumn("piece", F.pmod(F.xxhash64("doc_id"), F.coalesce("pieces", F.lit(1))))
             .repartition("code", "piece")
             .select("doc_id", "text", "code", F.col("pieces").isNotNull().alias("hot"), F.lit(1).cast("long").alias("weight")))
    found = write_table(dealt.mapInArrow(_resolver(table_bytes), SCHEMA), "exact-duplicates")
    # Bounded: the pieces of hot texts are at most SHARES + 4 * tasks.
    merged = (found.where("hot_text IS NOT NULL")
              .select(F.col("keep_id").alias("doc_id"), F.col("hot_text").alias("text"), "code",
                      F.lit(False).alias("hot"), F.col("group_size").alias("weight"))
              .repartition("code").mapInArrow(_resolver(table_bytes), SCHEMA).where("leader")
              .select("code", "text_sha256", F.col("keep_id").alias("all_keep"), F.col("group_size").alias("all_size")))
    whole = found.drop("hot_text").join(F.broadcast(merged), ["code", "text_sha256"], "left")
    keep = F.when(F.col("all_size").isNull(), F.col("keep_id")).otherwise(F.col("all_keep"))
    return whole.select("doc_id", keep.alias("keep_id"), F.coalesce("all_size", "group_size").alias("group_size"),
                        (F.col("leader") & F.col("doc_id").eqNullSafe(keep)).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """The rows of ``docs``, with all columns, without exact duplicates; of a repeated row one stays."""
    found = write_table(exact_duplicates(docs, table_bytes), "duplicate-groups")
    # An id is repeated if its document occurs more than once with the same text.
    repeated = found.where("group_size > 1").groupBy("doc_id", "text_sha256").agg(F.count("*").alias("n"), F.max("kept").alias("kept"))
    dropped = write_table(repeated.where("n > 1 OR NOT kept"), "dropped-documents")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    marks = small_side(dropped.select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_digest"), F.col("kept").alias("_kept")), dropped.count())
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (digest == F.col("_digest"))
    again = docs.join(marks.where("_kept"), same, "left_semi")
    single = again.groupBy("doc_id", "text").agg(*[F.first(c).alias(c) for c in docs.columns if c not in ("doc_id", "text")]).select(docs.columns)
    return docs.join(marks, same, "left_anti").union(single)
