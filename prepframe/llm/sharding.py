"""Shards of near-equal size by vector bin packing.

Rows with equal texts form a group with three sizes: bytes, tokens and rows.  Groups are placed from the
largest down, each in the shard where the dot product of its sizes with the shard's residual capacity is
highest, among the shards that still have room.

The placement itself sees a table of fixed size: groups above a small share of the whole are placed one by
one, and the many small ones travel in ``BUNDLES`` bundles dealt by hash.  A group larger than half a shard
can't be balanced whole and is placed in pieces.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prepframe.context import write_table
from prepframe.llm.common import word_count

BUNDLES = 4096
#: Cells per shard that number their rows independently.
CELLS = 256
SIZES = ["bytes", "tokens", "rows"]


def pack(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each item.  ``sizes``: one row per item, one column per resource."""
    total = np.maximum(sizes.sum(axis=0), 1e-9)
    share = sizes / total * shards
    left = np.ones((shards, sizes.shape[1]))
    placed = np.zeros(len(sizes), dtype=np.int64)
    for i in np.argsort(-share.max(axis=1), kind="stable"):
        after = left - share[i]
        fits = (after >= 0).all(axis=1)
        # Without a shard that has room for all three, the one with most bytes left takes the item.
        gain = np.where(fits, left @ share[i], -np.inf) if fits.any() else left[:, 0]
        placed[i] = best = int(np.argmax(gain))
        left[best] = after[best]
    return placed


def _numbered(rows: DataFrame, by: list[str]) -> DataFrame:
    """``rows`` with their ``number`` among those of equal ``by``, from 0 without gaps.

    The rows of each cell are numbered on their own, after those of the earlier cells.
    """
    before = (rows.groupBy(*by, "cell").count()
              .withColumn("first", F.sum("count").over(Window.partitionBy(*by).orderBy("cell")) - F.col("count")).drop("count"))
    own = F.row_number().over(Window.partitionBy(*by, "cell").orderBy("doc_id", "text_crc32", "size")) - 1
    return (rows.withColumn("own", own).join(F.broadcast(before), [*by, "cell"])
            .withColumn("number", (F.col("first") + F.col("own")).cast("long")).drop("first", "own"))


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Place every row in one of ``shards`` shards whose byte sizes are nearly equal.

    A row's size is the UTF-8 bytes of its text (null: none) plus 8.  Columns: doc_id, size, text_crc32,
    law (always ``bytes``), shard, slot (the row's place in its shard, without gaps from 0), grown_shard
    (null: the placement depends on the data).  Equal texts share a shard unless their group is larger
    than half a shard.  Repeated rows and null ids are placed like any other; no rows give no rows.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), (F.octet_length(text) + 8).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("code"))
    sized = docs.select((F.octet_length(text) + 8).cast("long").alias("bytes"), word_count(text).alias("tokens"),
                        F.xxhash64(text).alias("code"))
    groups = write_table(sized.groupBy("code").agg(F.sum("bytes").alias("bytes"), F.sum("tokens").alias("tokens"),
                                                   F.count("*").alias("rows")), "text-groups")
    total = groups.agg(*[F.sum(c).alias(c) for c in SIZES]).first()
    whole = np.array([[float(total[c] or 0) for c in SIZES]])
    large = F.greatest(*[F.col(c) / F.lit(max(whole[0, i], 1.0)) for i, c in enumerate(SIZES)]) > 1 / BUNDLES
    # At most 3 * BUNDLES groups are large and all others fall in BUNDLES bundles, whatever the input.
    units = (groups.groupBy(F.when(large, F.col("code")).alias("code"),
                            F.when(~large, F.pmod("code", F.lit(BUNDLES))).alias("bundle"))
             .agg(*[F.sum(c).alias(c) for c in SIZES]).orderBy("code", "bundle").collect())
    items, sizes = [], []
    for u in units:
        size = np.array([float(u[c]) for c in SIZES])
        pieces = int(np.ceil(2 * shards * size[0] / max(whole[0, 0], 1.0)))
        # The rows of a group are alike, so its pieces are as exact as their numbers of rows.
        pieces = min(8 * pieces, u["rows"]) if u["code"] is not None and pieces > 1 else 1
        for piece in range(pieces):
            items.append((u["code"], u["bundle"], piece, pieces))
            sizes.append(size * (len(range(piece, u["rows"], pieces)) / u["rows"]))
    placed = pack(np.array(sizes).reshape(-1, 3), shards)
    plan = [(*item, int(s)) for item, s in zip(items, placed)]
    table = lambda part, schema: F.broadcast(spark.createDataFrame(part, schema))
    single = table([(c, p, s) for c, _, p, _, s in plan if c is not None], "code long, piece long, own long")
    pieces = table(sorted({(c, n) for c, _, _, n, _ in plan if n > 1}), "code long, pieces long")
    bundles = table([(b, s) for c, b, _, _, s in plan if c is None], "bundle long, shared long")
    parted = rows.withColumn("cell", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(CELLS))).join(pieces, "code", "left")
    split = _numbered(parted.where("pieces IS NOT NULL"), ["code"]).withColumn("piece", F.col("number") % F.col("pieces")).drop("number")
    dealt = (parted.where("pieces IS NULL").withColumn("piece", F.lit(0).cast("long")).unionByName(split)
             .withColumn("bundle", F.pmod("code", F.lit(BUNDLES)))
             .join(single, ["code", "piece"], "left").join(bundles, "bundle", "left")
             .select("doc_id", "size", "text_crc32", F.coalesce("own", "shared").cast("int").alias("shard"), "cell"))
    return (_numbered(dealt, ["shard"])
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    F.col("number").alias("slot"), F.lit(None).cast("int").alias("grown_shard")))
