"""A Merkle manifest of a corpus: one digest per document, source and whole, with a proof for every document.

The documents of a source are the leaves of its tree, in the order of their ids.  Each level joins ``FANOUT``
neighbouring nodes in one parent: conditional aggregates spread a parent's children over as many slot columns.
The slots' digests in a row, hashed, are the parent's digest; without a child's own slot they are its siblings.
The sources' digests are the leaves of one more tree, whose root stands for the corpus.

Going back down, each parent row hands its children their siblings and its own path, so no row is looked up by
its siblings, and the leaves' long proofs never leave the task that hashes them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prepframe.context import write_table
from prepframe.llm.common import small_side

FANOUT = 16
SLOTS = [f"slot{i}" for i in range(FANOUT)]
#: Siblings to the left and right of a node, from its own level up to the root.
PATH = "array<struct<left: string, right: string>>"


def _sha(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def leaf_digest(fields: Sequence[Column]) -> Column:
    """Digest of a row: of each field ``-`` if it is null, else its length in UTF-8 bytes, ``:`` and its value."""
    texts = [f.cast("string") for f in fields]
    return _sha(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def _placed(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """``leaves`` with their place in their tree, from 0, and the tree's size.

    All leaves are sorted together, so that a large tree fills many tasks; only each task's first place and
    number of leaves by tree are added up.
    """
    rows = write_table(leaves.orderBy("tree", *order).withColumn("_at", F.monotonically_increasing_id()), "merkle-leaves")
    rows = rows.withColumn("_task", F.shiftrightunsigned("_at", 33))
    parts = write_table(rows.groupBy("tree", "_task").agg(F.min("_at").alias("_first"), F.count("*").alias("_n")), "merkle-parts")
    tree = Window.partitionBy("tree")
    parts = parts.select("tree", "_task", F.sum("_n").over(tree).alias("size"),
                         (F.sum("_n").over(tree.orderBy("_task")) - F.col("_n") - F.col("_first")).alias("_shift"))
    return (rows.join(small_side(parts, parts.count()), ["tree", "_task"])
            .withColumn("place", F.col("_at") + F.col("_shift")).drop("_at", "_task", "_shift"))


def _grow(leaves: DataFrame, payload: Sequence[str]) -> tuple[list[DataFrame], list[DataFrame]]:
    """The levels of all trees from the leaves up: (slot tables, single nodes).

    ``leaves``: (tree, size, place, digest, payload).  Entry k of the slot tables joins the nodes of level k in
    parents; entry k of the single nodes has the roots of the trees that end at level k.
    """
    levels, tops, level, payload = [], [], leaves, list(payload)
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while True:
        tops.append(level.where("size = 1").drop("size", "place"))
        if largest <= 1:
            return levels, tops
        node = F.struct("digest", *payload)
        slots = (level.where("size > 1").groupBy("tree", "size", F.floor(F.col("place") / FANOUT).alias("parent"))
                 .agg(*[F.max(F.when(F.col("place") % FANOUT == i, node)).alias(s) for i, s in enumerate(SLOTS)]))
        levels.append(write_table(slots, "merkle-slots"))
        level = levels[-1].select("tree", F.ceil(F.col("size") / FANOUT).alias("size"), F.col("parent").alias("place"),
                                  _sha(F.concat_ws("", *[f"{s}.digest" for s in SLOTS])).alias("digest"))
        largest, payload = -(-largest // FANOUT), []


def _descend(levels: list[DataFrame], tops: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with their ``path`` to the root and the columns of ``above``, which has one row and path per tree."""
    carried = [c for c in above.columns if c not in ("tree", "path")]
    nodes = None
    for depth in range(len(tops) - 1, -1, -1):
        single = tops[depth].join(above, "tree").withColumn("place", F.lit(0).cast("long"))
        if nodes is None:
            nodes = single
            continue
        parents = nodes.select("tree", F.col("place").alias("parent"), "path", *carried)
        digests = F.array(*[f"{s}.digest" for s in SLOTS])
        children = (levels[depth].join(parents, ["tree", "parent"])
                    .select("tree", "parent", "path", *carried, digests.alias("_digests"), F.posexplode(F.array(*SLOTS)).alias("_slot", "_node"))
                    .where("_node IS NOT NULL"))
        beside = F.struct(F.concat_ws("", F.slice("_digests", F.lit(1), F.col("_slot"))).alias("left"),
                          F.concat_ws("", F.slice("_digests", F.col("_slot") + 2, F.lit(FANOUT))).alias("right"))
        nodes = children.select("tree", (F.col("parent") * FANOUT + F.col("_slot")).alias("place"), "_node.*", *carried,
                                F.concat(F.array(beside), "path").alias("path")).unionByName(single)
    return nodes


def fold(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its siblings."""
    return F.aggregate(path, digest, lambda own, beside: _sha(F.concat(beside["left"], own, beside["right"])))


def manifest(docs: DataFrame, fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"), by: str = "source",
             received: str | None = None) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) of every document.

    ``leaf`` is the digest of the document's ``fields``, ``subroot`` that of its value of ``by`` and ``root`` that
    of all documents.  ``proof_sha256`` is the digest of the siblings from the leaf up to the root.

    ``received`` names a column with each text as it came back from a copy of the corpus.  ``folded_root`` follows
    from the received text and the siblings; the text is ``verified`` if that is the root.  Without it, the
    documents are checked against themselves.

    A null in ``by`` is a tree of its own and comes first.  Null ids come first as well, and repeated ids are
    ordered by their digests, so any order of the rows gives the same manifest.  No rows give no rows.
    """
    leaf = leaf_digest([F.col(c) for c in fields])
    copy = leaf_digest([F.col(received if c == "text" else c) for c in fields]) if received else leaf
    # A tree's name is never null and sorts like the value of ``by``.
    tree = F.coalesce(F.concat(F.lit("="), F.col(by).cast("string")), F.lit(""))
    rows = write_table(docs.select(F.col("doc_id").cast("long"), tree.alias("tree"), leaf.alias("digest"), copy.alias("copy")), "merkle-digests")
    levels, tops = _grow(_placed(rows, ["doc_id", "digest", "copy"]), ["doc_id", "copy"])
    subroots = tops[0].select("tree", "digest")
    for single in tops[1:]:
        subroots = subroots.unionByName(single)
    whole = _placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"])
    upper, top = _grow(whole, ["name"])
    root = top[-1].select("tree", F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))
    above = write_table(_descend(upper, top, root)
                        .select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", "path"), "merkle-subroots")
    found = _descend(levels, tops, above)
    siblings = F.concat_ws("", F.transform("path", lambda beside: F.concat(beside["left"], beside["right"])))
    return (found.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", _sha(siblings).alias("proof_sha256"),
                         fold(F.col("copy"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
