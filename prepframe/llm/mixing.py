"""Mixing sources to target weights by repeating documents.

Words are summed per source, each source's target gives its repetition rate, and every document is taken
floor(rate) times plus once more with the rate's fraction as probability.  The draw is a hash of the seed
and the document, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prepframe.context import write_table
from prepframe.llm.common import small_side, uniform, word_count

WEIGHTS = (5, 2, 1)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Columns source, source_size, target from the summed ``source_size`` of each source.

    Sources take the weights in turn, by code point with null last, and share ``share`` times all words.
    No target exceeds ``most`` times its source; what is cut goes to the others by weight.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    # Sources reach their limit in the order of limit per weight.  Were all before a source at their limit, the
    # rest would share ``level`` per unit of weight; the highest such level is the one at which the total is met.
    limit = most * F.col("source_size")
    filled = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = filled.rowsBetween(Window.unboundedPreceding, -1)
    onward = filled.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((share * F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0)))
             / F.sum("weight").over(onward))
    return (weighted.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least(limit, F.col("level") * F.col("weight")).alias("target")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0,
                seed: int = 17) -> DataFrame:
    """``docs`` with the columns size, source_size, target and copies: how often the mix takes each row.

    Existing columns of these names are replaced.  Null texts have size 0.  A source without any words
    has the target 0 and its rows are not taken.  Repeated rows are drawn alike; no rows give no rows.
    """
    kept = [c for c in docs.columns if c not in ("size", "source_size", "target", "copies")]
    sized = docs.select(*kept, word_count(F.col("text")).alias("size"))
    totals = write_table(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    targets = source_targets(totals, weights, share, most).withColumnRenamed("source", "_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    again = uniform(F.col("doc_id"), F.col("size"), seed=seed) < rate - F.floor(rate)
    return (sized.join(small_side(targets, totals.count()), F.col("source").eqNullSafe(F.col("_source")))
            .select(*kept, "size", "source_size", "target", (F.floor(rate) + again.cast("long")).alias("copies")))


def emit_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as ``mix_sources`` takes it."""
    mixed = mix_sources(docs, **options).where("copies > 0")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns)
