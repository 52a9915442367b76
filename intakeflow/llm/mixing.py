"""Mixing the sources of a corpus to target weights.

Every document has a fixed hash.  A source is cut down by taking the documents
whose hash lies below a threshold, so a smaller mix is always part of a larger
one.  The threshold comes from histograms: words are summed by hash bucket, and
only the bucket in which the target falls is looked at more closely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from intakeflow.llm.storage import store

LEVELS = 4
BITS = 12  # of the hash at each level


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: int) -> DataFrame:
    """Words to take from each source: columns ``source``, ``source_size`` and ``target``.

    ``sizes`` has one row per document with ``source`` and ``size``.  Sources
    in code-point order, null last, weigh as ``weights`` says, over and over.
    They divide ``share`` times all words by weight; none gets more than
    ``repeats`` times its own, and the others divide what that leaves over.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))
    full = F.col("source_size") * repeats
    # With the sources in the order in which they fill up, the level reached when all before one are full
    # is highest at the first source that does not fill up.
    order = Window.orderBy(full / F.col("weight"), "source")
    everything = Window.partitionBy()
    before = F.coalesce(F.sum(full).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    after = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = weighed.withColumn("level", (F.sum("source_size").over(everything) * share - before) / after)
    target = F.least(full.cast("double"), F.max("level").over(everything) * F.col("weight"))
    return level.select("source", "source_size", target.alias("target"))


def _digest(key: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 64 - LEVELS * BITS)


def document_sizes(docs: DataFrame) -> DataFrame:
    """Words and hash of each document, stored: ``doc_id``, ``source``, ``size`` and ``digest``."""
    return store(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _digest("doc_id").alias("digest")), "sizes")


def plan_mix(sizes: DataFrame, weights: Sequence[float], share: float, repeats: int) -> DataFrame:
    """What to take from each source: ``source``, ``source_size``, ``target``, ``whole`` and ``edge``.

    Every document is taken ``whole`` times, and those with a hash below
    ``edge`` once more.  The words taken from a source miss its target by at
    most half of the one document at the threshold.
    """
    targets = source_targets(sizes, weights, share, repeats)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = store(targets.withColumn("whole", whole), "targets")

    # The part of the target beyond whole copies of the source, narrowed down to one hash.
    found = targets.select("source", (F.col("target") - F.col("whole") * F.col("source_size")).alias("rest"), F.lit(0).cast("long").alias("prefix"))
    for level in range(1, LEVELS + 1):
        shift = (LEVELS - level) * BITS
        inside = F.col("s.source").eqNullSafe(F.col("f.source")) & (F.shiftright("digest", shift + BITS) == F.col("prefix"))
        bucket = F.shiftright("digest", shift).alias("bucket")
        histogram = sizes.alias("s").join(found.alias("f"), inside).groupBy("f.source", "rest", bucket).agg(F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        ahead = histogram.withColumn("before", upto - F.col("words")).where(F.col("before") <= F.col("rest"))
        last = ahead.groupBy("source").agg(F.max(F.struct("bucket", "rest", "before", "words")).alias("b"))
        found = store(
            last.select("source", (F.col("b.rest") - F.col("b.before")).alias("rest"), F.col("b.bucket").alias("prefix"), F.col("b.words").alias("words")),
            "threshold",
        )
    # The document at the threshold is taken when more than half of it fits.
    edges = found.select("source", (F.col("prefix") + F.when(F.col("rest") * 2 > F.col("words"), 1).otherwise(0)).alias("edge"))
    known = targets.alias("t").join(edges.alias("e"), F.col("t.source").eqNullSafe(F.col("e.source")), "left")
    return store(known.select("t.*", F.coalesce("edge", F.lit(0)).alias("edge")), "mix")


def _times(digest: Column, repeats: int) -> Column:
    return F.least(F.col("whole") + F.when(digest < F.col("edge"), 1).otherwise(0), F.lit(repeats)).cast("int")


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float, repeats: int) -> DataFrame:
    """How often a mix takes each document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``times``.

    ``docs`` has columns ``doc_id``, ``text`` and ``source``; others are
    ignored.  See :func:`source_targets` for the weights and
    :func:`plan_mix` for the choice.  Documents without words are taken like
    others.  The outcome depends on the rows alone, not on their order; rows
    that repeat a doc_id within a source go together.
    """
    sizes = document_sizes(docs)
    plan = plan_mix(sizes, weights, share, repeats)
    joined = sizes.alias("s").join(plan.alias("p"), F.col("s.source").eqNullSafe(F.col("p.source")))
    return joined.select("doc_id", "s.source", "size", "source_size", "target", _times(F.col("digest"), repeats).alias("times"))


def repeat_documents(docs: DataFrame, weights: Sequence[float], share: float, repeats: int) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as :func:`mix_sources` says, with the columns that it has."""
    plan = plan_mix(document_sizes(docs), weights, share, repeats)
    joined = docs.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
    times = _times(_digest("d.doc_id"), repeats)
    return joined.where(times > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1), times))).select("d.*")
