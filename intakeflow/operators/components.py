"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakeflow.operators.triage import materialize


def _count_and_digest(links: DataFrame) -> tuple[int, int]:
    row = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
    return row[0], row[1]


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link: columns ``node`` and ``component`` (its smallest node).

    ``links`` has columns ``a`` and ``b``; a repeated or reversed link changes
    nothing.  Every pass links each node's neighbours to the smallest of them,
    first its larger and then its smaller ones, until each component is a star
    around its smallest node; the number of passes grows with the logarithm of
    the longest chain.  Links stay in tables throughout.
    """

    def star(rows: DataFrame) -> DataFrame:
        least = rows.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("hub"))
        return rows.join(least, "a")

    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = _count_and_digest(links)
    while seen[0]:
        both = links.union(links.select("b", "a"))
        larger = star(both).where("b > a and b <> hub").select(F.col("b").alias("a"), F.col("hub").alias("b")).distinct()
        smaller = star(larger)
        joined = smaller.where("b <> hub").select(F.col("b").alias("a"), F.col("hub").alias("b"))
        links = materialize(joined.union(smaller.select("a", "hub")).distinct())
        now = _count_and_digest(links)
        if now == seen:
            break
        seen = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
