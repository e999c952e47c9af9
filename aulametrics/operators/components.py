"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulametrics.session import settle


def _fingerprint(links: DataFrame) -> tuple:
    """Equal for equal sets of links: their number, and two sums of hashes."""
    hashes = [F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))]
    return tuple(links.agg(F.count("*"), *hashes).first())


def components(links: DataFrame) -> DataFrame:
    """(``key``, ``class``) for every end of the links (``a``, ``b``); ``class`` is
    the smallest key that can be reached.

    Alternates large-star and small-star steps: every node's larger neighbours,
    then its smaller ones, are linked to the smallest key around it. Paths
    shorten by a factor each time, so a few rounds settle any graph. No step
    holds a node's neighbours in memory or makes more links than it was given.
    """
    edges = settle(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before, after = None, _fingerprint(edges)
    while after != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = settle(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")), "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        edges = settle(small.distinct(), "links")
        before, after = after, _fingerprint(edges)
    ends = edges.select(F.col("a").alias("key"), F.col("b").alias("class"))
    return ends.unionByName(edges.select(F.col("b").alias("key"), F.col("b").alias("class")).distinct())
