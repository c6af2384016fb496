"""Connected components of a table of links, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for all nodes of ``links`` (``a``, ``b``) but the smallest.

    Each turn links the larger neighbours of every node, and then the smaller ones, to the smallest node among them, until
    every component is a star around its smallest node. The number of turns grows with the logarithm of the
    longest path; minima are taken before the shuffle, so a node may have any number of links.
    """
    stars = checkpointed(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("_least"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("_least").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("_least"))
        small = (large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("_least").alias("b")),
                                                                 F.struct(F.col("b").alias("a"), F.col("_least").alias("b")))).alias("_l"))
                 .select("_l.*").where("a <> b").distinct())
        new = checkpointed(small)
        changed = new.exceptAll(stars).isEmpty() and stars.exceptAll(new).isEmpty()
        stars = new
        if changed:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
