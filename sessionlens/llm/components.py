"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for links (``a``, ``b``).

    Each round hooks every node's neighbours to the smallest node it knows, once
    for larger neighbours and once for smaller ones, until only stars are left:
    a number of rounds that grows with the logarithm of the longest chain.  Every
    round is a grouped minimum and a join, and is written to the shared
    folder.  No links give no rows.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = stored(edges, "links")
    mark = lambda e: tuple(e.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
    before, now = None, mark(edges)
    while now != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("low"))
        hooked = edges.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        edges = stored(hooked.unionByName(least.select("a", F.col("low").alias("b"))).distinct(), "links")
        before, now = now, mark(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
