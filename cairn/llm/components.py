"""Connected components of an edge table, by repeated hooking of nodes to their smallest neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.shared_tables import written


def components(edges: DataFrame) -> DataFrame:
    """Node and component (the smallest node reachable) for every node of ``edges(a, b)``.

    Each round hangs the larger neighbours of a node below its smallest one, then
    the smaller ones, so that trees flatten to stars; the rows never exceed the
    edges given, and rounds grow with the logarithm of the longest chain. Nodes
    are long integers. Loops and repeated edges change nothing.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    links = written(links, "links")
    while not _are_stars(links):
        both = links.union(links.select("v", "u"))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(smallest, "u").select(F.explode(F.array(
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))).alias("e"))
            .select("e.*").where("u <> v").distinct())
        links = written(small, "links")
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _are_stars(links: DataFrame) -> bool:
    """Whether every node hangs below one other node, which hangs below none."""
    ends = links.select(F.explode(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("below")),
                                          F.struct(F.col("v").alias("node"), F.lit(0).alias("below")))).alias("e"))
    roles = ends.select("e.*").groupBy("node").agg(F.sum("below").alias("below"), F.count("*").alias("n"))
    return roles.where("below > 1 or (below = 1 and n > 1)").isEmpty()
