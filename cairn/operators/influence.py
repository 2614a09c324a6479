"""Influence scores of the nodes of many separate networks, from who refers to whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FOLLOW = 0.85  # chance to follow a reference rather than to start anew at any node
CHECK_EVERY = 4


def influence(spark: SparkSession, nodes: DataFrame, links: DataFrame, work: str, change: float = 1e-8) -> DataFrame:
    """PageRank of every node within its network; the scores of a network add up to 1.

    ``nodes`` has network and node, ``links`` network, source and target, all without repeats or nulls.

    A node's score is what its referrers pass on to it, plus an even part that is the same for the whole network:
    whatever is missing from a total of 1, which covers nodes that refer to none. Such nodes pass nothing on, so the
    passes only move scores along links between nodes that refer to others; the rest get theirs once, at the end.
    Scores are written in each pass, below ``work``, and a lost executor repeats one pass. Passes end when no score
    moves by more than ``change`` times the mean score of its network.
    """
    links.groupBy("network", F.col("source").alias("node")).agg((FOLLOW / F.count("*")).alias("part")).write.parquet(
        f"{work}/senders")
    nodes.groupBy("network").agg(F.count("*").alias("size")).write.parquet(f"{work}/sizes")
    senders, sizes = spark.read.parquet(f"{work}/senders"), spark.read.parquet(f"{work}/sizes")
    links.join(senders.withColumnRenamed("node", "target"), ["network", "target"], "left_semi").write.parquet(
        f"{work}/inner_links")
    inner = spark.read.parquet(f"{work}/inner_links")

    def next_scores(receivers: DataFrame, over: DataFrame, scores: DataFrame, name: str) -> DataFrame:
        """``receivers`` with the size of their network and the score that ``scores`` give them over some links."""
        totals = scores.groupBy("network").agg((FOLLOW * F.sum("score")).alias("total"))
        # Written, so that its size is known and a few networks are not joined by a shuffle of all their nodes.
        sizes.join(totals, "network", "left").select(
            "network", "size", ((1 - F.coalesce("total", F.lit(0.0))) / F.col("size")).alias("even")).coalesce(
            1).write.parquet(f"{work}/even-{name}")
        sent = scores.select("network", F.col("node").alias("source"), (F.col("score") * F.col("part")).alias("sent"))
        passed = over.join(sent, ["network", "source"]).groupBy("network", F.col("target").alias("node")).agg(
            F.sum("sent").alias("passed"))
        return receivers.join(passed, ["network", "node"], "left").join(
            spark.read.parquet(f"{work}/even-{name}"), "network").withColumn(
            "score", F.coalesce("passed", F.lit(0.0)) + F.col("even"))

    scores, passes = senders.join(sizes, "network").select("network", "node", "part", (1 / F.col("size")).alias("score")), 0
    while True:
        passes += 1
        moved = next_scores(scores.withColumnRenamed("score", "old"), inner, scores, str(passes))
        moved.select("network", "node", "part", "score", (F.abs(F.col("score") - F.col("old")) * F.col("size")).alias(
            "moved")).write.parquet(f"{work}/pass-{passes}")
        scores = spark.read.parquet(f"{work}/pass-{passes}")
        if passes % CHECK_EVERY == 0:
            largest = scores.agg(F.max("moved")).first()[0]
            if largest is None or largest <= change:
                break
    return next_scores(nodes, links, scores, "last").select("network", "node", "score")
