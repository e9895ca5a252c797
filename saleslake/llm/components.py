"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from saleslake.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``node``, ``component`` (its smallest node) for every node of ``links`` (a, b).

    Each round gives a node the smallest component among its own and its
    neighbours', then that component's own; a written table per round keeps
    the plan short.  Rounds grow with the logarithm of the longest chain.
    """
    both = scratch.save(links.select("a", "b").union(links.select("b", "a")).distinct(), f"{name}-links")
    labels = scratch.save(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("component")), f"{name}-0")
    step = 0
    while True:
        of = labels.select(F.col("node").alias("b"), F.col("component").alias("near"))
        nearest = both.join(of, "b").groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near"))
        moved = labels.join(nearest, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("next"))
        target = labels.select(F.col("node").alias("next"), F.col("component").alias("beyond"))
        jumped = moved.join(target, "next").select("node", F.least("next", "beyond").alias("component"), "old")
        step += 1
        latest = scratch.save(jumped, f"{name}-{step}")
        scratch.drop(f"{name}-{step - 1}")
        labels = latest.drop("old")
        if latest.where("component <> old").isEmpty():
            return labels
