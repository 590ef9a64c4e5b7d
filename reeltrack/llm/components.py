"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrack.llm.staging import stage


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """The smallest node that each linked node can reach: columns ``node`` and ``component``.

    ``links`` has columns ``a`` and ``b``, integers. Links are redrawn in rounds until every
    component is a star around its smallest node: first each node's larger neighbours are
    linked to the smallest node next to it, then each node's smaller ones. Both steps keep the components, and long
    chains shrink by a constant factor each round. A round groups by node with partial sums only, so a
    node with very many links is no heavier than others. Each round's links are written out.
    """
    one_way = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now, before = stage(one_way.where("a > b").distinct(), "component-links"), None
    for _ in range(max_rounds):
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a > b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b")
                 .unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        now = stage(small, "component-links")
        state = tuple(now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
    else:
        raise RuntimeError(f"components still change after {max_rounds} rounds")
    stars = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
