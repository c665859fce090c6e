"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches, as ``node`` and ``component``.

    ``links`` has the columns ``a`` and ``b``. Nodes are tied to ever smaller neighbours, alternately across
    all their links (large star) and across those to smaller nodes (small star), until every component is a
    star around its smallest node. No component's nodes are ever gathered in one place, each round moves at
    most as many rows as there are links, and the number of rounds grows with the logarithm of a component.
    """
    state = saved(links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct())
    mark = None
    while True:
        both = state.union(state.select("near", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("near")).alias("root"))
        large = both.where(F.col("near") > F.col("node")).join(least, "node").select(F.col("near").alias("node"), F.col("root").alias("near")).distinct()
        least = large.groupBy("node").agg(F.min("near").alias("root"))
        small = large.join(least, "node").select(F.explode(F.array("node", "near")).alias("node"), F.col("root").alias("near"))
        state = saved(small.where("node != near").distinct())
        seen = state.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if seen == mark:
            return state.select("node", F.col("near").alias("component"))
        mark = seen
