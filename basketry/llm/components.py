"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node can reach.

    ``links`` has columns a and b, in any order and repeated as they may be.
    Returns ``node`` and ``component`` for every node with a link to another.
    Each round points every node at its smallest neighbour's smallest neighbour
    and draws the nodes that got the same one together, until no link is left.
    """
    pairs = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b").distinct())
    result = None
    while result is None or not pairs.isEmpty():
        both = pairs.union(pairs.select("b", "a"))
        lowest = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("to")))
        beyond = lowest.select(F.col("node").alias("to"), F.col("to").alias("component"))
        step = stored(lowest.join(beyond, "to").select("node", "component"))
        if result is None:
            result = step
        else:
            later = step.select(F.col("node").alias("component"), F.col("component").alias("_later"))
            result = result.join(later, "component", "left").select("node", F.coalesce("_later", "component").alias("component"))
        ends = [step.select(F.col("node").alias(c), F.col("component").alias(f"_{c}")) for c in "ab"]
        drawn = pairs.join(ends[0], "a").join(ends[1], "b").filter("_a != _b")
        pairs = stored(drawn.select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).distinct())
    return result
