"""Connected components of a large graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tessera.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Each pass links every node to the smallest node in its neighbourhood,
    first upwards and then downwards, until only stars are left.  Passes
    grow with the logarithm of the longest path.  The links of a node are
    never gathered: a hub with very many neighbours is only aggregated and
    joined.  Self-links are allowed; null ends are ignored.
    """
    links = stored(edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                   .where("a is not null and b is not null and high <> low").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low") % 2**40)).first()
        if state == before:
            break
        before = state
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            links.select("low", "high"))
        smallest = both.groupBy("node").agg(F.min("other").alias("least"))
        up = (both.where("other > node").join(smallest, "node")
              .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))).distinct()
        least = up.groupBy("high").agg(F.min("low").alias("least"))
        down = up.join(least, "high")
        links = stored(down.select(F.col("low").alias("high"), F.col("least").alias("low")).where("high <> low")
                       .union(least.select("high", "least")).distinct(), "links")
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        links.select("low", "low")).distinct()
