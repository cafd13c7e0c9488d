"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.session import checkpoint_root


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(id, component): each linked id with the smallest id it can reach.

    Links are rehung in alternating star steps until every node hangs directly
    from the smallest of its component; the number of steps grows with the
    logarithm of the longest chain. Each step aggregates before it joins, and
    its links are checkpointed to the shared folder. Links with a null end
    and links from an id to itself are ignored.
    """
    checkpoint_root(links.sparkSession)
    ends = [F.col(left).alias("u"), F.col(right).alias("v")]
    edges = links.select(F.greatest(*ends).alias("u"), F.least(*ends).alias("v"), (ends[0] != ends[1]).alias("_two"))
    edges = edges.where("_two").select("u", "v").distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        # Neighbours above a node move to the smallest node around it. Dealing the
        # minima anew leaves the join free to split a node with very many links ...
        up = both.where("v > u").join(least.hint("rebalance"), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # ... then each node and all below it move to the smallest below it.
        low = up.groupBy("u").agg(F.min("v").alias("m"))
        down = up.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = down.union(low.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("v").alias("id")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        roots.select("id", F.col("id").alias("component")))
