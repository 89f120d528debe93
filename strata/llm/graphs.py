"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """For links `(a, b)` return `(node, component)`: the smallest node that each node
    reaches. Nodes without links to others don't appear.

    Every pass links the neighbours of a node that are larger than it to its smallest
    neighbour, then the smaller ones likewise. That keeps the components, roughly halves
    their depth, and ends in stars around the smallest nodes."""

    def stars(links: DataFrame, larger: bool) -> DataFrame:
        """Attach each node's larger (or its smaller) neighbours to the smallest one."""
        if larger:
            near = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        else:
            near = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = near.groupBy("a").agg(F.min("b").alias("least"))
        joined = near.join(least.select(F.col("a").alias("node"), F.least("node", "least").alias("least")), F.col("a") == F.col("node"))
        if larger:
            out = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            out = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
                least.select("a", F.col("least").alias("b"))
            )
        return out.where("a <> b").distinct()

    links = links.select("a", "b").where("a <> b").distinct()
    while True:
        links = stored(stars(stars(links, True), False), "links")
        # done when every node has one link, to a node without a smaller neighbour
        chained = links.join(links.select(F.col("a").alias("b")).distinct(), "b", "left_semi")
        if chained.isEmpty() and links.groupBy("a").count().where("count > 1").isEmpty():
            break
    leaves = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    return leaves.unionByName(leaves.select(F.col("component").alias("node"), "component").distinct())
