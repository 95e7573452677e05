"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordcast.llm.tables import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link the larger (or the other) neighbours of every node to its smallest neighbour."""
    pairs = links.select("a", "b")
    if large:
        pairs = pairs.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # In the small star a > b holds for every link, so b are the smaller neighbours.
    least = pairs.groupBy("a").agg(F.min("b").alias("least"))
    least = least.withColumn("least", F.least("a", "least"))
    joined = pairs.join(least, "a")
    if large:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Root per linked node ``(node, root)``: the smallest node of its component.

    ``links`` holds numeric columns ``(a, b)``.  Large and small stars take
    turns until every node is linked to its root alone, which takes about the
    logarithm of the longest chain.  Every step joins on a node with one row
    on one side, so a node with very many links can be split.  Nodes without
    a link to another node are not returned.
    """
    links = stored(links.where("a is not null and b is not null and a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(state) == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
        seen = tuple(state)
        links = stored(_star(_star(links, large=True), large=False), "links")
