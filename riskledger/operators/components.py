"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of the links (a, b); component is its smallest node.

    Large and small stars in turn: each node's greater neighbours, then its smaller ones, are
    tied to the smallest node near it, until every component is one star. A node's smallest
    neighbour is a partial aggregate; a hub's links then meet it in a join that Spark splits
    where a partition is too large.
    """
    checkpoint_root(links.sparkSession)
    links = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.distinct().checkpoint()
    while True:
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to"))
        large = both.filter("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("to").alias("b"))
        large = large.filter("a != b").distinct()
        nearest = large.groupBy("a").agg(F.min("b").alias("to"))
        small = large.join(nearest, "a").select(F.col("b").alias("a"), F.col("to").alias("b")).union(nearest)
        following = small.filter("a != b").distinct().checkpoint()
        # Every component is a star once no link's smaller end has a smaller neighbour itself.
        is_star = following.join(following.select(F.col("a").alias("b")), "b", "left_semi").isEmpty() and (
            following.groupBy("a").count().filter("count > 1").isEmpty()
        )
        links = following
        if is_star:
            break
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(links.select("b", "b").distinct())
