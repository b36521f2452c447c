"""Connected components of a distributed edge table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.session import materialize


def _star(edges: DataFrame) -> DataFrame:
    """Link each node's listed neighbours, and the node, to the least of them. The least comes from a combinable aggregate."""
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return edges.join(least, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """For links (``a``, ``b``): each node and the least node of its component, as (``node``, ``root``).

    Nodes are long integers. Every step works on edges only, never on a whole
    component, and is written to the shared folder. The steps end when the edges
    form stars around the least nodes.
    """
    stars = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    done = False
    while not done:
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _star(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
        small = _star(large.distinct())
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).union(small.select("u", F.col("m").alias("v")))
        stars = materialize(small.where("u <> v").distinct(), "components")
        # Done once every node has one edge and no center has any.
        ends = stars.select("u").union(stars.select("v").distinct())
        done = ends.groupBy("u").count().where("count > 1").isEmpty()
    roots = stars.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.union(roots.select(F.col("root").alias("node"), "root").distinct())
