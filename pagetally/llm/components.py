"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetally.session import shared_root


def large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node next to it; edges may repeat."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them; edges point down."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(smallest.select("a", F.col("m").alias("b"))).distinct()


def only_stars(edges: DataFrame) -> bool:
    """Whether every node hangs on one other node at most and none hangs on a node that hangs itself."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("hangs")).union(edges.select("b", F.lit(0)))
    nodes = ends.groupBy("node").agg(F.sum("hangs").alias("above"), F.min("hangs").alias("hangs"))
    return nodes.where("above > 1 or above = 1 and hangs = 0").agg(F.count("*")).first()[0] == 0


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: node, component.

    ``links`` has two columns of integer nodes. Every step groups by node with
    partial aggregation, so a hub's neighbours never meet in one task. Nodes
    without a link to another node do not appear; rows with a null are ignored.
    """
    shared_root(links.sparkSession)
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint()
    # Stars are whole components: the steps never part what a link holds together.
    while not only_stars(edges):
        edges = small_star(large_star(edges)).checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
