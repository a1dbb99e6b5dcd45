"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.lineage import materialize


def _towards_least(edges: DataFrame) -> DataFrame:
    """Point the larger neighbours of every node, and the node itself, to its least neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("least", "a"))
    return (
        both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    )


def _parents_towards_least(edges: DataFrame) -> DataFrame:
    """``a > b`` in every edge: join each node and its other parents to its least parent."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    others = edges.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return least.withColumnRenamed("least", "b").unionByName(others).distinct()


def components(edges: DataFrame) -> DataFrame:
    """The least node (``component``) that every node of ``edges`` (a, b) is connected to.

    Alternates two steps that replace edges by edges to smaller nodes and keep
    what is connected, until every node points at the least of its component;
    the number of rounds grows with the logarithm of the graph's size. Groups
    are only ever reduced to a minimum before they are joined, so a node with
    very many neighbours is no task of its own. The edges are written after
    every round, which keeps lost executors from repeating earlier rounds.
    Edges from a node to itself are ignored. The least nodes are not listed.
    """
    edges = materialize(
        edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        found = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = found
        edges = materialize(_parents_towards_least(_towards_least(edges)))
