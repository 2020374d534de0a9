"""Connected components of a graph too large for one machine.

The edge table is contracted round by round: every node points at the smallest
node it knows, first from its larger neighbours (large star), then from its
smaller ones (small star).  Both steps keep the components as they are and turn
each into one star in about log(n) rounds.  Every round is a minimum per node
and one join, so a hub with a third of all edges costs a partial aggregate; the
edge table is staged each round, so a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import staged


def _large_star(edges: DataFrame) -> DataFrame:
    """Each neighbour above a node points at the smallest of that node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours point at the smallest of them (edges lead downwards)."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return (moved.unionByName(least.select("a", F.col("m").alias("b")))
            .where("a <> b").distinct())


def _state(edges: DataFrame) -> tuple:
    """A summary that is equal for equal edge tables: their size and two sums of hashes."""
    return tuple(edges.agg(
        F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")),
        F.sum(F.hash("b", "a").cast("long"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the undirected graph with edges ``(a long, b long)``.

    Returns ``(node, component)``, where ``component`` is the smallest node that can
    be reached, for every node with an edge to another node.  Loops, repeated edges
    and either direction are fine; edges with a null end are ignored.
    """
    edges = staged(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = _state(edges)
    while before[0]:
        edges = staged(_small_star(_large_star(edges)), "edges")
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
