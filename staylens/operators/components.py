"""Groups of linked things: connected components of a graph too large for one machine.

Every node points at the smallest node it knows, first from its larger neighbours (large star), then from its
smaller ones (small star).  Both steps keep the groups as they are, and about log(n) rounds turn each into one
star, however long its chains.  A round is a minimum per node and a join, and its edges are written to the
shared work folder, so a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir


def written(rows: DataFrame) -> DataFrame:
    """``rows``, kept in the shared work folder so that they are worked out once."""
    path = work_dir(rows.sparkSession, "links")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _to_smallest(links: DataFrame) -> DataFrame:
    """From links ``(a, b)``: every ``b``, and ``a`` itself, pointed at the smallest of ``a`` and its ``b``."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(smallest.select("a", F.col("m").alias("b"))).where("a <> b").distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """``(node, smallest)``: the smallest node that each linked node reaches, for links ``(a, b)`` of any ordered type.

    Nodes without a link to another node have no row.
    """
    down = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Done when every node has one link, to a node that links no further down.
        down = written(_to_smallest(large))
        inner = down.select(F.col("b").alias("a")).distinct().join(down, "a", "left_semi")
        if inner.isEmpty() and down.groupBy("a").count().where("count > 1").isEmpty():
            return down.select(F.col("a").alias("node"), F.col("b").alias("smallest"))
