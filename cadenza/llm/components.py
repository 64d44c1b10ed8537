"""Connected components of a graph that lives in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.session import checkpointed


def _is_settled(edges: DataFrame) -> bool:
    """Whether every node is tied to one other node alone, and that one to none."""
    ties = edges.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(edges.select("b", F.lit(0), F.lit(1)))
    return ties.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 and up > 0").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked ``id`` can reach, as ``component``; ``links`` has the long columns ``a`` and ``b``.

    Alternates two steps until nothing changes: every node first ties its larger neighbours, then itself and its smaller
    ones, to the smallest it knows.  Paths shrink by half or more in each round, so rounds grow with the logarithm of
    the longest path.  Only minima are gathered per node, never neighbour lists.
    Null ids and links from a node to itself are ignored; ids without a link do not appear.
    """
    edges = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    while not _is_settled(edges):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
        tied = larger.join(larger.groupBy("a").agg(F.min("b").alias("least")), "a")
        edges = checkpointed(
            tied.select(F.col("b").alias("a"), F.col("least").alias("b")).union(tied.select("a", F.col("least").alias("b"))).where("a != b").distinct()
        )
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
