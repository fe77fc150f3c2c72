"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.documents import stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node that has an edge: ``node`` and ``root``.

    ``edges`` has columns ``a`` and ``b``. Rounds of large and small stars hang every node on its
    smallest neighbour until nothing changes, which takes about as many rounds as the logarithm of
    the largest component. Each round is written to the shared folder. The smallest neighbour is
    found in every task before the shuffle. Where the smallest neighbours are too many to broadcast, all
    edges of one node meet in one task.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a > b").distinct(), "edges")
    before = None
    while (now := _state(edges)) != before and now[0]:
        before = now
        # Large star: every larger neighbour of a node moves to the node's smallest neighbour.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = stored(large.distinct(), "large-stars")
        # Small star: every smaller neighbour moves there too.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(small.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "small-stars")
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
