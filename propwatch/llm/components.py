"""Connected components of a graph that lives in Spark tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propwatch.llm.common import written


def summary(edges: DataFrame) -> tuple:
    """Number of edges and the sum of their hashes: equal for equal sets of edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` (its smallest node) for every node of ``links`` (columns ``a``, ``b``, long).

    Alternates two steps until nothing changes: every node's larger neighbours move to its smallest
    neighbour, then its smaller ones do. Both keep the components, and the number of rounds grows with the
    logarithm of the longest chain. Each round is written, so a lost executor repeats one round at most."""
    edges = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "components-links")
    seen = summary(edges)
    while seen[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a != b").distinct())
        large = written(large, "components-large")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                                                F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
                                              .alias("x")).select("x.a", "x.b").where("a != b").distinct()
        moved = written(moved, "components-small")
        edges, before, seen = moved, seen, summary(moved)
        if seen == before:
            break
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(edges.select(F.col("b"), F.col("b")).distinct())
