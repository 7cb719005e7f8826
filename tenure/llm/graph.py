"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenure.llm.store import written


def components(links: DataFrame) -> DataFrame:
    """id and component (smallest id reachable) of every node of `links` (a, b), by alternating stars.

    Each round links neighbours to the smallest node nearby; paths shorten geometrically.
    Minima are combined before the shuffle, so a node with very many links is no hot group.
    """
    edges = links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).where("hi > lo").distinct()
    edges = written(edges, "links")
    while True:
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(edges.select("lo", "hi"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        # Larger neighbours of each node move to the smallest node that it knows.
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        nearest = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(nearest, "hi").select(F.when(F.col("lo") == F.col("m"), F.col("hi")).otherwise(F.col("lo")).alias("hi"), F.col("m").alias("lo"))
        following = written(small.distinct(), "links")
        if following.exceptAll(edges).isEmpty() and edges.exceptAll(following).isEmpty():
            break
        edges = following
    roots = edges.select(F.col("lo").alias("id")).distinct()
    return edges.groupBy(F.col("hi").alias("id")).agg(F.min("lo").alias("component")).union(roots.select("id", "id"))
