"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.corpus import kept


def components(edges: DataFrame) -> DataFrame:
    """(id, component): for every id in the edges (a, b), the smallest id it is connected with.

    Each round links every node to the smallest id near it, first its larger
    neighbours, then its smaller ones, until nothing changes.  The number of
    rounds grows with the logarithm of the longest path.  Minima are combined
    before they are shuffled, so a node with very many neighbours is no hot key.
    """
    edges = kept(edges.select("a", "b").where("a <> b").distinct(), "edges")
    before = None
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = larger.where("a <> b").distinct()  # each edge points from the larger id to the smaller
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        smaller = down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = kept(smaller.where("a <> b").union(least.select("a", "m")).distinct(), "edges")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
