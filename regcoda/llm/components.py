"""Connected components of a graph of links, as joined tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regcoda.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable id (``component``) of every ``id`` that has a link; ``links`` has columns a and b.

    Every step points the neighbours of each vertex at its smallest neighbour
    (first the larger neighbours, then the smaller ones), until the links form
    stars.  The number of steps grows with the logarithm of the longest path.
    Joins are merge joins, since a broadcast table of every step would stay in
    the driver's memory.
    """
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("v", "w")
        least = both.groupBy("v").agg(F.min("w").alias("m")).select("v", F.least("v", "m").alias("m"))
        large = both.where("w > v").join(least.hint("merge"), "v").select(F.col("w").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least.hint("merge"), "a")
        small = small.select("b", "m").where("b <> m").union(small.select("a", "m")).toDF("a", "b").distinct()
        edges = cut_lineage(small)
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component")).union(
                edges.select("b", F.col("b").alias("c")).distinct())
        before = now
