"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impcast.runtime import cut_lineage


def _pairs(df: DataFrame, a: str, b: str) -> DataFrame:
    return df.select(F.col(a).alias("a"), F.col(b).alias("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for each
    node of ``links`` (``a``, ``b``) but the roots themselves.

    Alternates two steps that point nodes to the smallest node nearby: larger
    neighbours first, then smaller ones. Nodes that all point to one are pairs
    of numbers and never meet in a list, and the number of rounds grows with
    the logarithm of the longest chain.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges = cut_lineage(edges, "links")
    state = None
    while True:
        both = edges.unionByName(_pairs(edges, "b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = _pairs(both.join(lowest, "a").where("b > a"), "b", "low").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        edges = _pairs(small, "a", "low").unionByName(_pairs(small.where("b <> low"), "b", "low")).distinct()
        edges = cut_lineage(edges, "links")
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
