"""Connected components of links that never leave the executors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from sitepulse.llm.storage import stored, temporary


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has columns ``a`` and ``b``, in either order, repeats allowed. The
    result has ``node`` and ``component`` for every node of a link between two
    different nodes. Alternating star contraction: every round hangs each
    node's larger neighbours, then its smaller ones, on its smallest
    neighbour. Both steps sort each node's links, two numbers each, and pass over
    them once without holding them. The number of rounds grows with the logarithm
    of the longest chain."""
    with temporary(links.sparkSession) as keep:
        edges = _stars(links, keep)
        return stored(edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
            edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()), "components")


def _stars(links: DataFrame, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Links from every node to the smallest one that it can reach."""
    edges = links.select("a", "b").where("a <> b")
    # A node's neighbours in ascending order: the first one is the smallest.
    lowest = F.first("b").over(Window.partitionBy("a").orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = None
    while True:
        both = edges.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        # Larger neighbours of a node hang on the smallest node next to it.
        large = (both.withColumn("low", F.least("a", lowest)).where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")))
        # Smaller neighbours, and the node itself, do the same.
        small = (large.withColumn("low", lowest)
                 .select(F.inline(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))))
        seen = Observation()
        edges = keep(small.where("a <> b").distinct().observe(
            seen, F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")), "links")
        now = seen.get
        if now == before:
            return edges
        before = now
