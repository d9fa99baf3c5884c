"""Connected components of links, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm.scratch import Scratch


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """One step: every node's neighbours (the larger ones, or the smaller ones with the
    node itself) are linked to the smallest node among them."""
    near = edges.union(edges.select("b", "a")) if larger else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    linked = near.join(least, "a")
    if larger:
        moved = linked.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    return moved.filter("a <> b").distinct()


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``node`` and ``root``, the smallest node that it reaches, for every linked node but
    the roots. ``links`` has two columns of comparable ids."""
    edges = scratch.write(links.toDF("a", "b").filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        after = scratch.write(_star(_star(edges, larger=True), larger=False))
        # equal numbers of edges and equal sums of their hashes: the stars are final
        before, now = (e.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first() for e in (edges, after))
        edges = after
        if before == now:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
