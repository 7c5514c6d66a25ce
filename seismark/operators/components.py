"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismark.plans.workspace import settle


def components(links: DataFrame) -> DataFrame:
    """Every node of ``links (a, b)`` with the smallest node it can reach.

    Returns ``(node, component)``. Alternates two steps that turn any graph
    into stars around each component's smallest node: first every node hands
    its smallest neighbour to its larger ones, then to its smaller ones. The
    number of rounds grows with the logarithm of the longest path, and no step
    needs the neighbours of a node in one place: minima are aggregated before
    the shuffle. Links of a node with itself and null links are ignored.
    """
    edges = settle(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        edges = settle(_to_smaller(_to_larger(edges)))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )


def _to_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    larger = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    return larger.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _to_smaller(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    handed = edges.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return handed.union(smallest).distinct()
