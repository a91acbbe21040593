"""Connected components of links between numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from encore.llm.files import stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _least(edges: DataFrame) -> DataFrame:
    """The smallest neighbour of each node a. Stored, so that Spark can split a join with a node of very many links."""
    return stored(edges.groupBy("a").agg(F.min("b").alias("least")), "least")


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: node, component.

    Links are pairs of numbers (a, b) in any order. Each round points every node's neighbours at the
    smallest of them, first the larger ones and then the others, so that paths shrink fast; it ends when a
    round changes nothing. Links of equal nodes and links with a null are ignored.
    """
    given = links.where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    edges = stored(given.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state, before = _state(edges), None
    while state[0] and state != before:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Larger neighbours of each node point at the smallest node next to it, or at itself.
        larger = both.where("b > a").join(_least(both), "a")
        large = stored(larger.select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct(), "links")
        # Then each node and its smaller neighbours point at the smallest of those.
        smaller = large.join(_least(large), "a")
        other = F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b"))
        edges = stored(smaller.select(other.alias("a"), F.col("least").alias("b")).distinct(), "links")
        state, before = _state(edges), state
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionAll(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
