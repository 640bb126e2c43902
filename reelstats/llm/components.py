"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.joins import join_counted
from reelstats.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """links: columns a and b, in any order, repeats allowed. Returns node and component, the smallest node reachable.

    Alternates two steps until nothing changes: every node passes its smallest neighbour on to its larger neighbours,
    then to its smaller ones. Each pass shortens paths to the smallest node by about half, and no task holds a component
    or all links of a node that has many. Nodes without links to others are not returned. Each step's tables are written
    down, so that plans stay small however many steps it takes.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before, now = None, _signature(edges)
    while now != before:
        before = now
        edges = _to_smaller(_to_larger(edges, now[0]), now[0])
        now = _signature(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _to_larger(edges: DataFrame, total: int) -> DataFrame:
    upward = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    least = edges.unionByName(upward).groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"), F.count("*").alias("size"))
    passed = join_counted(upward, stored(least, "least-neighbours"), "a", 2 * total)
    return stored(passed.select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(), "links")


def _to_smaller(edges: DataFrame, total: int) -> DataFrame:
    least = stored(edges.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("size")), "least-neighbours")
    lower = join_counted(edges, least, "a", total).where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return stored(lower.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "links")
