"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodledger.llm.keyed_joins import HOT_SHARE, join_groups
from moodledger.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the undirected ``edges`` (``a``, ``b``).

    Every round links the larger neighbours of each node to its smallest
    neighbour, then the smaller ones, until each node points at the smallest of
    its component. Rounds grow with the logarithm of the graph, and no node's
    neighbours are gathered in one task.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    current = scratch.store(pairs.distinct(), f"{name}-0")
    step = 0
    while not _settled(current):
        step += 1
        both = current.unionByName(current.select(F.col("low").alias("high"), F.col("high").alias("low")))
        larger = _to_smallest(both, scratch, f"{name}-{step}-all").where("low > high").select(F.col("low").alias("high"), "smallest")
        larger = scratch.store(larger.withColumnRenamed("smallest", "low").distinct(), f"{name}-{step}-larger")
        smaller = _to_smallest(larger, scratch, f"{name}-{step}-smaller")
        linked = smaller.select("high", "smallest").unionByName(smaller.select(F.col("low").alias("high"), "smallest"))
        linked = linked.where("high <> smallest").select("high", F.col("smallest").alias("low")).distinct()
        current = scratch.store(linked, f"{name}-{step}")
        scratch.drop(f"{name}-{step - 1}", f"{name}-{step}-larger", f"{name}-{step}-all", f"{name}-{step}-smaller")
    members = current.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return members.unionByName(members.select(F.col("component").alias("node"), "component").distinct())


def _to_smallest(pairs: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Add the smallest node among ``high`` and all its ``low`` partners to every pair."""
    smallest = pairs.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("smallest"), F.count("*").alias("n"))
    return join_groups(pairs, scratch.store(smallest, name), ["high"], F.col("n") > HOT_SHARE * pairs.count())


def _settled(pairs: DataFrame) -> bool:
    """Whether every node has one smaller neighbour or only larger ones."""
    ends = pairs.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        pairs.select(F.col("low").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    return ends.groupBy("node").agg((F.sum("up") + F.max("down")).alias("roles")).where("roles > 1").isEmpty()
