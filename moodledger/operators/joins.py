"""Joins between fills, the daily index and per-account tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The daily index has one row per calendar day (plus rare restatements), so it
# stays small; anything larger than this is joined without a broadcast.
MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it has at most ``max_rows`` rows.

    Beyond the bound the frame is returned unchanged and the planner (with
    adaptive execution) picks a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_sentiment(fills: DataFrame, index: DataFrame, key: str = "date") -> DataFrame:
    """Left-join each fill to every index row of its day.

    A restated index day repeats its fills; a fill with no index row (or no
    date) keeps NULL index columns. Only ``sentiment_epoch``, ``value`` and
    ``classification`` are taken from the index.
    """
    side = index.select(key, "sentiment_epoch", "value", "classification")
    return fills.join(broadcast_if_small(side), key, "left").select(
        *fills.columns, "sentiment_epoch", "value", "classification"
    )


def attach_segments(fills: DataFrame, segments: DataFrame) -> DataFrame:
    """Put each account's three segment labels on its fills (one shuffle join on account).

    The per-account table grows with the data, so it is not broadcast; adaptive
    execution splits the partition of a hot account on the fills side.
    """
    labels = segments.select("account", "leverage_group", "freq_group", "consistency_group")
    return fills.join(labels, "account", "left")


def attach_archetypes(df: DataFrame, names: DataFrame) -> DataFrame:
    """Cluster id to archetype name; ``names`` holds one row per cluster (at most k)."""
    return df.join(F.broadcast(names.select("cluster", "archetype")), "cluster", "left")
