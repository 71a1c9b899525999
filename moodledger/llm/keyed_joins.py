"""Joining many rows to one row per key when a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A table of at most this many narrow rows is broadcast whole.
SMALL_ROWS = 50_000

# A key with more than this share of the rows is hot. At most 1 / HOT_SHARE keys can be.
HOT_SHARE = 0.001


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], hot: Column, small_rows: int = SMALL_ROWS) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row per key.

    ``hot`` marks the groups too large for one task; the caller's definition
    must bound their number. They are broadcast, so their rows stay where they
    are, and only the rows of the other groups are shuffled. When ``groups`` has
    no more than ``small_rows`` rows all of it is broadcast. Both frames are
    read more than once and should be stored tables.
    """
    if groups.limit(small_rows + 1).count() <= small_rows:
        return rows.join(F.broadcast(groups), keys)
    large = groups.where(hot)
    others = rows.join(F.broadcast(large.select(keys)), keys, "left_anti")
    return rows.join(F.broadcast(large), keys).unionByName(others.join(groups.where(~hot), keys))
