"""Keeping the account-day table up to date when exports are merged into the fills.

A merge changes the account-days of the exported fills and of the rows that
they replace. Only those are aggregated again, and only their accounts get
their next-day values anew; all other account-days stay as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import checkpointed
from .cleaning import with_fill_times
from .enrich import kept_fills
from .features import daily_measures, with_next_day
from .joins import broadcast_if_small
from .merge import export_winners

# Say where a row comes from; a merge leaves one of them NULL in every row.
ORIGIN = ("received_at", "source_file")


def build_account_days(fills: DataFrame, index: DataFrame) -> DataFrame:
    """All account-days of ``fills`` with next-day values, as ``refresh_account_days`` takes them."""
    return with_next_day(daily_measures(kept_fills(fills, index, optional=ORIGIN)))


def merged_days(fills: DataFrame, export_rows: DataFrame) -> DataFrame:
    """``account`` and ``date`` of all account-days that merging ``export_rows`` into ``fills`` can change."""
    winners = checkpointed(export_winners(export_rows).select("trade_id", "account", "timestamp_ist"))
    replaced = fills.join(broadcast_if_small(winners.select("trade_id")), "trade_id", "left_semi")
    rows = winners.select("account", "timestamp_ist").unionByName(replaced.select("account", "timestamp_ist"))
    return with_fill_times(rows).select("account", "date").na.drop().distinct()


def refresh_account_days(days: DataFrame, merged: DataFrame, index: DataFrame, changed: DataFrame) -> DataFrame:
    """The account-days of ``merged``, from those before the merge and the ``changed`` ones.

    Equal to ``build_account_days(merged, index)``. A changed account-day
    without fills left goes. The fills of other accounts are neither joined nor
    shuffled.
    """
    changed = checkpointed(changed)
    keys, accounts = broadcast_if_small(changed), broadcast_if_small(changed.select("account").distinct())
    fills = kept_fills(merged.join(accounts, "account", "left_semi"), index, optional=ORIGIN)
    again = daily_measures(fills.join(keys, ["account", "date"], "left_semi"))
    stored = days.drop("next_day_realized_pnl", "next_day_trades")
    same = stored.join(accounts, "account", "left_semi").join(keys, ["account", "date"], "left_anti")
    return days.join(accounts, "account", "left_anti").unionByName(with_next_day(same.unionByName(again)))
