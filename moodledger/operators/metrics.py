"""Profit, activity and risk metrics by account, day and market regime.

All functions take enriched fill rows (repeated rows count each time) and
return small aggregate frames. Money sums use ``exact_sum`` so results do not
depend on partitioning. Each aggregate is one ``groupBy`` with partial
(map-side) aggregation, so a hot account or day does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import exact_avg, exact_sum
from ..session import checkpointed
from .segments import segments_from_partials, stat_partials

SEGMENT_KINDS = [("leverage", "leverage_group"), ("frequency", "freq_group"), ("consistency", "consistency_group")]


def _win() -> F.Column:
    return F.coalesce(F.col("closed_pnl") > 0, F.lit(False)).cast("int")


def _win_rate() -> F.Column:
    return F.avg(_win())


def daily_pnl(rows: DataFrame) -> DataFrame:
    """Realized PnL per account and day (fees not deducted)."""
    return (
        rows.where(F.col("account").isNotNull() & F.col("date").isNotNull())
        .groupBy("account", "date")
        .agg(exact_sum("closed_pnl").alias("daily_pnl"))
    )


def win_rate_by_account(rows: DataFrame) -> DataFrame:
    """Share of each account's fills with positive PnL, best first; zero PnL stays in the denominator."""
    return (
        rows.groupBy("account")
        .agg(F.count(F.lit(1)).alias("fills"), _win_rate().alias("win_rate"))
        .orderBy(F.desc("win_rate"), F.asc("account"))
    )


def avg_trade_size(rows: DataFrame) -> DataFrame:
    """Plain mean of ``size_usd`` per account (no absolute value)."""
    return rows.groupBy("account").agg(exact_avg("size_usd").alias("avg_size_usd"))


def fills_per_day(rows: DataFrame) -> DataFrame:
    return rows.groupBy("date").agg(F.count(F.lit(1)).alias("fills"))


def _side_counts() -> list[F.Column]:
    return [
        F.count_if(F.col("side") == "BUY").alias("buy_fills"),
        F.count_if(F.col("side") == "SELL").alias("sell_fills"),
    ]


def _long_short() -> F.Column:
    return (F.col("buy_fills") / (F.col("sell_fills") + 1)).alias("long_short_ratio")


def long_short_ratio(rows: DataFrame) -> DataFrame:
    """Daily exact-``BUY`` and exact-``SELL`` counts and ``buy / (sell + 1)``."""
    return rows.groupBy("date").agg(*_side_counts()).select("date", "buy_fills", "sell_fills", _long_short())


def pnl_by_regime(rows: DataFrame) -> DataFrame:
    """Mean, total and non-null count of fill PnL per regime."""
    return rows.groupBy("classification").agg(
        exact_avg("closed_pnl").alias("mean_pnl"),
        exact_sum("closed_pnl").alias("total_pnl"),
        F.count("closed_pnl").alias("fills"),
    )


def win_rate_by_regime(rows: DataFrame) -> DataFrame:
    return rows.groupBy("classification").agg(_win_rate().alias("win_rate"))


def worst_loss_by_regime(rows: DataFrame) -> DataFrame:
    """Mean and worst single-fill loss per regime; regimes without a losing fill are absent."""
    return (
        rows.where(F.col("closed_pnl") < 0)
        .groupBy("classification")
        .agg(exact_avg("closed_pnl").alias("mean_loss"), F.min("closed_pnl").alias("worst_loss"))
    )


def fill_count_by_regime(rows: DataFrame) -> DataFrame:
    return rows.groupBy("classification").agg(F.count(F.lit(1)).alias("fills"))


def position_size_by_regime(rows: DataFrame) -> DataFrame:
    return rows.groupBy("classification").agg(exact_avg("size_usd").alias("avg_size_usd"))


def side_by_regime(rows: DataFrame) -> DataFrame:
    """Regime x side fill counts, zero-filled over every regime and side present.

    Side values are exact text (``BUY`` and ``buy`` differ), and there may be
    any number of them. Fills are counted once, and the grid comes from the counts.
    """
    counts = checkpointed(rows.groupBy("classification", "side").agg(F.count(F.lit(1)).alias("fills")))
    # An index has a handful of classes.
    regimes = [F.lit(r[0]).cast("string") for r in counts.select("classification").distinct().collect()]
    if not regimes:
        return counts
    grid = counts.select(F.col("side").alias("grid_side")).distinct().withColumn("grid_regime", F.explode(F.array(*regimes)))
    same = grid["grid_side"].eqNullSafe(counts["side"]) & grid["grid_regime"].eqNullSafe(counts["classification"])
    return grid.join(counts, same, "left").select(
        F.col("grid_regime").alias("classification"), F.col("grid_side").alias("side"), F.coalesce("fills", F.lit(0).cast("long")).alias("fills")
    )


def regime_report(rows: DataFrame) -> DataFrame:
    """Activity, PnL, wins, losses, size and side mix per regime in one pass."""
    loss = F.when(F.col("closed_pnl") < 0, F.col("closed_pnl"))
    return rows.groupBy("classification").agg(
        F.count(F.lit(1)).alias("fills"),
        F.count_distinct("date").alias("days"),
        exact_sum("closed_pnl").alias("total_pnl"),
        exact_avg("closed_pnl").alias("mean_pnl"),
        _win_rate().alias("win_rate"),
        exact_avg(loss).alias("mean_loss"),
        F.min(loss).alias("worst_loss"),
        exact_avg("size_usd").alias("avg_size_usd"),
        *_side_counts(),
    )


def daily_market_activity(rows: DataFrame) -> DataFrame:
    """Per day and index row: fills, traders, side mix, long/short ratio and PnL."""
    return rows.groupBy("date", "value", "classification").agg(
        F.count(F.lit(1)).alias("fills"),
        F.count_distinct("account").alias("accounts"),
        *_side_counts(),
        exact_sum("closed_pnl").alias("total_pnl"),
    ).select(
        "date", "value", "classification", "fills", "accounts", "buy_fills", "sell_fills", _long_short(), "total_pnl"
    )


def account_scorecard(rows: DataFrame, segments: DataFrame | None = None) -> DataFrame:
    """One row per account: activity, profit, win rate, size, date span and segment labels.

    Aggregates per account first and joins the (per-account) labels afterwards,
    so no fill row is shuffled for the join. Without ``segments`` they are
    derived from the same per-account aggregate: one pass over the fills.
    """
    stats = checkpointed(rows.groupBy("account").agg(
        F.count(F.lit(1)).alias("fills"),
        F.count_distinct("date").alias("active_days"),
        exact_sum("closed_pnl").alias("total_pnl"),
        _win_rate().alias("win_rate"),
        exact_avg("size_usd").alias("avg_size_usd"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        *stat_partials(),
    ))
    if segments is None:
        segments = segments_from_partials(stats)
    labels = segments.select("account", "leverage_group", "freq_group", "consistency_group")
    cols = ["account", "fills", "active_days", "total_pnl", "win_rate", "avg_size_usd", "first_date", "last_date"]
    return stats.select(*cols).join(labels, "account", "left")


def _labelled_partials(rows: DataFrame, segments: DataFrame | None, by: list[str]) -> DataFrame:
    """Per (account, *by) counts and sums joined to the account's labels, in long form by segment kind.

    Without ``segments`` they are rolled up from these same partials, so the
    fills are scanned once.
    """
    partial = rows.groupBy("account", *by).agg(
        F.count(F.lit(1)).alias("n"),
        exact_sum("closed_pnl").alias("pnl_sum"),
        F.count("closed_pnl").alias("pnl_n"),
        F.sum(_win()).alias("wins"),
        *stat_partials(),
    )
    if segments is None:
        partial = checkpointed(partial)
        segments = segments_from_partials(partial)
    labels = segments.select("account", *[c for _, c in SEGMENT_KINDS])
    joined = partial.join(labels, "account")
    kinds = F.array(*[
        F.struct(F.lit(kind).alias("segment_kind"), F.col(col).alias("segment")) for kind, col in SEGMENT_KINDS
    ])
    return joined.select(*by, "n", "pnl_sum", "pnl_n", "wins", F.explode(kinds).alias("k")).select(
        *by, "k.segment_kind", "k.segment", "n", "pnl_sum", "pnl_n", "wins"
    )


def segment_pnl_by_regime(rows: DataFrame, segments: DataFrame | None = None) -> DataFrame:
    """Fills, mean PnL and win rate per (regime, segment kind, segment label)."""
    long = _labelled_partials(rows, segments, ["classification"])
    return long.groupBy("classification", "segment_kind", "segment").agg(
        F.sum("n").alias("fills"),
        F.try_divide(F.sum("pnl_sum").cast("double"), F.sum("pnl_n").cast("double")).alias("mean_pnl"),
        (F.sum("wins") / F.sum("n")).alias("win_rate"),
    )


def pnl_share_by_segment(rows: DataFrame, segments: DataFrame | None = None) -> DataFrame:
    """Mean fill PnL per segment label and its percentage of its kind's summed means.

    The share is NULL for every label of a kind where a mean is negative or the
    means sum to zero.
    """
    long = _labelled_partials(rows, segments, [])
    means = long.groupBy("segment_kind", "segment").agg(
        F.try_divide(F.sum("pnl_sum").cast("double"), F.sum("pnl_n").cast("double")).alias("mean_pnl")
    )
    kind_totals = means.groupBy("segment_kind").agg(
        F.sum("mean_pnl").alias("kind_sum"), F.min("mean_pnl").alias("kind_min")
    )
    return means.join(kind_totals, "segment_kind").select(
        "segment_kind",
        "segment",
        "mean_pnl",
        F.when(
            (F.col("kind_min") >= 0) & (F.col("kind_sum") != 0), F.lit(100.0) * F.col("mean_pnl") / F.col("kind_sum")
        ).alias("share_pct"),
    )


def net_pnl_by_regime(rows: DataFrame) -> DataFrame:
    """Realized PnL before and after fees per regime (a negative fee is a rebate and adds to net PnL)."""
    net = exact_sum(F.col("closed_pnl") - F.col("fee"))
    return rows.groupBy("classification").agg(
        F.count(F.lit(1)).alias("fills"),
        exact_sum("closed_pnl").alias("gross_pnl"),
        exact_sum("fee").alias("fees"),
        net.alias("net_pnl"),
        F.try_divide(net, F.count(F.lit(1)).cast("double")).alias("mean_net_pnl"),
    )


def account_regime_pnl(rows: DataFrame) -> DataFrame:
    """Fills, total and mean PnL and win rate of each account under each regime."""
    return rows.groupBy("account", "classification").agg(
        F.count(F.lit(1)).alias("fills"),
        exact_sum("closed_pnl").alias("total_pnl"),
        exact_avg("closed_pnl").alias("mean_pnl"),
        _win_rate().alias("win_rate"),
    )
