"""Account-day features, next-day targets, time split and per-account behaviour features.

The fill-level work is one ``groupBy(account, date)``; every window then runs
over account-days, so a window partition holds at most one row per active day
of one account, however many fills a hot account makes.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.numbers import exact_avg, exact_sum, safe_ratio
from ..functions.stats import quantiles
from ..session import checkpointed
from .segments import segments_from_partials, stat_partials, stats_from_partials

# The twelve numeric model features, in order.
NUMERIC_FEATURES = [
    "trades_count", "unique_coins", "total_volume_usd", "avg_trade_size_usd", "realized_pnl", "mean_trade_pnl",
    "total_fees", "mean_leverage_proxy", "max_leverage_proxy", "win_rate", "fear_greed_value", "buy_ratio",
]
# The four categorical model features, in order.
CATEGORY_FEATURES = ["market_regime", "leverage_bucket", "frequency_bucket", "consistency_bucket"]
# The ten per-account behaviour features used for clustering, in order.
ACCOUNT_FEATURES = [
    "active_days", "avg_daily_trades", "avg_daily_volume", "avg_daily_pnl", "pnl_volatility", "avg_win_rate",
    "avg_leverage", "avg_coin_diversity", "avg_buy_ratio", "avg_fear_greed",
]
BUCKETS = ["Loss", "Neutral", "Profit"]
DEFAULT_BUCKET_QUANTILES = (0.33, 0.67)
TARGET = "profitability_bucket"


def _by_account() -> Window:
    return Window.partitionBy("account").orderBy("date")


# Segment labels on fills, and the account-day column that holds the most frequent one.
LABEL_BUCKETS = {"leverage_group": "leverage_bucket", "freq_group": "frequency_bucket", "consistency_group": "consistency_bucket"}


def daily_measures(rows: DataFrame) -> DataFrame:
    """The account-day aggregates of enriched fills (one ``groupBy``; side compared upper-cased).

    Fills that carry segment labels give their days the most frequent ones.
    """
    labels = LABEL_BUCKETS if set(LABEL_BUCKETS) <= set(rows.columns) else {}
    win = F.col("win_num") if "win_num" in rows.columns else F.coalesce(F.col("win").cast("int"), F.lit(0))
    return rows.groupBy("account", "date").agg(
        F.count("trade_id").alias("trades_count"),
        F.count_distinct("coin").alias("unique_coins"),
        F.coalesce(exact_sum(F.abs("size_usd")), F.lit(0.0)).alias("total_volume_usd"),
        exact_avg(F.abs("size_usd")).alias("avg_trade_size_usd"),
        F.coalesce(exact_sum("closed_pnl"), F.lit(0.0)).alias("realized_pnl"),
        exact_avg("closed_pnl").alias("mean_trade_pnl"),
        F.coalesce(exact_sum("fee"), F.lit(0.0)).alias("total_fees"),
        exact_avg("leverage_proxy").alias("mean_leverage_proxy"),
        F.max("leverage_proxy").alias("max_leverage_proxy"),
        F.avg(win).alias("win_rate"),
        F.avg("value").alias("fear_greed_value"),
        F.count_if(F.upper("side") == "BUY").alias("buy_count"),
        F.coalesce(F.mode("classification", True), F.lit("Unknown")).alias("market_regime"),
        *[F.coalesce(F.mode(c, True), F.lit("Unknown")).alias(bucket) for c, bucket in labels.items()],
        # Partials from which the per-account segment statistics roll up.
        *stat_partials(),
    ).withColumns({
        "sell_count": F.col("trades_count") - F.col("buy_count"),
        "buy_ratio": F.when(F.col("trades_count") == 0, F.lit(0.0)).otherwise(
            safe_ratio(F.col("buy_count"), F.col("trades_count"))
        ),
    })


def with_account_buckets(daily: DataFrame, segments: DataFrame) -> DataFrame:
    """Modal segment labels of each account-day.

    Labels are constant per account, so the mode over a day's fills is the
    account's label; it is joined per account instead of carried on every fill.
    """
    labels = segments.select(
        "account",
        F.col("leverage_group").alias("leverage_bucket"),
        F.col("freq_group").alias("frequency_bucket"),
        F.col("consistency_group").alias("consistency_bucket"),
    )
    return daily.join(labels, "account", "left").na.fill("Unknown", ["leverage_bucket", "frequency_bucket", "consistency_bucket"])


def with_next_day(daily: DataFrame) -> DataFrame:
    """PnL and trade count of the account's next active day (any gap), NULL on its last."""
    w = _by_account()
    return daily.withColumns({
        "next_day_realized_pnl": F.lead("realized_pnl").over(w),
        "next_day_trades": F.lead("trades_count").over(w),
    })


def bucket_expr(value: F.Column, low: F.Column, high: F.Column) -> F.Column:
    """``<= low``: Loss; ``<= high``: Neutral; otherwise Profit; NULL stays NULL."""
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(value <= low, "Loss")
        .when(value <= high, "Neutral")
        .otherwise("Profit")
    )


def profitability_thresholds(daily: DataFrame, q=DEFAULT_BUCKET_QUANTILES, method: str = "exact") -> tuple[float, float]:
    """Quantiles of ``next_day_realized_pnl`` used as bucket edges; fails if no row has a next day."""
    qs = quantiles(daily, ["next_day_realized_pnl"], list(q), method=method)["next_day_realized_pnl"]
    if qs[0] is None:
        raise ValueError("no account-day has a next active day; cannot build profitability buckets")
    return float(qs[0]), float(qs[1])


def with_profitability_bucket(
    daily: DataFrame, q=DEFAULT_BUCKET_QUANTILES, thresholds: tuple[float, float] | None = None, method: str = "exact"
) -> DataFrame:
    """Add the two thresholds and the Loss/Neutral/Profit target.

    The thresholds are taken over all account-days, before any train/test
    split, so they see the later days too; pass ``thresholds`` to fix them.
    """
    low, high = thresholds if thresholds is not None else profitability_thresholds(daily, q, method)
    return daily.withColumns({
        TARGET: bucket_expr(F.col("next_day_realized_pnl"), F.lit(low), F.lit(high)),
        "bucket_low_threshold": F.lit(low).cast("double"),
        "bucket_high_threshold": F.lit(high).cast("double"),
    })


DAILY_COLUMNS = [
    "account", "date", "trades_count", "unique_coins", "total_volume_usd", "avg_trade_size_usd", "realized_pnl",
    "mean_trade_pnl", "total_fees", "mean_leverage_proxy", "max_leverage_proxy", "win_rate", "fear_greed_value",
    "buy_count", "sell_count", "buy_ratio", "market_regime", "leverage_bucket", "frequency_bucket",
    "consistency_bucket", "next_day_realized_pnl", "next_day_trades", TARGET, "bucket_low_threshold",
    "bucket_high_threshold",
]


def account_stats_from_days(days: DataFrame) -> DataFrame:
    """Per-account segment statistics rolled up from the account-day partials."""
    return stats_from_partials(days)


def account_day_features(rows: DataFrame, segments: DataFrame | None = None, method: str = "exact") -> DataFrame:
    """One checkpointed row per account and active day, with the next-day target.

    Segment labels come from the fills if they carry them, or else from
    ``segments``. Without either the account segments are computed from the same
    account-day aggregate, so the fills are read once.
    """
    days = checkpointed(daily_measures(rows))
    if "leverage_bucket" not in days.columns:
        days = with_account_buckets(days, segments if segments is not None else segments_from_partials(days, method=method))
    daily = checkpointed(with_next_day(days))
    return with_profitability_bucket(daily, method=method).select(*DAILY_COLUMNS)


def labelled(daily: DataFrame) -> DataFrame:
    return daily.where(F.col(TARGET).isNotNull())


def split_cutoff(labelled_rows: DataFrame, fraction: float = 0.8):
    """Cutoff date of the time split (train is ``date <= cutoff``).

    The floor of the exact ``fraction`` quantile of day numbers, each row
    weighing one. If that leaves one side empty, the cutoff is the m-th
    smallest distinct date, ``m = max(1, floor(fraction * d))``; fails when
    the test side is still empty.
    """
    days = labelled_rows.select(F.unix_date("date").alias("day"))
    q = quantiles(days, ["day"], [fraction])["day"][0]
    if q is None:
        raise ValueError("no labelled rows to split")
    cutoff_day = math.floor(q)
    counts = days.agg(
        F.count_if(F.col("day") <= cutoff_day).alias("train"), F.count_if(F.col("day") > cutoff_day).alias("test")
    ).collect()[0]
    if counts["train"] == 0 or counts["test"] == 0:
        distinct_days = days.distinct()
        d = distinct_days.count()
        m = max(1, math.floor(fraction * d))
        w = Window.orderBy("day")  # distinct dates only: bounded by the calendar
        cutoff_day = distinct_days.withColumn("i", F.row_number().over(w)).where(F.col("i") == m).collect()[0]["day"]
        test = days.where(F.col("day") > cutoff_day).limit(1).count()
        if test == 0:
            raise ValueError("time split leaves no test rows")
    return dt.date(1970, 1, 1) + dt.timedelta(days=int(cutoff_day))


def time_split(labelled_rows: DataFrame, fraction: float = 0.8):
    """``(train, test, cutoff_date)``."""
    cutoff = split_cutoff(labelled_rows, fraction)
    train = labelled_rows.where(F.col("date") <= F.lit(cutoff))
    test = labelled_rows.where(F.col("date") > F.lit(cutoff))
    return train, test, cutoff


def split_summary(labelled_rows: DataFrame, cutoff) -> DataFrame:
    """One row: cutoff date, train rows and test rows."""
    c = F.lit(cutoff)
    return labelled_rows.agg(
        F.count_if(F.col("date") <= c).alias("train_rows"), F.count_if(F.col("date") > c).alias("test_rows")
    ).select(c.alias("split_date"), "train_rows", "test_rows")


def latest_per_account(daily: DataFrame, cols=("realized_pnl", "trades_count")) -> DataFrame:
    """Each account's row with the latest date (an aggregate, no window)."""
    cols = list(cols)
    return daily.groupBy("account").agg(
        F.max_by(F.struct("date", *cols), "date").alias("r")
    ).select("account", "r.*")


def account_features(rows: DataFrame) -> DataFrame:
    """Ten behaviour features per account over its account-days; every day weighs the same.

    Missing results (such as the spread of a one-day account) become 0.
    """
    return rows.groupBy("account").agg(
        F.count_distinct("date").alias("active_days"),
        exact_avg("trades_count").alias("avg_daily_trades"),
        exact_avg("total_volume_usd").alias("avg_daily_volume"),
        exact_avg("realized_pnl").alias("avg_daily_pnl"),
        F.stddev_samp("realized_pnl").alias("pnl_volatility"),
        exact_avg("win_rate").alias("avg_win_rate"),
        exact_avg("mean_leverage_proxy").alias("avg_leverage"),
        exact_avg("unique_coins").alias("avg_coin_diversity"),
        exact_avg("buy_ratio").alias("avg_buy_ratio"),
        exact_avg("fear_greed_value").alias("avg_fear_greed"),
    ).na.fill(0, ACCOUNT_FEATURES)


def rolling_features(daily: DataFrame, spans=(3, 7)) -> DataFrame:
    """Trailing features over each account's recent active days (current day included).

    For each span n: PnL sum and mean, mean fills, share of profitable days and
    traded volume over the last n active days; plus the gap in calendar days
    since the previous active day and the running count of active days.
    """
    w = _by_account()
    cols = {
        "days_since_prev": F.datediff("date", F.lag("date").over(w)),
        "active_day_number": F.row_number().over(w),
    }
    profitable = (F.col("realized_pnl") > 0).cast("int")
    for n in spans:
        trail = w.rowsBetween(-(n - 1), Window.currentRow)
        cols.update({
            f"pnl_sum_{n}d": F.sum("realized_pnl").over(trail),
            f"pnl_mean_{n}d": F.avg("realized_pnl").over(trail),
            f"trades_mean_{n}d": F.avg("trades_count").over(trail),
            f"profitable_share_{n}d": F.avg(profitable).over(trail),
            f"volume_sum_{n}d": F.sum("total_volume_usd").over(trail),
        })
    return daily.select("account", "date", "realized_pnl", "trades_count", "total_volume_usd").withColumns(cols)
