"""How accounts fare around changes of sentiment, how deep they fall, and what restated exports change.

Fills need a readable time and no missing value here, but no index row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import EXACT_SUM_TYPE, exact_sum, finite_or_null
from .cleaning import drop_incomplete, with_fill_times
from .joins import broadcast_if_small

DAYS_AROUND = 3
MAX_LAG = 7


def complete_fills(fills: DataFrame) -> DataFrame:
    """Fills with their ``date``, without rows that miss a value or a readable time; repeats stay."""
    return drop_incomplete(with_fill_times(fills), implied=("trade_ts",))


def regime_changes(index: DataFrame) -> DataFrame:
    """Dates whose regime differs from the day before's; dates with contradicting rows have no regime."""
    regimes = (
        index.where("classification IS NOT NULL").groupBy("date")
        .agg(F.max("classification").alias("to_regime"), F.min("classification").alias("lowest"))
        .where("to_regime = lowest").drop("lowest")
    )
    before = regimes.select(F.date_add("date", 1).alias("date"), F.col("to_regime").alias("from_regime"))
    return regimes.join(before, "date").where("from_regime <> to_regime")


def regime_change_pnl(fills: DataFrame, index: DataFrame, days: int = DAYS_AROUND) -> DataFrame:
    """Account-days, fills and PnL on each day from ``days`` before to ``days`` after a change, by pair of regimes."""
    by_day = (
        complete_fills(fills).groupBy("account", "date")
        .agg(F.count("*").alias("n"), F.sum(F.col("closed_pnl").cast(EXACT_SUM_TYPE)).alias("pnl"))
        .groupBy("date").agg(F.count("*").alias("accounts"), F.sum("n").alias("n"), F.sum("pnl").alias("pnl"))
    )
    offsets = F.explode(F.sequence(F.lit(-days), F.lit(days))).alias("day_offset")
    around = regime_changes(index).select("from_regime", "to_regime", F.col("date").alias("changed"), offsets)
    around = around.withColumn("date", F.date_add("changed", F.col("day_offset")))
    return (
        around.join(broadcast_if_small(by_day), "date", "left").groupBy("from_regime", "to_regime", "day_offset")
        .agg(
            F.count("*").alias("changes"),
            F.coalesce(F.sum("accounts"), F.lit(0)).cast("long").alias("account_days"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("fills"),
            F.coalesce(F.sum("pnl").cast("double"), F.lit(0.0)).alias("total_pnl"),
        )
        .withColumn("mean_pnl", F.try_divide("total_pnl", "account_days"))
    )


def account_drawdowns(fills: DataFrame) -> DataFrame:
    """Each account's deepest fall of cumulative PnL below its high so far, which starts at 0."""
    account = Window.partitionBy("account")
    so_far = account.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Windows run over an account's trading days, never over fills.
    daily = complete_fills(fills).groupBy("account", "date").agg(F.sum(F.col("closed_pnl").cast(EXACT_SUM_TYPE)).alias("pnl"))
    rows = (
        daily.withColumn("equity", F.sum("pnl").over(so_far))
        .withColumn("high", F.greatest(F.max("equity").over(so_far), F.lit(0)))
        .withColumn("fall", F.col("high") - F.col("equity"))
        .withColumn("deepest", F.max("fall").over(account))
        .withColumn("trough", F.min(F.when((F.col("fall") == F.col("deepest")) & (F.col("fall") > 0), F.col("date"))).over(account))
        .withColumn("lost_high", F.max(F.when(F.col("date") == F.col("trough"), F.col("high"))).over(account))
    )
    peak = F.when((F.col("date") < F.col("trough")) & (F.col("equity") == F.col("lost_high")), F.col("date"))
    recovery = F.when((F.col("date") > F.col("trough")) & (F.col("equity") >= F.col("lost_high")), F.col("date"))
    return rows.groupBy("account").agg(
        F.count("*").alias("active_days"),
        F.max_by("equity", "date").cast("double").alias("total_pnl"),
        F.max("deepest").cast("double").alias("max_drawdown"),
        F.max(peak).alias("peak_date"),
        F.max("trough").alias("trough_date"),
        F.min(recovery).alias("recovery_date"),
    )


def sentiment_lead_lag(fills: DataFrame, index: DataFrame, max_lag: int = MAX_LAG) -> DataFrame:
    """Correlation of the index with daily activity up to ``max_lag`` days later (or earlier, if negative)."""
    mood = index.groupBy("date").agg(F.avg("value").alias("mood")).where("mood IS NOT NULL")
    trading = complete_fills(fills).groupBy(F.col("date").alias("traded")).agg(
        F.count("*").cast("double").alias("fills"),
        exact_sum("closed_pnl").alias("pnl"),
        F.avg((F.upper("side") == "BUY").cast("int")).alias("buy_share"),
    )
    lags = index.sparkSession.range(-max_lag, max_lag + 1).select(F.col("id").cast("int").alias("lag_days"))
    shifted = mood.withColumn("lag_days", F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag))))
    both = shifted.withColumn("traded", F.date_add("date", F.col("lag_days"))).join(broadcast_if_small(trading), "traded")

    def correlation(measure: str):
        varies = (F.min(measure) < F.max(measure)) & (F.min("mood") < F.max("mood"))
        spread = F.stddev_pop("mood") * F.stddev_pop(measure)
        return F.when(varies, F.try_divide(F.covar_pop("mood", measure), spread)).alias(f"{measure}_corr")

    found = both.groupBy("lag_days").agg(F.count("*").alias("days"), *map(correlation, ("fills", "pnl", "buy_share")))
    return lags.join(found, "lag_days", "left").select(
        "lag_days", F.coalesce("days", F.lit(0)).cast("long").alias("days"), "fills_corr", "pnl_corr", "buy_share_corr"
    )


def restated_account_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Account-days whose number of fills, PnL or fees differ between two states of the fills table."""
    columns = ["account", "timestamp_ist", "closed_pnl", "fee"]
    both = before.select(*columns, F.lit("before").alias("state")).unionByName(after.select(*columns, F.lit("after").alias("state")))
    sums = []
    for name, value in (("fills", None), ("pnl", finite_or_null("closed_pnl")), ("fees", finite_or_null("fee"))):
        for state in ("before", "after"):
            own = F.col("state") == state
            total = F.count_if(own) if value is None else F.coalesce(exact_sum(F.when(own, value)), F.lit(0.0))
            sums.append(total.alias(f"{name}_{state}"))
    days = with_fill_times(both).where("account IS NOT NULL AND date IS NOT NULL").groupBy("account", "date").agg(*sums)
    return days.where("fills_before <> fills_after OR pnl_before <> pnl_after OR fees_before <> fees_after")
