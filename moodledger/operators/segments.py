"""Median-split account segments.

Each account gets one value of three statistics over its fills: mean leverage
proxy, fill count and sample standard deviation of fill PnL. Each statistic is
split at its median over accounts (one value per account, NULLs ignored):

* ``leverage_group``: ``High Leverage`` if the mean proxy is above the median;
* ``freq_group``: ``Frequent`` if the count is above the median;
* ``consistency_group``: ``Consistent`` if the PnL spread is below the median.

An account on the median, or with a NULL statistic, gets the other label.
Medians are exact by default; ``method="approx"`` uses approximate medians for
panels with very many accounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import sum_from_parts, sum_parts
from ..functions.stats import quantiles
from ..session import checkpointed

STAT_COLUMNS = ["mean_leverage_proxy", "fills", "pnl_std"]
LEVERAGE_PARTS = ["__lev_first", "__lev_rest", "__lev_large"]

# PnL of a fill for exact squares: 1e10 of them fit into one sum.
PNL_TYPE = "decimal(17,7)"
PNL_BELOW = 1e7


def stat_partials() -> list:
    """Aggregates of fills from which the segment statistics roll up over any finer grouping.

    The sum and the sum of squares of PnL are exact decimals. Values that
    ``PNL_TYPE`` can't hold are counted, and the moments as doubles serve then.
    """
    pnl = F.col("closed_pnl")
    held = F.when(F.abs(pnl) < PNL_BELOW, pnl).cast(PNL_TYPE)
    return [
        F.count(F.lit(1)).alias("__rows"),
        *(part.alias(name) for part, name in zip(sum_parts("leverage_proxy"), LEVERAGE_PARTS)),
        F.count("leverage_proxy").alias("__lev_n"),
        F.count("closed_pnl").alias("__pnl_n"),
        F.sum(held).alias("__pnl_sum"),
        F.sum(held * held).alias("__pnl_squares"),
        F.count_if(pnl.isNotNull() & ~F.coalesce(held.cast("double") == pnl, F.lit(False))).alias("__pnl_odd"),
        F.avg("closed_pnl").alias("__pnl_mean"),
        (F.var_pop("closed_pnl") * F.count("closed_pnl")).alias("__pnl_m2"),
    ]


def squared_deviations(n: Column, total: Column, squares: Column) -> Column:
    """Sum of squared deviations from the mean, from exact sums; 0 if all values are equal.

    Deviations are taken from the mean rounded to ``PNL_TYPE``, where decimals lose no digit.
    """
    center = F.try_divide(total.cast("double"), n.cast("double")).cast(PNL_TYPE)
    off = total.cast("decimal(33,7)") - n.cast("decimal(15,0)") * center
    around = (squares.try_cast("decimal(37,14)") - center * total.try_cast("decimal(19,7)")).try_cast("decimal(37,14)")
    around = around - center * off.try_cast("decimal(12,7)")
    return around.cast("double") - F.try_divide(off.cast("double") ** 2, n.cast("double"))


def stats_from_partials(partials: DataFrame) -> DataFrame:
    """Per-account segment statistics rolled up from finer-grained partials.

    The finer grouping makes no difference to the result, so that accounts on
    a median get the same label from account-days as from fills.
    """
    mean, count = F.col("__pnl_mean"), F.col("__pnl_n").cast("double")
    rolled = partials.groupBy("account").agg(
        F.sum("__rows").alias("fills"),
        F.try_divide(
            sum_from_parts(*map(F.sum, LEVERAGE_PARTS)), F.sum("__lev_n").cast("double")
        ).alias("mean_leverage_proxy"),
        F.sum("__pnl_n").alias("n"),
        F.sum("__pnl_sum").alias("total"),
        F.sum("__pnl_squares").alias("squares"),
        F.sum("__pnl_odd").alias("odd"),
        F.sum("__pnl_m2").alias("within"),
        (F.sum(mean * mean * count) - F.try_divide(F.sum(mean * count) ** 2, F.sum(count))).alias("between"),
    )
    n = F.col("n")
    exact = F.when(F.col("odd") == 0, squared_deviations(n, F.col("total"), F.col("squares")))
    m2 = F.greatest(F.coalesce(exact, F.col("within") + F.col("between")), F.lit(0.0))
    return rolled.select(
        "account", "fills", "mean_leverage_proxy",
        F.when(n > 1, F.sqrt(F.try_divide(m2, (n - 1).cast("double")))).alias("pnl_std"),
    )


def segments_from_partials(partials: DataFrame, method: str = "exact") -> DataFrame:
    """Segments from partials; the rolled-up statistics are materialized before medians and labels."""
    return segments_from_stats(checkpointed(stats_from_partials(partials)), method=method)


def account_stats(rows: DataFrame) -> DataFrame:
    """Per-account statistics behind the segments (partial aggregation per account)."""
    return stats_from_partials(rows.groupBy("account").agg(*stat_partials()))


def label_segments(stats: DataFrame, leverage_median, fills_median, std_median) -> DataFrame:
    """Apply the three median rules to per-account statistics."""
    lm = F.lit(leverage_median).cast("double")
    fm = F.lit(fills_median).cast("double")
    sm = F.lit(std_median).cast("double")
    return stats.select(
        "account",
        "fills",
        "mean_leverage_proxy",
        "pnl_std",
        lm.alias("leverage_median"),
        fm.alias("fills_median"),
        sm.alias("std_median"),
        F.when(F.col("mean_leverage_proxy") > lm, "High Leverage").otherwise("Low Leverage").alias("leverage_group"),
        F.when(F.col("fills") > fm, "Frequent").otherwise("Infrequent").alias("freq_group"),
        F.when(F.col("pnl_std") < sm, "Consistent").otherwise("Inconsistent").alias("consistency_group"),
    )


def account_segments(rows: DataFrame, method: str = "exact") -> DataFrame:
    """One row per account with its statistics, the three medians and the three labels.

    The statistics table is checkpointed, so the medians and the labels are
    computed from the same values even if an executor is lost in between.
    """
    return segments_from_stats(checkpointed(account_stats(rows)), method=method)


def segments_from_stats(stats: DataFrame, method: str = "exact") -> DataFrame:
    """Medians and labels from a (materialized) per-account statistics table."""
    med = quantiles(stats, STAT_COLUMNS, [0.5], method=method)
    return label_segments(
        stats, med["mean_leverage_proxy"][0], med["fills"][0], med["pnl_std"][0]
    ).select(
        "account", "fills", "mean_leverage_proxy", "pnl_std", "leverage_median", "fills_median", "std_median",
        "leverage_group", "freq_group", "consistency_group",
    )
