"""Queries of the sentiment study: profiling, enrichment, account, day, regime and segment metrics.

Each function takes a session and the folder holding the ``fills``,
``fear_greed`` and ``fill_exports`` tables and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import metrics, profiling, reactions
from ..operators.cleaning import validate_fills as validate
from ..operators.enrich import enrich, joined_fills, kept_fills
from ..operators.merge import merge_exports
from ..operators.segments import account_segments as segment_accounts
from ..sources.exports import ingest
from ..sources.tables import read_fear_greed, read_fill_exports, read_fills


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_fills(spark, data_dir), read_fear_greed(spark, data_dir)


def kept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched rows without the segment labels (the row set is the same)."""
    return kept_fills(*_inputs(spark, data_dir))


def enriched_and_segments(spark: SparkSession, data_dir: str, method: str = "exact"):
    return enrich(*_inputs(spark, data_dir), method=method)


def enrich_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fills with parsed time, the day's index, win flag, leverage proxy and three account segments."""
    return enriched_and_segments(spark, data_dir)[0]


def validate_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fills that have an account and a readable time."""
    return validate(read_fills(spark, data_dir))[0]


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    fills, index = _inputs(spark, data_dir)
    return profiling.column_profile(fills, "fills").unionByName(profiling.column_profile(index, "fear_greed"))


def join_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_counts(joined_fills(*_inputs(spark, data_dir))).select("column_name", "row_count", "null_count")


def duplicate_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    fills, index = _inputs(spark, data_dir)
    return profiling.union_all([
        profiling.duplicate_count(fills, "fills"),
        profiling.duplicate_count(index, "fear_greed"),
        profiling.duplicate_count(read_fill_exports(spark, data_dir), "fill_exports"),
    ])


def source_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.source_date_ranges(*_inputs(spark, data_dir))


def preview_latest_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.latest_fills(kept(spark, data_dir))


def unmatched_fill_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.unmatched_days(*_inputs(spark, data_dir))


def unparsed_fill_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.unparsed_times(read_fills(spark, data_dir))


def daily_account_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daily_pnl(kept(spark, data_dir))


def win_rate_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.win_rate_by_account(kept(spark, data_dir))


def avg_trade_size_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.avg_trade_size(kept(spark, data_dir))


def fills_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.fills_per_day(kept(spark, data_dir))


def long_short_ratio_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.long_short_ratio(kept(spark, data_dir))


def pnl_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.pnl_by_regime(kept(spark, data_dir))


def win_rate_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.win_rate_by_regime(kept(spark, data_dir))


def worst_loss_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.worst_loss_by_regime(kept(spark, data_dir))


def fill_count_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.fill_count_by_regime(kept(spark, data_dir))


def position_size_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.position_size_by_regime(kept(spark, data_dir))


def side_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.side_by_regime(kept(spark, data_dir))


def regime_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.regime_report(kept(spark, data_dir))


def daily_market_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daily_market_activity(kept(spark, data_dir))


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_accounts(kept(spark, data_dir))


def approx_account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_accounts(kept(spark, data_dir), method="approx")


def account_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.account_scorecard(kept(spark, data_dir))


def segment_pnl_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.segment_pnl_by_regime(kept(spark, data_dir))


def pnl_share_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.pnl_share_by_segment(kept(spark, data_dir))


def net_pnl_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross PnL, fees and net PnL per regime over the enriched fills."""
    return metrics.net_pnl_by_regime(kept(spark, data_dir))


def landing_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days after their trade time fills land."""
    return profiling.landing_delay_profile(read_fills(spark, data_dir))


def account_regime_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each account trades under each market regime."""
    return metrics.account_regime_pnl(kept(spark, data_dir))


def regime_change_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account PnL on the days around a change of regime: do traders react to a turn in sentiment?"""
    return reactions.regime_change_pnl(read_fills(spark, data_dir), read_fear_greed(spark, data_dir))


def account_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's deepest fall from an earlier high, with its dates and recovery."""
    return reactions.account_drawdowns(read_fills(spark, data_dir))


def sentiment_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether sentiment leads trading or follows it, by lag in days."""
    return reactions.sentiment_lead_lag(read_fills(spark, data_dir), read_fear_greed(spark, data_dir))


def restated_account_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account-days that new export files would change, to review before a merge; writes nothing to the table."""
    fills = read_fills(spark, data_dir)
    rows, _ = ingest(read_fill_exports(spark, data_dir))
    return reactions.restated_account_days(fills, merge_exports(fills, rows))
