"""Small report queries over predictions and clustered accounts, for dashboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .cleaning import filter_accounts
from .ordering import number_rows

PROBABILITY_COLUMNS = ["prob_Loss", "prob_Neutral", "prob_Profit"]


def prediction_distribution(preds: DataFrame, predicted: str = "predicted_bucket") -> DataFrame:
    """Rows per predicted bucket, most frequent first."""
    return (
        preds.groupBy(predicted).agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.desc("rows"), F.asc(predicted))
    )


def recent_predictions(preds: DataFrame, n: int = 200) -> DataFrame:
    """The ``n`` newest predictions, ties to the smaller account (a distributed top-k)."""
    return preds.orderBy(F.desc("date"), F.asc("account")).limit(n)


def archetype_share(accounts: DataFrame) -> DataFrame:
    """Accounts per archetype and their share of all clustered accounts."""
    counts = accounts.groupBy("archetype").agg(F.count(F.lit(1)).alias("accounts"))
    # One row per archetype name: a handful of rows.
    total = F.sum("accounts").over(Window.partitionBy())
    return counts.select("archetype", "accounts", (F.col("accounts") / total).alias("share"))


def activity_vs_pnl(accounts: DataFrame) -> DataFrame:
    return accounts.select(
        "account", "avg_daily_trades", "avg_daily_pnl", "avg_daily_volume", "archetype", "avg_win_rate",
        "avg_leverage", "active_days",
    )


def cluster_table(accounts: DataFrame) -> DataFrame:
    """Accounts by cluster, most profitable first within a cluster, numbered from 1."""
    order = [F.asc("cluster"), F.desc("avg_daily_pnl"), F.asc("account")]
    rows = accounts.select("account", "cluster", "archetype", "active_days", "avg_daily_pnl")
    return number_rows(rows, order).select("position", "account", "cluster", "archetype", "active_days", "avg_daily_pnl")


def latest_table(latest_preds: DataFrame, accounts: Sequence[str] | DataFrame | None) -> DataFrame:
    """Latest predictions of the selected accounts, newest first."""
    return filter_accounts(latest_preds, accounts).orderBy(F.desc("date"), F.asc("account"))


def probabilities_long(latest_preds: DataFrame, cols: Sequence[str] = PROBABILITY_COLUMNS) -> DataFrame:
    """One row per account and probability column (named with its ``prob_`` prefix)."""
    return latest_preds.unpivot(["account"], list(cols), "bucket", "probability")


def model_scorecard_from_metrics(metrics: DataFrame) -> DataFrame:
    """Headline figures read from a metrics document."""
    m = "model_metrics"
    return metrics.select(
        F.col(f"{m}.accuracy").alias("accuracy"),
        F.col(f"{m}.balanced_accuracy").alias("balanced_accuracy"),
        F.col(f"{m}.train_rows").alias("train_rows"),
        F.col(f"{m}.test_rows").alias("test_rows"),
    )
