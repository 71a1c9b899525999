"""Queries of the next-day model and account clustering.

Each function takes a session and the folder holding the source tables. The
account-day panel is built once per call and checkpointed; everything after
it works on account-days or accounts, not fills.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clustering, features, preprocess, upkeep
from ..operators.classifier import fit_classifier, predict_latest, score
from ..operators.cleaning import filter_accounts
from ..operators.enrich import kept_fills
from ..operators.merge import merge_exports
from ..operators.ordering import number_rows
from ..operators.features import ACCOUNT_FEATURES, CATEGORY_FEATURES, NUMERIC_FEATURES, TARGET
from ..sources.exports import ingest
from ..sources.tables import read_fear_greed, read_fill_exports, read_fills
from ..session import checkpointed

DEFAULT_SELECTION_SIZE = 5


def panel(spark: SparkSession, data_dir: str, method: str = "exact") -> DataFrame:
    """The account-day feature table with next-day targets."""
    rows = kept_fills(read_fills(spark, data_dir), read_fear_greed(spark, data_dir))
    return features.account_day_features(rows, method=method)


def labelled_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.labelled(panel(spark, data_dir))


def split(spark: SparkSession, data_dir: str):
    """``(labelled, train, test, cutoff)``."""
    lab = labelled_panel(spark, data_dir)
    train, test, cutoff = features.time_split(lab)
    return lab, train, test, cutoff


def account_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per account and active day with features and the next active day's bucket."""
    return panel(spark, data_dir)


def account_days_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account-days once the export files are merged: the stored ones, with only what the merge changes built anew."""
    fills, index = read_fills(spark, data_dir), read_fear_greed(spark, data_dir)
    rows = checkpointed(ingest(read_fill_exports(spark, data_dir))[0])
    stored = checkpointed(upkeep.build_account_days(fills, index))
    days = upkeep.refresh_account_days(stored, merge_exports(fills, rows), index, upkeep.merged_days(fills, rows))
    return days.select(*[c for c in days.columns if not c.startswith("__")])


def approx_profitability_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket edges from approximate quantiles of next-day PnL, with the bucket counts."""
    rows = kept_fills(read_fills(spark, data_dir), read_fear_greed(spark, data_dir))
    daily = checkpointed(
        features.with_next_day(features.daily_measures(rows)).select("next_day_realized_pnl")
    )
    low, high = features.profitability_thresholds(daily, method="approx")
    x = F.col("next_day_realized_pnl")
    return daily.where(x.isNotNull()).agg(
        F.count_if(x <= low).alias("loss_rows"),
        F.count_if((x > low) & (x <= high)).alias("neutral_rows"),
        F.count_if(x > high).alias("profit_rows"),
    ).select(F.lit(low).alias("low"), F.lit(high).alias("high"), "loss_rows", "neutral_rows", "profit_rows")


def time_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    lab, _, _, cutoff = split(spark, data_dir)
    return features.split_summary(lab, cutoff)


def latest_labelled_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.latest_per_account(labelled_panel(spark, data_dir))


def account_behaviour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.account_features(labelled_panel(spark, data_dir))


def _scaled(accounts: DataFrame) -> DataFrame:
    stats = preprocess.population_scaling(accounts, ACCOUNT_FEATURES)
    return preprocess.standardize(accounts, ACCOUNT_FEATURES, stats)


def scaled_account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten behaviour features standardized across accounts (population spread)."""
    accounts = checkpointed(features.account_features(labelled_panel(spark, data_dir)))
    return _scaled(accounts)


def training_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    _, train, _, _ = split(spark, data_dir)
    return preprocess.numeric_stats(train, NUMERIC_FEATURES)


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    _, train, _, _ = split(spark, data_dir)
    return preprocess.category_levels(train, CATEGORY_FEATURES)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    _, train, _, _ = split(spark, data_dir)
    return preprocess.class_weights(train, TARGET)


def rolling_account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 3- and 7-active-day PnL, activity and win features per account-day."""
    return features.rolling_features(panel(spark, data_dir))


PREDICTION_COLUMNS = ["account", "date", TARGET, "next_day_realized_pnl"]


def train_and_score(spark: SparkSession, data_dir: str, trees: int = 350, seed: int = 42):
    """``(model, test predictions, labelled rows, cutoff)`` for the next-day classifier."""
    lab, train, test, cutoff = split(spark, data_dir)
    model = fit_classifier(train, trees=trees, seed=seed)
    return model, score(model, test, PREDICTION_COLUMNS), lab, cutoff


def train_next_day_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of the forest trained on the earlier account-days."""
    return train_and_score(spark, data_dir)[1]


def predict_latest_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast for each account's latest labelled day."""
    lab, train, _, _ = split(spark, data_dir)
    return predict_latest(fit_classifier(train), lab)


def _account_points(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    accounts = checkpointed(features.account_features(labelled_panel(spark, data_dir)))
    return accounts, checkpointed(_scaled(accounts))


def kmeans_account_clusters(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """k-means (best of 20 starts) on the standardized behaviour features."""
    _, points = _account_points(spark, data_dir)
    return clustering.fit_kmeans(points, ACCOUNT_FEATURES, k).select("account", "cluster")


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette of the best k-means fit for each tried k, and which k is chosen."""
    _, points = _account_points(spark, data_dir)
    best, scores, _, _ = clustering.choose_k(points, ACCOUNT_FEATURES)
    rows = [(k, s, k == best) for k, s in sorted(scores.items())]
    return spark.createDataFrame(rows, "k int, silhouette double, chosen boolean")


class Clustering(NamedTuple):
    """A clustering of accounts: members and profiles with archetypes, the chosen k, all scores, and how to save it."""

    accounts: DataFrame
    profiles: DataFrame
    best_k: int
    scores: dict[int, float]
    save: Callable[[str], None]


def cluster_days(labelled: DataFrame, n_init: int = 20, seed: int = 42) -> Clustering:
    """Cluster accounts by their behaviour on labelled days, with k chosen by silhouette, and name the clusters."""
    accounts = checkpointed(features.account_features(labelled))
    scaling = preprocess.population_scaling(accounts, ACCOUNT_FEATURES)
    points = checkpointed(preprocess.standardize(accounts, ACCOUNT_FEATURES, scaling))
    best, scores, assigned, centers = clustering.choose_k(points, ACCOUNT_FEATURES, n_init=n_init, seed=seed)
    if assigned is None:
        assigned = clustering.renumber(clustering.refine(points, ACCOUNT_FEATURES, centers[best]))
    members = accounts.join(assigned.select("account", "cluster"), "account")
    profiles = clustering.cluster_profiles(members)
    names = clustering.archetype_names(profiles)
    return Clustering(
        members.join(F.broadcast(names), "cluster").select("account", *ACCOUNT_FEATURES, "cluster", "archetype"),
        profiles.join(F.broadcast(names), "cluster").orderBy("cluster"),
        best,
        scores,
        lambda path: clustering.save_clustering(points, assigned, scaling, best, scores, path, names),
    )


def cluster_account_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts clustered with k chosen by silhouette, each cluster named by the archetype rules."""
    return cluster_days(labelled_panel(spark, data_dir)).accounts


def sampled_silhouette(spark: SparkSession, data_dir: str, k: int = 3, sample_size: int = 1000) -> DataFrame:
    """Silhouette of the k-means clustering estimated from a hash-chosen sample of accounts."""
    _, points = _account_points(spark, data_dir)
    assigned = clustering.fit_kmeans(points, ACCOUNT_FEATURES, k).persist()
    n = assigned.count()
    fraction = 1.0 if n == 0 else min(1.0, sample_size / n)
    return clustering.sampled_silhouette(assigned, ACCOUNT_FEATURES, fraction)


def list_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct accounts with labelled days in code-point order, numbered from 1."""
    accounts = labelled_panel(spark, data_dir).select("account").distinct()
    return number_rows(accounts, [F.col("account")]).select("position", "account")


def default_selection(lab: DataFrame, n: int = DEFAULT_SELECTION_SIZE) -> list[str]:
    """The first ``n`` accounts in code-point order (a top-k, not a full sort)."""
    return [r["account"] for r in lab.select("account").distinct().orderBy("account").limit(n).collect()]


def selection_summary(spark: SparkSession, data_dir: str, accounts: list[str] | None = None) -> DataFrame:
    lab = labelled_panel(spark, data_dir)
    chosen = filter_accounts(lab, default_selection(lab) if accounts is None else accounts)
    return chosen.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("account").alias("accounts"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def avg_pnl_series(spark: SparkSession, data_dir: str, accounts: list[str] | None = None) -> DataFrame:
    lab = labelled_panel(spark, data_dir)
    chosen = filter_accounts(lab, default_selection(lab) if accounts is None else accounts)
    from ..functions.numbers import exact_avg

    return chosen.groupBy("date").agg(
        exact_avg("realized_pnl").alias("avg_realized_pnl"), F.count(F.lit(1)).alias("accounts")
    )
