"""Daily scoring with saved models: fit once, then score new fills without fitting anything anew."""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clustering, features
from ..operators.classifier import fit_classifier, load_classifier, predict_latest, save_classifier, trained_classes
from ..operators.enrich import kept_fills
from ..operators.features import ACCOUNT_FEATURES, BUCKETS, CATEGORY_FEATURES, NUMERIC_FEATURES
from ..operators.merge import merge_exports
from ..scratch import Scratch
from ..session import checkpointed
from ..sources.exports import ingest
from ..sources.tables import read_fear_greed, read_fill_exports, read_fills
from .model import cluster_days, labelled_panel

MANIFEST = "model string, position int, feature string"
SCORED_COLUMNS = [
    "account", "date", "realized_pnl", "trades_count", "predicted_next_day_bucket", *[f"prob_{b}" for b in BUCKETS], "cluster", "archetype",
]


class SavedModels(NamedTuple):
    classifier: PipelineModel
    clusters: dict[str, DataFrame]


def expected_features() -> set[tuple[str, int, str]]:
    """The features of both models in the order that this version of the library computes them."""
    both = {"classifier": NUMERIC_FEATURES + CATEGORY_FEATURES, "clustering": ACCOUNT_FEATURES}
    return {(model, i, feature) for model, names in both.items() for i, feature in enumerate(names)}


def save_models(labelled: DataFrame, models_dir: str, trees: int = 350, n_init: int = 20, seed: int = 42) -> None:
    """Fit the next-day classifier and the account clusters on labelled days and save them with a manifest.

    The manifest is written last, so a stopped run leaves nothing that loads.
    """
    train, _, _ = features.time_split(labelled)
    save_classifier(fit_classifier(train, trees=trees, seed=seed), os.path.join(models_dir, "classifier"))
    cluster_days(labelled, n_init, seed).save(os.path.join(models_dir, "clustering"))
    manifest = labelled.sparkSession.createDataFrame(sorted(expected_features()), MANIFEST)
    manifest.coalesce(1).write.mode("overwrite").parquet(os.path.join(models_dir, "manifest"))


def load_models(spark: SparkSession, models_dir: str) -> SavedModels:
    """Load both models; fails if they were fitted on other features, or on the same in another order."""
    saved = {tuple(r) for r in spark.read.schema(MANIFEST).parquet(os.path.join(models_dir, "manifest")).collect()}
    if saved != expected_features():
        differ = sorted({feature for _, _, feature in saved ^ expected_features()})
        raise ValueError(f"the models in {models_dir} were fitted on other features: {', '.join(differ)}")
    classifier = load_classifier(os.path.join(models_dir, "classifier"))
    inputs = next(stage for stage in classifier.stages if isinstance(stage, VectorAssembler)).getInputCols()
    # A feature without any training value has no place in the forest.
    known = [name for name in NUMERIC_FEATURES if f"__num_{name}" in inputs]
    if inputs != [f"__num_{name}" for name in known] + [f"__ohe_{name}" for name in CATEGORY_FEATURES]:
        raise ValueError(f"the classifier in {models_dir} doesn't fit its manifest")
    if not set(trained_classes(classifier)) <= set(BUCKETS):
        raise ValueError(f"the classifier in {models_dir} predicts other buckets")
    return SavedModels(classifier, clustering.load_clustering(spark, os.path.join(models_dir, "clustering")))


def score_accounts(daily: DataFrame, models: SavedModels) -> DataFrame:
    """Forecast what follows each account's last active day, and give its cluster and archetype.

    ``daily`` is the account-day table. The clusters go by an account's labelled
    days; they are NULL for accounts that have none.
    """
    forecast = predict_latest(models.classifier, daily, include_unlabelled=True)
    groups = clustering.assign_saved(features.account_features(features.labelled(daily)), models.clusters)
    return forecast.join(groups.select("account", "cluster", "archetype"), "account", "left").select(*SCORED_COLUMNS)


def run_daily_scoring(spark: SparkSession, data_dir: str, models_dir: str, out_path: str) -> DataFrame:
    """Take in the exported fills, rebuild the account-days and write one scored row per account to ``out_path``.

    Nothing is fitted, so a second run over the same tables writes the same rows.
    """
    exported, _ = ingest(read_fill_exports(spark, data_dir))
    fills = merge_exports(read_fills(spark, data_dir), exported)
    rows = kept_fills(fills, read_fear_greed(spark, data_dir), optional=("received_at", "source_file"))
    daily = checkpointed(features.account_day_features(rows))
    score_accounts(daily, load_models(spark, models_dir)).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def daily_scoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every account after the exports have come in, with models saved before they did."""
    scratch = Scratch(spark, "daily-scoring")
    save_models(labelled_panel(spark, data_dir), scratch.path("models"))
    return run_daily_scoring(spark, data_dir, scratch.path("models"), scratch.path("scored"))
