"""Choice of the forest's depth and leaf size on later training days."""

from __future__ import annotations

import os
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from ..operators import features
from ..operators.classifier import fit_classifier, fit_classifiers, save_classifier, score
from ..operators.evaluation import model_scorecard
from ..scratch import Scratch
from ..session import checkpointed
from .model import PREDICTION_COLUMNS, labelled_panel

DEPTHS = (5, 10)
LEAF_SIZES = (2, 20)
CANDIDATE = "max_depth int, min_leaf int, fit_rows long, validation_rows long, accuracy double, balanced_accuracy double, chosen boolean"


def tune_classifier(labelled: DataFrame, out_dir: str, trees: int = 350, seed: int = 42) -> DataFrame:
    """Compare forests on the later part of the training days and judge the best one once on the test days.

    The training rows of the usual time split are split again by the same rule.
    Every candidate is fitted on the earlier part and scored on the later one.
    The highest balanced accuracy wins; ties go to the smaller depth, then to the
    larger leaf. The winner is fitted again on all training rows.

    ``out_dir`` gets the ``candidates``, the ``classifier`` and its
    ``test_scores``. Returns the candidates.
    """
    spark = labelled.sparkSession
    train, test, _ = features.time_split(labelled)
    fit, validation, _ = features.time_split(train)
    fit, validation = checkpointed(fit), checkpointed(validation)
    sizes, scores = (fit.count(), validation.count()), {}
    shapes = list(product(DEPTHS, LEAF_SIZES))
    for (depth, leaf), model in zip(shapes, fit_classifiers(fit, shapes, trees=trees, seed=seed)):
        card = model_scorecard(score(model, validation, PREDICTION_COLUMNS), *sizes).first()
        scores[depth, leaf] = (card.accuracy, card.balanced_accuracy)
    best = max(scores, key=lambda c: (scores[c][1], -c[0], c[1]))

    model = fit_classifier(train, trees=trees, depth=best[0], min_leaf=best[1], seed=seed)
    save_classifier(model, os.path.join(out_dir, "classifier"))
    card = model_scorecard(score(model, test, PREDICTION_COLUMNS), train.count(), test.count())
    card.write.mode("overwrite").parquet(os.path.join(out_dir, "test_scores"))
    rows = [(*candidate, *sizes, *found, candidate == best) for candidate, found in scores.items()]
    candidates = spark.createDataFrame(rows, CANDIDATE)
    candidates.coalesce(1).write.mode("overwrite").parquet(os.path.join(out_dir, "candidates"))
    return candidates


def tune_next_day_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compared forests and which one is chosen, into a fresh folder."""
    return tune_classifier(labelled_panel(spark, data_dir), Scratch(spark, "tuning").folder)
