"""Scoring with saved models, and the choice of the classifier's parameters."""

import os

import pytest
from pyspark.sql import functions as F

from moodledger.operators import features
from moodledger.plans import serving
from moodledger.plans.model import labelled_panel, panel
from moodledger.plans.tuning import tune_classifier
from moodledger.scratch import Scratch


@pytest.fixture(scope="module")
def labelled(spark, small_dir):
    return Scratch(spark, "serving-test").store(labelled_panel(spark, small_dir), "labelled")


@pytest.fixture(scope="module")
def models_dir(spark, labelled):
    folder = Scratch(spark, "serving-test").folder
    serving.save_models(labelled, folder, trees=5, n_init=2)
    return folder


def test_a_second_run_gives_the_same_rows(spark, small_dir, models_dir, tmp_path):
    runs = [serving.run_daily_scoring(spark, small_dir, models_dir, str(tmp_path / name)).collect() for name in "ab"]
    assert sorted(runs[0]) == sorted(runs[1]) and runs[0]
    assert list(runs[0][0].asDict()) == serving.SCORED_COLUMNS
    assert len({r.account for r in runs[0]}) == len(runs[0])
    for row in runs[0]:
        chances = [row.prob_Loss, row.prob_Neutral, row.prob_Profit]
        assert sum(chances) == pytest.approx(1) and all(0 <= p <= 1 for p in chances)
        assert row[f"prob_{row.predicted_next_day_bucket}"] == max(chances)


def test_each_account_is_scored_on_its_last_day(spark, small_dir, models_dir):
    daily = panel(spark, small_dir)
    scored = serving.score_accounts(daily, serving.load_models(spark, models_dir)).collect()
    last = {r[0]: r[1] for r in daily.groupBy("account").agg(F.max("date")).collect()}
    assert {r.account: r.date for r in scored} == last
    with_label = {r.account for r in features.labelled(daily).select("account").distinct().collect()}
    assert with_label < set(last)
    assert all((r.cluster is not None and r.archetype is not None) == (r.account in with_label) for r in scored)


def test_models_fitted_on_other_features_are_refused(spark, models_dir, monkeypatch):
    monkeypatch.setattr(serving, "NUMERIC_FEATURES", ["funding_rate", *serving.NUMERIC_FEATURES[1:]])
    with pytest.raises(ValueError, match="funding_rate, trades_count"):
        serving.load_models(spark, models_dir)


def test_test_days_take_no_part_in_the_choice(spark, labelled, tmp_path):
    _, _, cutoff = features.time_split(labelled)
    changed = labelled.withColumns({
        c: F.when(F.col("date") > F.lit(cutoff), F.lit(-1.0)).otherwise(F.col(c)) for c in ("realized_pnl", "win_rate", "total_fees")
    })
    found = [tune_classifier(table, str(tmp_path / str(i)), trees=3).collect() for i, table in enumerate((labelled, changed))]
    assert found[0] == found[1]
    assert [(r.max_depth, r.min_leaf) for r in found[0]] == [(5, 2), (5, 20), (10, 2), (10, 20)]
    assert sum(r.chosen for r in found[0]) == 1
    best = max(found[0], key=lambda r: (r.balanced_accuracy, -r.max_depth, r.min_leaf))
    assert best.chosen and best.fit_rows + best.validation_rows == labelled.where(F.col("date") <= F.lit(cutoff)).count()
    assert sorted(os.listdir(tmp_path / "0")) == ["candidates", "classifier", "test_scores"]
