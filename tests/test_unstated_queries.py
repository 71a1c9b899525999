"""Queries without reference SQL, checked against their laws or a brute-force version."""

import math

import numpy as np
import pandas as pd
import pytest

from moodledger.operators import clustering
from moodledger.operators.features import ACCOUNT_FEATURES, rolling_features
from moodledger.plans import model, study


def _rank_bounds(values, p, slack=0.01):
    v = sorted(values)
    m = len(v)
    lo = v[max(1, math.floor((p - slack) * m)) - 1]
    hi = v[min(m, math.ceil((p + slack) * m)) - 1]
    return lo, hi


def test_approx_segments_medians_within_rank_error(spark, small_dir):
    rows = study.approx_account_segments(spark, small_dir).collect()
    for stat, med in (("mean_leverage_proxy", "leverage_median"), ("fills", "fills_median"), ("pnl_std", "std_median")):
        values = [r[stat] for r in rows if r[stat] is not None]
        lo, hi = _rank_bounds(values, 0.5)
        assert lo <= rows[0][med] <= hi
    for r in rows:
        high = r["mean_leverage_proxy"] is not None and r["mean_leverage_proxy"] > r["leverage_median"]
        assert r["leverage_group"] == ("High Leverage" if high else "Low Leverage")


def test_approx_thresholds_within_rank_error(spark, small_dir):
    row = model.approx_profitability_thresholds(spark, small_dir).collect()[0]
    values = [r["next_day_realized_pnl"] for r in model.account_day_features(spark, small_dir).collect()
              if r["next_day_realized_pnl"] is not None]
    lo, hi = _rank_bounds(values, 0.33)
    assert lo <= row["low"] <= hi
    lo, hi = _rank_bounds(values, 0.67)
    assert lo <= row["high"] <= hi and row["low"] <= row["high"]
    assert row["loss_rows"] + row["neutral_rows"] + row["profit_rows"] == len(values)
    assert row["loss_rows"] == sum(v <= row["low"] for v in values)


def test_rolling_features_match_brute_force(spark):
    rng = np.random.default_rng(4)
    days = list(pd.date_range("2024-01-01", periods=40, freq="D").date)
    rows = []
    for acct in ("a", "b", "c"):
        for i in sorted(rng.choice(len(days), size=15, replace=False)):
            rows.append((acct, days[i], float(rng.normal()), int(rng.integers(1, 9)), float(rng.uniform(0, 100))))
    daily = spark.createDataFrame(rows, "account string, date date, realized_pnl double, trades_count bigint, total_volume_usd double")
    got = rolling_features(daily).toPandas().sort_values(["account", "date"]).reset_index(drop=True)
    want = pd.DataFrame(rows, columns=["account", "date", "realized_pnl", "trades_count", "total_volume_usd"])
    want = want.sort_values(["account", "date"]).reset_index(drop=True)
    g = want.groupby("account")
    assert (got["active_day_number"] == g.cumcount() + 1).all()
    gaps = pd.to_datetime(want["date"]).groupby(want["account"]).diff().dt.days.astype(float)
    np.testing.assert_array_equal(gaps.to_numpy(), got["days_since_prev"].astype(float).to_numpy())
    for n in (3, 7):
        np.testing.assert_allclose(got[f"pnl_sum_{n}d"], g["realized_pnl"].transform(lambda s: s.rolling(n, min_periods=1).sum()))
        np.testing.assert_allclose(got[f"trades_mean_{n}d"], g["trades_count"].transform(lambda s: s.rolling(n, min_periods=1).mean()))
        prof = (want["realized_pnl"] > 0).astype(float).groupby(want["account"])
        np.testing.assert_allclose(got[f"profitable_share_{n}d"], prof.transform(lambda s: s.rolling(n, min_periods=1).mean()))
        np.testing.assert_allclose(got[f"volume_sum_{n}d"], g["total_volume_usd"].transform(lambda s: s.rolling(n, min_periods=1).sum()))


def test_sampled_silhouette_is_exact_on_full_sample(spark):
    rng = np.random.default_rng(8)
    rows = [(f"a{i:03d}", int(i % 3), float(rng.normal(i % 3, 0.5)), float(rng.normal())) for i in range(90)]
    pts = spark.createDataFrame(rows, "account string, cluster int, x double, y double")
    exact = clustering.silhouette(pts, ["x", "y"]).collect()[0]["silhouette"]
    full = clustering.sampled_silhouette(pts, ["x", "y"], 1.0).collect()[0]
    assert full["silhouette"] == pytest.approx(exact, rel=1e-12) and full["sample_size"] == 90
    part = clustering.sampled_silhouette(pts, ["x", "y"], 0.5).collect()[0]
    assert 0 < part["sample_size"] < 90 and -1.0 <= part["silhouette"] <= 1.0


def test_predicted_probabilities_sum_to_one(spark, small_dir):
    rows = model.predict_latest_buckets(spark, small_dir).collect()
    assert rows
    for r in rows:
        assert abs(r["prob_Loss"] + r["prob_Neutral"] + r["prob_Profit"] - 1.0) < 1e-9
        best = max(("Loss", "Neutral", "Profit"), key=lambda b: r[f"prob_{b}"])
        assert r[f"prob_{r['predicted_next_day_bucket']}"] == r[f"prob_{best}"]


def test_archetype_clustering_laws(spark, small_dir):
    rows = model.cluster_account_archetypes(spark, small_dir).collect()
    pdf = pd.DataFrame([r.asDict() for r in rows])
    assert pdf.groupby("cluster")["archetype"].nunique().max() == 1
    scaled = (pdf[ACCOUNT_FEATURES] - pdf[ACCOUNT_FEATURES].mean()) / pdf[ACCOUNT_FEATURES].std(ddof=0).replace(0, np.inf)
    means = scaled.groupby(pdf["cluster"]).mean()
    d = ((scaled.to_numpy()[:, None, :] - means.to_numpy()[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(pdf)), [list(means.index).index(c) for c in pdf["cluster"]]]
    assert np.all(own <= d.min(axis=1) * (1 + 1e-9) + 1e-12)
    assert sorted(pdf["cluster"].unique()) == list(range(pdf["cluster"].nunique()))
