"""Operators on the nine-fill fixture, against values worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixtures import nine_fills, nine_index
from moodledger.operators import features, metrics
from moodledger.operators.enrich import enrich, kept_fills
from moodledger.operators.segments import account_segments

D = dt.date


@pytest.fixture(scope="module")
def kept(spark):
    return kept_fills(nine_fills(spark), nine_index(spark)).persist()


@pytest.fixture(scope="module")
def segments(kept):
    return {r["account"]: r for r in account_segments(kept).collect()}


@pytest.fixture(scope="module")
def daily(kept):
    return features.account_day_features(kept, account_segments(kept)).persist()


def test_join_and_drop_keep_seven(kept):
    assert sorted(r["trade_id"] for r in kept.collect()) == [1, 2, 3, 4, 5, 7, 8]


def test_unpadded_time_parses(kept):
    row = kept.where(F.col("trade_id") == 7).collect()[0]
    assert row["trade_ts"] == dt.datetime(2024, 3, 4, 9, 5)


def test_zero_denominator_keeps_fill_with_null_proxy(kept):
    row = kept.where(F.col("trade_id") == 3).collect()[0]
    assert row["leverage_proxy"] is None


def test_win_rate_by_account(kept):
    got = [(r["account"], r["win_rate"]) for r in metrics.win_rate_by_account(kept).collect()]
    assert got == [("c", 1.0), ("a", 0.5), ("b", 0.0)]


def test_long_short_ratio(kept):
    got = {r["date"]: r["long_short_ratio"] for r in metrics.long_short_ratio(kept).collect()}
    assert got == {D(2024, 3, 1): 1.0, D(2024, 3, 2): 0.0, D(2024, 3, 4): 0.0, D(2024, 3, 25): 1.0}


def test_pnl_by_regime(kept):
    got = {r["classification"]: (r["total_pnl"], r["fills"]) for r in metrics.pnl_by_regime(kept).collect()}
    assert got == {"Extreme Fear": (-10.0, 3), "Fear": (-10.0, 1), "Greed": (5.0, 2), "Neutral": (20.0, 1)}


def test_worst_loss_by_regime(kept):
    got = {r["classification"]: r["worst_loss"] for r in metrics.worst_loss_by_regime(kept).collect()}
    assert got == {"Extreme Fear": -40.0, "Fear": -10.0}


def test_segments(segments):
    assert segments["a"]["mean_leverage_proxy"] == pytest.approx(100.0)
    assert segments["b"]["mean_leverage_proxy"] == pytest.approx(22.5)
    assert segments["a"]["leverage_median"] == pytest.approx(40.0)
    assert [segments[k]["leverage_group"] for k in "abc"] == ["High Leverage", "Low Leverage", "Low Leverage"]
    assert segments["a"]["fills_median"] == pytest.approx(2.0)
    assert [segments[k]["freq_group"] for k in "abc"] == ["Frequent", "Infrequent", "Infrequent"]
    assert segments["a"]["pnl_std"] == pytest.approx(18.2574, abs=1e-4)
    assert segments["c"]["pnl_std"] is None
    assert segments["a"]["std_median"] == pytest.approx(23.2708, abs=1e-4)
    assert [segments[k]["consistency_group"] for k in "abc"] == ["Consistent", "Inconsistent", "Inconsistent"]


def test_enriched_rows_carry_labels(spark):
    enriched, _ = enrich(nine_fills(spark), nine_index(spark))
    labels = {(r["account"], r["leverage_group"]) for r in enriched.collect()}
    assert labels == {("a", "High Leverage"), ("b", "Low Leverage"), ("c", "Low Leverage")}


def test_next_day_targets_and_buckets(daily):
    rows = {(r["account"], r["date"]): r for r in daily.collect()}
    assert len(rows) == 6
    assert rows[("a", D(2024, 3, 1))]["next_day_realized_pnl"] == -10.0
    assert rows[("a", D(2024, 3, 2))]["next_day_realized_pnl"] == 20.0
    assert rows[("b", D(2024, 3, 1))]["next_day_realized_pnl"] == 0.0
    assert rows[("a", D(2024, 3, 1))]["bucket_low_threshold"] == pytest.approx(-3.4)
    assert rows[("a", D(2024, 3, 1))]["bucket_high_threshold"] == pytest.approx(6.8)
    assert rows[("a", D(2024, 3, 1))]["profitability_bucket"] == "Loss"
    assert rows[("a", D(2024, 3, 2))]["profitability_bucket"] == "Profit"
    assert rows[("b", D(2024, 3, 1))]["profitability_bucket"] == "Neutral"
    assert rows[("a", D(2024, 3, 25))]["profitability_bucket"] is None


def test_time_split(daily):
    lab = features.labelled(daily)
    train, test, cutoff = features.time_split(lab)
    assert cutoff == D(2024, 3, 1)
    assert (train.count(), test.count()) == (2, 1)


def test_latest_labelled(daily):
    got = {r["account"]: r["date"] for r in features.latest_per_account(features.labelled(daily)).collect()}
    assert got == {"a": D(2024, 3, 2), "b": D(2024, 3, 1)}


def test_account_features(daily):
    got = {r["account"]: r for r in features.account_features(features.labelled(daily)).collect()}
    assert got["a"]["active_days"] == 2 and got["a"]["avg_daily_pnl"] == pytest.approx(10.0)
    assert got["a"]["pnl_volatility"] == pytest.approx(28.2843, abs=1e-4)
    assert got["b"]["active_days"] == 1 and got["b"]["avg_daily_pnl"] == pytest.approx(-40.0)
    assert got["b"]["pnl_volatility"] == 0.0


def test_profitability_fails_without_next_day(spark):
    one_day = spark.createDataFrame([("a", D(2024, 1, 1), None)], "account string, date date, next_day_realized_pnl double")
    with pytest.raises(ValueError):
        features.profitability_thresholds(one_day)


def test_split_fallback_uses_distinct_dates(spark):
    rows = [("a", D(2024, 1, 1))] + [(f"b{i}", D(2024, 1, 2)) for i in range(9)]
    lab = spark.createDataFrame(rows, "account string, date date")
    _, test, cutoff = features.time_split(lab)
    assert cutoff == D(2024, 1, 1) and test.count() == 9


def test_stats_rolled_up_from_days_equal_direct(spark, small_dir):
    from moodledger.operators.segments import account_stats
    from moodledger.sources.tables import read_fear_greed, read_fills

    rows = kept_fills(read_fills(spark, small_dir), read_fear_greed(spark, small_dir))
    direct = {r["account"]: r for r in account_stats(rows).collect()}
    rolled = {r["account"]: r for r in features.account_stats_from_days(features.daily_measures(rows)).collect()}
    assert set(direct) == set(rolled)
    for acct, d in direct.items():
        r = rolled[acct]
        assert r["fills"] == d["fills"]
        assert (r["mean_leverage_proxy"] is None) == (d["mean_leverage_proxy"] is None)
        if d["mean_leverage_proxy"] is not None:
            assert r["mean_leverage_proxy"] == pytest.approx(d["mean_leverage_proxy"], rel=1e-12)
        assert (r["pnl_std"] is None) == (d["pnl_std"] is None)
        if d["pnl_std"] is not None:
            assert r["pnl_std"] == pytest.approx(d["pnl_std"], rel=1e-9, abs=1e-9)


def test_panel_segments_from_days_match_fixture(spark):
    daily = features.account_day_features(kept_fills(nine_fills(spark), nine_index(spark)))
    got = {r["account"]: (r["leverage_bucket"], r["frequency_bucket"], r["consistency_bucket"]) for r in daily.collect()}
    assert got == {
        "a": ("High Leverage", "Frequent", "Consistent"),
        "b": ("Low Leverage", "Infrequent", "Inconsistent"),
        "c": ("Low Leverage", "Infrequent", "Inconsistent"),
    }
