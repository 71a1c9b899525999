"""Single-purpose cases of the cleaning, feature and preprocessing operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from moodledger.operators.cleaning import fill_categories, resolve_date, with_win_num
from moodledger.operators.features import daily_measures
from moodledger.operators.preprocess import numeric_stats

DAY = dt.date(2024, 1, 1)
ROW_SCHEMA = ("account string, date date, trade_id bigint, coin string, size_usd double, closed_pnl double, fee double, "
              "leverage_proxy double, win boolean, value bigint, side string, classification string")


def test_day_with_only_missing_pnl(spark):
    rows = [("a", DAY, 1, "X", 10.0, None, None, None, False, 50, "SELL", "Fear")]
    r = daily_measures(spark.createDataFrame(rows, ROW_SCHEMA)).collect()[0]
    assert r["realized_pnl"] == 0.0 and r["mean_trade_pnl"] is None and r["total_fees"] == 0.0
    assert r["mean_leverage_proxy"] is None


def test_buy_without_trade_id(spark):
    rows = [("a", DAY, None, "X", 10.0, 1.0, 0.1, 1.0, True, 50, "buy", "Fear")]
    r = daily_measures(spark.createDataFrame(rows, ROW_SCHEMA)).collect()[0]
    assert (r["trades_count"], r["buy_count"], r["sell_count"], r["buy_ratio"]) == (0, 1, -1, 0.0)


def test_modal_regime_ties_to_smallest(spark):
    rows = [("a", DAY, i, "X", 1.0, 0.0, 0.0, 1.0, False, 50, "BUY", c) for i, c in enumerate(["b", "a", "c"])]
    assert daily_measures(spark.createDataFrame(rows, ROW_SCHEMA)).collect()[0]["market_regime"] == "a"


def test_win_num_reads_text(spark):
    df = spark.createDataFrame([("True",), ("TRUE",), ("false",), ("1",), (None,)], "win string")
    assert [r["win_num"] for r in with_win_num(df).collect()] == [1, 1, 0, 0, 0]


def test_resolve_date_needs_a_time(spark):
    with pytest.raises(ValueError):
        resolve_date(spark.createDataFrame([("a",)], "account string"))


def test_absent_labels_become_unknown(spark):
    df = fill_categories(spark.createDataFrame([("a", None)], "account string, classification string"))
    r = df.collect()[0]
    assert r["classification"] == "Unknown" and r["freq_group"] == "Unknown" and r["leverage_group"] == "Unknown"


def test_median_fill_and_population_spread(spark):
    train = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,)], "x double")
    r = numeric_stats(train, ["x"]).collect()[0]
    assert r["null_count"] == 1 and r["median"] == 3.0
    filled = [1.0, 2.0, 4.0, 10.0, 3.0]
    mean = sum(filled) / 5
    assert r["mean"] == pytest.approx(mean)
    assert r["std"] == pytest.approx((sum((v - mean) ** 2 for v in filled) / 5) ** 0.5)
    plain = numeric_stats(spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "x double"), ["x"]).collect()[0]
    assert plain["std"] == pytest.approx(3.491060, abs=1e-6)
