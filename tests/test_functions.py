"""Column functions and single-purpose operators on small built rows, including odd values."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fixtures import FILL_SCHEMA, fill_row
from moodledger.functions.numbers import clamp, number_from_text, whole_from_text
from moodledger.functions.stats import exact_quantiles
from moodledger.functions.times import parse_fill_time
from moodledger.operators import metrics, profiling
from moodledger.operators.cleaning import drop_incomplete, validate_fills
from moodledger.sources.fear_greed import load_index


def _one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_parse_fill_time(spark):
    cases = {
        "4-3-2024 9:05": dt.datetime(2024, 3, 4, 9, 5),
        "04-03-2024 09:05": dt.datetime(2024, 3, 4, 9, 5),
        "2024-03-04 09:05:31": dt.datetime(2024, 3, 4, 9, 5, 31),
        "2024-03-04 09:05": dt.datetime(2024, 3, 4, 9, 5),
        "31-02-2024 10:00": None,
        "24-3-2024 24:00": None,
        " 4-3-2024 9:05": None,
        "4-3-24 9:05": None,
        "not a date": None,
        "": None,
    }
    df = _one_col(spark, list(cases) + [None]).select("v", parse_fill_time("v").alias("t"))
    got = {r["v"]: r["t"] for r in df.collect()}
    for text, want in cases.items():
        assert got[text] == want, text
    assert got[None] is None


def test_parse_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = _one_col(spark, ["10-3-2024 2:30"]).select(parse_fill_time("v").alias("t")).collect()[0]
        assert row["t"] == dt.datetime(2024, 3, 10, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_number_from_text(spark):
    cases = {"1.5": 1.5, " 12 ": 12.0, "1e3": 1000.0, "-2.5E-1": -0.25, "x": None, "inf": None, "NaN": None,
             "": None, "n/a": None, "-": None, "1.2.3": None, "1,234.5": None, "1e999": None}
    got = {r["v"]: r["n"] for r in _one_col(spark, list(cases)).select("v", number_from_text("v").alias("n")).collect()}
    assert got == cases


def test_whole_from_text(spark):
    cases = {"105000000758": 105000000758, " 7 ": 7, "1.0005E+14": 100050000000000, "12.5": None, "x": None, "": None}
    got = {r["v"]: r["n"] for r in _one_col(spark, list(cases)).select("v", whole_from_text("v").alias("n")).collect()}
    assert got == cases


def test_clamp_keeps_null(spark):
    df = _one_col(spark, [2e12, -2e12, None, 5.0], "double").select(clamp("v", 1e12).alias("c"))
    assert [r["c"] for r in df.collect()] == [1e12, -1e12, None, 5.0]


def test_exact_quantiles(spark):
    rng = random.Random(7)
    values = [rng.choice([0.0, 0.0, 1.5, -3.0]) if rng.random() < 0.4 else rng.gauss(0, 100) for _ in range(3000)]
    values += [None] * 50
    df = spark.createDataFrame([(v, float(i % 17)) for i, v in enumerate(values)], "x double, y double")
    probs = [0.0, 0.33, 0.5, 0.67, 0.8, 1.0]
    got = exact_quantiles(df, ["x", "y"], probs, buckets=16)
    xs = np.array([v for v in values if v is not None])
    ys = np.array([float(i % 17) for i in range(len(values))])
    for p, g in zip(probs, got["x"]):
        assert g == pytest.approx(float(np.quantile(xs, p)), rel=1e-12, abs=1e-12)
    for p, g in zip(probs, got["y"]):
        assert g == pytest.approx(float(np.quantile(ys, p)), rel=1e-12, abs=1e-12)


def test_split_points_are_no_finer_than_the_ranges_need(spark, monkeypatch):
    asked, sketch = [], F.percentile_approx
    monkeypatch.setattr(F, "percentile_approx", lambda c, p, accuracy: asked.append(accuracy) or sketch(c, p, accuracy))
    df = spark.range(5000).select(F.col("id").cast("double").alias("x"))
    assert exact_quantiles(df, ["x"], [0.5], buckets=16) == {"x": [2499.5]}
    assert asked == [160]


def test_exact_quantiles_empty_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    assert exact_quantiles(df, ["x"], [0.5]) == {"x": [None]}


def test_drop_incomplete_drops_nan_and_inf(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), "b"), (float("inf"), "c"), (None, "d"), (2.0, None)], "x double, s string")
    assert [r["s"] for r in drop_incomplete(df).collect()] == ["a"]


def test_validate_fills_splits_every_row(spark):
    rows = [fill_row(1, "a", "X", "buy", "01-03-2024 09:00", 10.0, 0.0, float("nan"), 1.0),
            fill_row(2, None, "X", "BUY", "01-03-2024 09:00", 10.0, 0.0, 1.0, 1.0),
            fill_row(3, "a", "X", "SELL", "junk", float("inf"), 0.0, 1.0, 1.0)]
    typed, bad = validate_fills(spark.createDataFrame(rows, FILL_SCHEMA))
    t = typed.collect()
    assert len(t) == 1 and t[0]["side"] == "BUY" and t[0]["closed_pnl"] is None
    assert sorted((r["trade_id"], r["reason"]) for r in bad.collect()) == [(2, "no_account"), (3, "bad_time")]


def test_duplicate_count_nulls_and_nans_match(spark):
    nan = float("nan")
    df = spark.createDataFrame([(1.0, None), (1.0, None), (1.0, None), (nan, "x"), (nan, "x"), (None, "x"), (2.0, None)],
                               "a double, b string")
    row = profiling.duplicate_count(df, "t").collect()[0]
    assert (row["row_count"], row["duplicate_rows"]) == (7, 3)


def test_side_by_regime_zero_fills_exact_sides(spark):
    df = spark.createDataFrame([("Fear", "BUY"), ("Fear", "buy"), ("Greed", "SELL")], "classification string, side string")
    got = {(r["classification"], r["side"]): r["fills"] for r in metrics.side_by_regime(df).collect()}
    assert got == {("Fear", "BUY"): 1, ("Fear", "buy"): 1, ("Fear", "SELL"): 0,
                   ("Greed", "BUY"): 0, ("Greed", "buy"): 0, ("Greed", "SELL"): 1}


HEADER = ("Account,Coin,Execution Price,Size Tokens,Size USD,Side,Timestamp IST,Start Position,Direction,Closed PnL,"
          "Transaction Hash,Order ID,Crossed,Fee,Trade ID,Timestamp")


def _line(account, trade_id, pnl="1.5", crossed="TRUE", price="10"):
    return f"{account},\"C,1\",{price},2, 3 ,Buy,04-03-2024 09:05,0,Open Long,{pnl},0xab,77,{crossed},0.1,{trade_id},1.709E+12"


def test_load_index_checks(spark):
    rows = [(1, 50, "Neutral", dt.date(2024, 1, 1)), (2, None, "Fear", dt.date(2024, 1, 2)),
            (3, 120, "Fear", dt.date(2024, 1, 3)), (4, 30, "fear", dt.date(2024, 1, 4)), (5, 31, "Fear", dt.date(2024, 1, 1))]
    valid, bad, repeated = load_index(spark.createDataFrame(rows, "sentiment_epoch bigint, value bigint, classification string, date date"))
    assert sorted(r["sentiment_epoch"] for r in valid.collect()) == [1, 5]
    assert {r["sentiment_epoch"]: r["reason"] for r in bad.collect()} == {2: "bad_value", 3: "bad_value", 4: "bad_label"}
    assert [(r["date"], r["rows"]) for r in repeated.collect()] == [(dt.date(2024, 1, 1), 2)]
    assert math.isclose(valid.where("sentiment_epoch = 1").collect()[0]["value"], 50.0)
