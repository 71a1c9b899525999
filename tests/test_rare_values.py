"""Values that are rare in practice but must not stop a job or change a result."""

import math
import statistics

import pytest
from pyspark.sql import functions as F

from moodledger.functions.numbers import exact_avg, exact_sum, number_from_text, whole_from_text
from moodledger.functions.times import parse_fill_time
from moodledger.operators import clustering, metrics, segments
from moodledger.scratch import Scratch
from moodledger.session import build_session
from moodledger.sources.versioned import publish, read_current


def _values(spark, rows, kind, column):
    return [r[0] for r in spark.createDataFrame([(v,) for v in rows], f"v {kind}").select(column).collect()]


def test_time_text_must_match_to_the_letter(spark):
    texts = ["2024-03-04 09:05:59", "2024-03-04 09:05:60", "2024-03-04 09:05\n", "4-3-2024 9:05\n", "4-3-2024 9:05\t", "4-3-2024 9:05"]
    assert [t is not None for t in _values(spark, texts, "string", parse_fill_time("v"))] == [True, False, False, False, False, True]


def test_number_text(spark):
    assert _values(spark, ["\t12\n", " 1.5e3 ", "1,2", "12\n3"], "string", number_from_text("v")) == [12.0, 1500.0, None, None]
    texts = ["12.0000001", "12.000", "\t7 ", "1.2e3", "1.25e1", "1e-19", "123456789012345678", "9" * 30]
    assert _values(spark, texts, "string", whole_from_text("v")) == [None, 12, 7, 1200, None, None, 123456789012345678, None]


def test_sums_of_very_large_values(spark):
    assert _values(spark, [1e21, 4.5e20, 0.25, None], "double", exact_sum("v")) == [1.45e21]
    assert _values(spark, [0.1] * 10, "double", exact_sum("v")) == [1.0]
    assert _values(spark, [None], "double", exact_avg("v")) == [None]
    rows = spark.createDataFrame([("a", 1e21, 5e20, 1e25)], "account string, size_usd double, leverage_proxy double, closed_pnl double")
    assert math.isclose(metrics.avg_trade_size(rows).first()[1], 1e21)


def test_sums_keep_every_digit(spark):
    assert _values(spark, [0.123456789012345, 0.000000000000001, 1e-11], "double", exact_sum("v")) == [0.123456789022346]
    assert _values(spark, [1e-11] * 3, "double", exact_sum("v")) == [3e-11]
    assert _values(spark, [9e14, 1e-11, -9e14], "double", exact_sum("v")) == [1e-11]


def test_spread_is_the_same_from_days_and_from_fills(spark):
    """Constant PnL has no spread, and shifted PnL has the same one, however the fills are grouped."""
    base = [0.1, -2.345678, 7.0, 7.0, 0.25]
    values = {"constant": [1000000.1] * 3, "one": [5.0], "none": [None], "large": [1e9, 3e9], "fine": [1e-9, 3e-9]}
    values |= {f"shifted {shift}": [round(x + shift, 6) for x in base] for shift in (0, 0.7, 1000.3, 1234567.8)}
    rows = [(account, i % 3, x, 0.1 * i) for account, xs in values.items() for i, x in enumerate(xs)]
    fills = spark.createDataFrame(rows, "account string, day int, closed_pnl double, leverage_proxy double")
    direct = {r.account: r for r in segments.account_stats(fills).collect()}
    by_day = segments.stats_from_partials(fills.groupBy("account", "day").agg(*segments.stat_partials()))
    for r in by_day.collect():
        if r.account not in ("large", "fine"):
            assert r == direct[r.account]
        xs = [x for x in values[r.account] if x is not None]
        assert r.pnl_std == (pytest.approx(statistics.stdev(xs), rel=1e-9) if len(xs) > 1 else None)
    assert direct["constant"].pnl_std == 0
    assert len({direct[a].pnl_std for a in direct if a.startswith("shifted")}) == 1


def test_any_number_of_sides(spark):
    rows = spark.range(10_001).select(F.col("id").cast("string").alias("side"), F.lit("Fear").alias("classification"))
    rows = rows.unionByName(spark.createDataFrame([(None, "Greed")], "side string, classification string"))
    got = metrics.side_by_regime(rows)
    assert got.count() == 2 * 10_002 and got.agg(F.sum("fills")).first()[0] == 10_002


def test_kmeans_keeps_its_clusters_and_ends_with_each_point_at_its_nearest_mean(spark):
    points = spark.range(400).select(F.col("id").cast("string").alias("account"), *[F.rand(i).alias(f) for i, f in enumerate("xy")]).persist()
    centers = [[0.2, 0.2], [0.8, 0.8], [50.0, 50.0]]
    got = clustering.refine(points, ["x", "y"], centers).toPandas()
    means = got.groupby("cluster")[["x", "y"]].mean()
    assert len(means) == 3
    distance = ((got[["x", "y"]].to_numpy()[:, None] - means.to_numpy()[None]) ** 2).sum(axis=2)
    assert (distance.argmin(axis=1) == got.cluster).all()
    with pytest.raises(RuntimeError):
        clustering.refine(points, ["x", "y"], centers, max_rounds=1)


def test_a_stopped_write_is_not_in_the_way_of_the_next(spark):
    root = Scratch(spark, "versions-test").folder
    assert publish(spark.range(3), root) == 1
    stopped = f"{root}/data/started/_temporary/0"
    path = spark._jvm.org.apache.hadoop.fs.Path(stopped)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)
    assert publish(spark.range(5), root) == 2
    assert read_current(spark, root).count() == 5


def test_an_active_session_keeps_its_settings(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert build_session("local[4]").conf.get("spark.sql.shuffle.partitions") == before == "4"
