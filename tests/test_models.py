"""Evaluation, clustering and classifier behaviour on built inputs with known answers."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodledger.operators import clustering
from moodledger.operators.features import CATEGORY_FEATURES, NUMERIC_FEATURES

LABELS = ["Loss", "Neutral", "Profit"]
# A published 3x3 confusion matrix (rows: actual Loss, Neutral, Profit) and the report it implies.
MATRIX = [[12, 5, 18], [4, 23, 4], [16, 5, 9]]


@pytest.fixture(scope="module")
def published_pairs(spark):
    rows = [(a, p) for i, a in enumerate(LABELS) for j, p in enumerate(LABELS) for _ in range(MATRIX[i][j])]
    return spark.createDataFrame(rows, "profitability_bucket string, predicted_bucket string")


def test_silhouette_two_pairs(spark):
    pts = spark.createDataFrame([("p0", 0, 0.0), ("p1", 0, 1.0), ("p2", 1, 4.0), ("p3", 1, 6.0)], "account string, cluster int, x double")
    row = clustering.silhouette(pts, ["x"]).collect()[0]
    assert row["silhouette"] == pytest.approx(0.653734, abs=1e-6)
    assert (row["accounts"], row["clusters"]) == (4, 2)


def test_silhouette_blocks_agree(spark):
    rng = random.Random(3)
    rows = [(f"a{i}", i % 3, rng.gauss(i % 3, 1.0), rng.gauss(0, 1.0)) for i in range(60)]
    pts = spark.createDataFrame(rows, "account string, cluster int, x double, y double")
    one = clustering.silhouette(pts, ["x", "y"], block_rows=1000).collect()[0]["silhouette"]
    many = clustering.silhouette(pts, ["x", "y"], block_rows=7).collect()[0]["silhouette"]
    assert many == pytest.approx(one, rel=1e-12)


def test_archetype_rules(spark):
    profiles = spark.createDataFrame(
        [(0, 58.9, 1108.0, 3965.0, 0.31, 11939.0), (1, 443.1, 6692.0, 89797.0, 0.53, 167822.0)],
        "cluster int, avg_daily_trades double, avg_leverage double, avg_daily_pnl double, avg_win_rate double, pnl_volatility double",
    )
    got = {r["cluster"]: r["archetype"] for r in clustering.archetype_names(profiles).collect()}
    assert got == {0: "Low-Activity Traders", 1: "Aggressive High-Volume"}


def test_choose_k_finds_planted_blobs(spark):
    rng = random.Random(11)
    centers = [(0.0, 0.0), (10.0, 10.0), (-10.0, 10.0)]
    rows = [(f"a{i:03d}", cx + rng.gauss(0, 0.5), cy + rng.gauss(0, 0.5)) for i, (cx, cy) in enumerate(centers * 30)]
    pts = spark.createDataFrame(rows, "account string, x double, y double")
    best, scores, assigned, _ = clustering.choose_k(pts, ["x", "y"], n_init=4)
    assert best == 3 and set(scores) == {2, 3, 4, 5, 6}
    sizes = [r["count"] for r in assigned.groupBy("cluster").count().orderBy("cluster").collect()]
    assert sizes == [30, 30, 30]


def test_kmeans_assignment_is_nearest_mean(spark):
    rng = random.Random(5)
    rows = [(f"a{i:03d}", rng.random() * 10, rng.random() * 10) for i in range(80)]
    pts = spark.createDataFrame(rows, "account string, x double, y double")
    assigned = clustering.fit_kmeans(pts, ["x", "y"], 4, n_init=3).collect()
    means = {}
    for r in assigned:
        means.setdefault(r["cluster"], []).append((r["x"], r["y"]))
    cent = {c: (sum(p[0] for p in v) / len(v), sum(p[1] for p in v) / len(v)) for c, v in means.items()}
    first = {}
    for r in assigned:
        first[r["cluster"]] = min(first.get(r["cluster"], r["account"]), r["account"])
    order = sorted(cent, key=lambda c: (-len(means[c]), first[c]))
    assert order == list(range(len(cent)))
    for r in assigned:
        d = {c: (r["x"] - m[0]) ** 2 + (r["y"] - m[1]) ** 2 for c, m in cent.items()}
        assert d[r["cluster"]] <= min(d.values()) * (1 + 1e-9) + 1e-12


def _planted_panel(spark, n=600):
    rng = random.Random(9)
    rows = []
    for i in range(n):
        signal = rng.uniform(-1, 1)
        bucket = "Loss" if signal < -0.33 else ("Neutral" if signal < 0.33 else "Profit")
        nums = {c: rng.gauss(0, 1) for c in NUMERIC_FEATURES}
        nums["realized_pnl"] = signal
        rows.append((f"acct{i % 40:02d}", f"2024-01-{1 + i % 28:02d}", *[nums[c] for c in NUMERIC_FEATURES],
                     *["Fear" if i % 2 else "Greed", "Low", "Frequent", "Consistent"], bucket))
    schema = ", ".join(["account string", "date string"] + [f"{c} double" for c in NUMERIC_FEATURES]
                       + [f"{c} string" for c in CATEGORY_FEATURES] + ["profitability_bucket string"])
    return spark.createDataFrame(rows, schema).withColumn("date", F.to_date("date"))


def test_sampled_silhouette_scores_the_sample_against_all_points(spark):
    rows = [(f"a{i:03d}", i % 3, float(i % 3) * 5 + i * 0.01, float(i % 7)) for i in range(120)]
    points = spark.createDataFrame(rows, "account string, cluster int, x double, y double")
    exact = {r["account"]: r["s"] for r in clustering.silhouette_by_point(points, ["x", "y"]).collect()}
    part = clustering.silhouette_by_point(points, ["x", "y"], block_rows=16, sample_fraction=0.3).collect()
    assert 0 < len(part) < 120
    assert all(r["s"] == pytest.approx(exact[r["account"]], rel=1e-9) for r in part)


def test_clusterings_scored_together_match_each_alone(spark):
    rows = [(f"a{i:03d}", i % 2, i % 5, float(i % 2) * 9 + i * 0.1) for i in range(60)]
    points = spark.createDataFrame(rows, "account string, two int, five int, x double")
    both = clustering.silhouette_by_point(points, ["x"], block_rows=13, labels=["two", "five"]).groupBy("labelling").avg("s").collect()
    for r in both:
        alone = clustering.silhouette(points.withColumnRenamed(["two", "five"][r[0]], "cluster"), ["x"]).first()
        assert r["avg(s)"] == pytest.approx(alone["silhouette"], rel=1e-9)


def test_each_point_is_copied_a_bounded_number_of_times():
    copies = [clustering.block_count(points, 2048) for points in (1, 20_000, 200_000, 1_400_000)]
    assert copies == [1, 10, 24, 24]


def test_distances_between_close_points_far_from_the_origin_are_exact():
    rng = np.random.default_rng(7)
    a = rng.normal(size=(90, 3)) * 1e-6 + 5000
    b = np.vstack([a[:40], rng.normal(size=(1500, 3)) * 1e-6 + 5000])
    belongs = np.eye(2)[np.arange(len(b)) % 2]
    expected = np.sqrt(((a[:, None] - b) ** 2).sum(axis=2)) @ belongs
    np.testing.assert_allclose(clustering.distance_sums(a, b, belongs), expected, rtol=1e-12)


def test_nearest_sums_of_several_sets_of_centres():
    rng = np.random.default_rng(5)
    points = rng.normal(size=(1300, 3))
    centers = [rng.normal(size=(k, 3)) for k in (3, 2, 3)]
    centers[2][1] = centers[2][0]  # of equal centres the first one gets the points
    got = clustering.nearest_sums(points, centers)
    want = []
    for c in centers:
        squares = ((points[:, None] - c) ** 2).sum(axis=2)
        nearest = squares.argmin(axis=1)
        want += [[*points[nearest == j].sum(axis=0), (nearest == j).sum(), squares[nearest == j, j].sum()] for j in range(len(c))]
    assert np.allclose(got, want)


def test_starts_share_one_pass_per_step(spark, monkeypatch):
    points = spark.range(0, 300, 1, 2).select(
        F.col("id").cast("string").alias("account"), (F.col("id") % 3 * 10 + F.rand(1)).alias("x"), F.rand(2).alias("y")
    ).localCheckpoint()
    steps, step = [], clustering._step
    monkeypatch.setattr(clustering, "_step", lambda p, centers: steps.append(len(centers)) or step(p, centers))
    found = clustering.kmeans_starts(points, ["x", "y"], [2, 3], n_init=4)
    assert steps[0] == 8 and steps == sorted(steps, reverse=True)
    assert np.allclose(sorted(c[0] for c in found[3]), [0.5, 10.5, 20.5], atol=0.2)
