"""Sources and sinks round-trip through fresh folders."""

import datetime as dt
import os

import pytest

from moodledger.operators import clustering


def _write_text(path, lines):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.csv"), "w") as f:
        f.write("\n".join(lines) + "\n")


def test_saved_clustering_reassigns_the_same(spark, tmp_path):
    rows = [(f"a{i:02d}", float(i % 2) * 10 + i * 0.01, float(i % 3)) for i in range(30)]
    accounts = spark.createDataFrame(rows, "account string, x double, y double")
    scaling = {"x": (accounts.agg({"x": "avg"}).collect()[0][0], 1.0), "y": (0.0, 1.0)}
    from pyspark.sql import functions as F
    points = accounts.select("account", (F.col("x") - scaling["x"][0]).alias("x"), "y")
    assigned = clustering.fit_kmeans(points, ["x", "y"], 2, n_init=2).persist()
    path = str(tmp_path / "clustering")
    clustering.save_clustering(points, assigned, scaling, 2, {2: 0.9}, path)
    again = clustering.assign_saved(accounts, clustering.load_clustering(spark, path))
    got = {r["account"]: r["cluster"] for r in again.collect()}
    want = {r["account"]: r["cluster"] for r in assigned.collect()}
    assert got == want


def test_landing_jobs_write_every_row_once(spark, small_dir, tmp_path):
    from moodledger.plans import ingest as ingest_queries
    from moodledger.plans import landing, study
    from moodledger.sources.tables import read_fear_greed, read_fill_exports, read_fills

    fills = read_fills(spark, small_dir).count()
    got = {r["output"]: r["rows"] for r in landing.run_validate_fills(spark, small_dir, str(tmp_path / "v")).collect()}
    assert got["typed_fills"] == study.validate_fills(spark, small_dir).count()
    assert got["typed_fills"] + got["quarantined_fills"] == fills
    idx = {r["output"]: r["rows"] for r in landing.run_load_fear_greed(spark, small_dir, str(tmp_path / "i")).collect()}
    assert idx["fear_greed"] + idx["quarantined_fear_greed"] == read_fear_greed(spark, small_dir).count()
    exp = {r["output"]: r["rows"] for r in landing.run_ingest_exports(spark, small_dir, str(tmp_path / "e")).collect()}
    assert exp["export_rows"] == ingest_queries.ingest_fill_exports(spark, small_dir).count()
    assert exp["quarantined_lines"] <= read_fill_exports(spark, small_dir).count()
    enriched = landing.run_enrich(spark, small_dir, str(tmp_path / "enriched"))
    assert enriched.count() == study.enrich_fills(spark, small_dir).count()
