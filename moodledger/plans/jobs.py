"""End-to-end batch jobs: the sentiment study, the next-day model run, and the dashboard views.

Each job materializes its shared intermediate tables once (checkpointed in the
shared checkpoint folder, or written to the output folder) and derives every
result from them, instead of recomputing enrichment per result.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import exact_sum
from ..operators import evaluation, features, metrics, profiling, reports
from ..operators.classifier import fit_classifier, save_classifier, score, trained_classes
from ..operators.cleaning import clean_enriched, filter_accounts
from ..operators.clustering import PROFILE_FEATURES
from ..operators.documents import metrics_document
from ..operators.enrich import joined_fills, kept_fills
from ..operators.joins import attach_segments
from ..operators.ordering import number_rows
from ..operators.segments import account_segments
from ..scratch import Scratch
from ..session import checkpointed
from ..sources.files import read_enriched_csv, read_results, write_enriched, write_metrics, write_results
from ..sources.tables import read_fear_greed, read_fill_exports, read_fills
from .model import PREDICTION_COLUMNS, cluster_days

LATEST_COLUMNS = ["account", "date", "realized_pnl", "trades_count"]


def _write_all(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    write_results(tables, out_dir)
    counts = [(name, spark.read.parquet(os.path.join(out_dir, name)).count(), os.path.join(out_dir, name)) for name in tables]
    return spark.createDataFrame(counts, "table_name string, rows bigint, path string")


def run_study(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Profile both sources, join them, and write every account, day, regime and segment table.

    Returns one row per written table with its row count and path.
    """
    fills, index = read_fills(spark, data_dir), read_fear_greed(spark, data_dir)
    kept = checkpointed(kept_fills(fills, index))
    segments = checkpointed(account_segments(kept))
    tables = {
        "column_profile": profiling.column_profile(fills, "fills").unionByName(profiling.column_profile(index, "fear_greed")),
        "join_null_counts": profiling.null_counts(joined_fills(fills, index)),
        "duplicate_row_counts": profiling.union_all([
            profiling.duplicate_count(fills, "fills"), profiling.duplicate_count(index, "fear_greed"),
            profiling.duplicate_count(read_fill_exports(spark, data_dir), "fill_exports"),
        ]),
        "source_date_ranges": profiling.source_date_ranges(fills, index),
        "latest_fills": profiling.latest_fills(kept),
        "latest_index_days": profiling.preview(index, [F.desc("date"), F.asc("sentiment_epoch")]),
        "unmatched_fill_days": profiling.unmatched_days(fills, index),
        "unparsed_fill_times": profiling.unparsed_times(fills),
        "enriched_fills": attach_segments(kept, segments),
        "daily_account_pnl": metrics.daily_pnl(kept),
        "win_rate_by_account": metrics.win_rate_by_account(kept),
        "avg_trade_size_by_account": metrics.avg_trade_size(kept),
        "fills_per_day": metrics.fills_per_day(kept),
        "long_short_ratio_by_day": metrics.long_short_ratio(kept),
        "pnl_by_regime": metrics.pnl_by_regime(kept),
        "win_rate_by_regime": metrics.win_rate_by_regime(kept),
        "worst_loss_by_regime": metrics.worst_loss_by_regime(kept),
        "fill_count_by_regime": metrics.fill_count_by_regime(kept),
        "position_size_by_regime": metrics.position_size_by_regime(kept),
        "side_by_regime": metrics.side_by_regime(kept),
        "regime_report": metrics.regime_report(kept),
        "daily_market_activity": metrics.daily_market_activity(kept),
        "account_segments": segments,
        "account_scorecard": metrics.account_scorecard(kept, segments),
        "pnl_share_by_segment": metrics.pnl_share_by_segment(kept, segments),
        "segment_pnl_by_regime": metrics.segment_pnl_by_regime(kept, segments),
    }
    return _write_all(tables, out_dir)


def run_model(
    spark: SparkSession, data_dir: str | None, out_dir: str, trees: int = 350, n_init: int = 20, seed: int = 42,
    enriched_csv: str | None = None, max_training_rows: int | None = None,
) -> dict:
    """Clean the enriched hand-off, build account-days, label, split, train, evaluate, cluster and save.

    Writes six tables (labelled, predictions, latest, accounts, profiles,
    daily), the metrics document and two models under ``out_dir``. The bucket
    thresholds and the segments see all days before the split, so they carry
    information from the test period. With ``enriched_csv``, a CSV file of
    enriched fills, nothing is read from ``data_dir``. ``max_training_rows``
    bounds the rows that the forest is fitted on; by default it gets all.
    """
    if enriched_csv:
        rows = checkpointed(clean_enriched(read_enriched_csv(spark, enriched_csv)))
    else:
        fills, index = read_fills(spark, data_dir), read_fear_greed(spark, data_dir)
        kept = kept_fills(fills, index)
        segments = checkpointed(account_segments(kept))
        handoff = os.path.join(out_dir, "enriched")
        write_enriched(attach_segments(kept, segments), handoff)
        rows = clean_enriched(spark.read.parquet(handoff))
    daily = features.account_day_features(rows)
    lab = features.labelled(daily)
    train, test, cutoff = features.time_split(lab)

    model = fit_classifier(train, trees=trees, seed=seed, max_rows=max_training_rows)
    save_classifier(model, os.path.join(out_dir, "models", "classifier"))
    preds = checkpointed(score(model, test, PREDICTION_COLUMNS))
    latest_rows = features.latest_per_account(lab, cols=[c for c in lab.columns if c not in ("account", "date")])
    latest = score(model, latest_rows, LATEST_COLUMNS, "predicted_next_day_bucket")
    classes = trained_classes(model)
    report = evaluation.classification_report(preds)
    card = evaluation.model_scorecard(preds, train.count(), test.count()).collect()[0]
    matrix = evaluation.confusion_rows(evaluation.confusion_matrix(preds, classes), classes)

    groups = cluster_days(lab, n_init, seed)
    groups.save(os.path.join(out_dir, "models", "clustering"))
    profiles = groups.profiles.select("cluster", *PROFILE_FEATURES, "archetype")

    doc = metrics_document(
        spark, card["accuracy"], card["balanced_accuracy"], report, classes, matrix, card["train_rows"],
        card["test_rows"], cutoff, groups.best_k, groups.scores,
    )
    write_metrics(doc, out_dir)
    summary = _write_all({
        "labelled": lab, "predictions": preds, "latest": latest, "accounts": groups.accounts, "profiles": profiles,
        "daily": daily,
    }, out_dir)
    return {"summary": summary, "metrics": spark.read.json(os.path.join(out_dir, "metrics")), "out_dir": out_dir}


# Column whose sum shows that a saved result table arrived whole.
CONTROL_COLUMNS = {
    "labelled": "next_day_realized_pnl", "predictions": "next_day_realized_pnl", "latest": "realized_pnl",
    "accounts": "avg_daily_pnl", "profiles": "avg_daily_pnl",
}


def saved_result_totals(spark: SparkSession, results_dir: str) -> DataFrame:
    """Load every saved result and count it: ``result``, ``rows``, first and last date, and a ``control_total``.

    The total of the metrics document is its accuracy. Every missing result is
    named in one error.
    """
    loaded = read_results(spark, results_dir)
    day = F.lit(None).cast("date")
    totals = [
        loaded[name].agg(
            F.lit(name).alias("result"),
            F.count(F.lit(1)).alias("rows"),
            (F.min("date") if "date" in loaded[name].columns else day).alias("first_date"),
            (F.max("date") if "date" in loaded[name].columns else day).alias("last_date"),
            exact_sum(column).alias("control_total"),
        )
        for name, column in CONTROL_COLUMNS.items()
    ]
    metrics = reports.model_scorecard_from_metrics(loaded["metrics"])
    totals.append(metrics.select(
        F.lit("metrics").alias("result"), F.lit(1).cast("long").alias("rows"), day.alias("first_date"), day.alias("last_date"),
        F.col("accuracy").cast("double").alias("control_total"),
    ))
    return reduce(DataFrame.unionByName, totals)


def dashboard_views(spark: SparkSession, results_dir: str, accounts: list[str] | None = None) -> dict[str, DataFrame]:
    """The model, clustering and exploration views over saved results, for a chosen account list.

    ``accounts=None`` selects the first five accounts in code-point order; an
    empty list selects every account.
    """
    res = read_results(spark, results_dir)
    lab = res["labelled"]
    chosen = accounts
    if chosen is None:
        chosen = [r["account"] for r in lab.select("account").distinct().orderBy("account").limit(5).collect()]
    selected = filter_accounts(lab, chosen)
    latest = reports.latest_table(res["latest"], chosen)
    return {
        "model_scorecard": reports.model_scorecard_from_metrics(res["metrics"]),
        "prediction_distribution": reports.prediction_distribution(res["predictions"]),
        "recent_predictions": reports.recent_predictions(res["predictions"]),
        "archetype_share": reports.archetype_share(res["accounts"]),
        "activity_vs_pnl": reports.activity_vs_pnl(res["accounts"]),
        "cluster_table": reports.cluster_table(res["accounts"]),
        "cluster_profiles": res["profiles"].orderBy("cluster"),
        "list_accounts": number_rows(lab.select("account").distinct(), [F.col("account")]),
        "selection_summary": selected.agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("account").alias("accounts"),
            F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        ),
        "avg_pnl_series": selected.groupBy("date").agg(F.avg("realized_pnl").alias("avg_realized_pnl"), F.count(F.lit(1)).alias("accounts")),
        "latest_table": latest,
        "probabilities_long": reports.probabilities_long(latest),
    }


def sentiment_study_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole study into a fresh folder under the checkpoint root; one row per written table."""
    return run_study(spark, data_dir, Scratch(spark, "study").folder)


def next_day_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole model job into a fresh folder; one row per written table."""
    return run_model(spark, data_dir, Scratch(spark, "model-run").folder)["summary"]


def metrics_document_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metrics document of a full model run."""
    return run_model(spark, data_dir, Scratch(spark, "model-run").folder)["metrics"]


def results_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the model job, load its saved results and build every dashboard view; one row per view."""
    out = run_model(spark, data_dir, Scratch(spark, "model-run").folder)["out_dir"]
    views = dashboard_views(spark, out)
    return spark.createDataFrame([(name, df.count()) for name, df in views.items()], "view string, rows bigint")
