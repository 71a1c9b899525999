"""Physical plans of the core queries: no Python evaluation, no single-partition exchange over fills."""

import contextlib
import io

import pytest

from moodledger.plans import ingest, study

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "FlatMapCoGroupsInPandas")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("query", [
    study.pnl_by_regime, study.regime_report, study.daily_market_activity, study.daily_account_pnl,
    ingest.ingest_fill_exports, ingest.merge_fill_exports,
])
def test_core_plans_stay_in_the_jvm_and_partitioned(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("query", [study.duplicate_row_counts, study.join_null_counts])
def test_global_aggregates_combine_partials(spark, small_dir, query):
    # One output row: partial aggregates everywhere, only their final merge in one partition.
    plan = _plan(query(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "partial_" in plan


def test_fill_scan_prunes_and_pushes_filters(spark, small_dir):
    plan = _plan(study.unparsed_fill_times(spark, small_dir))
    scan = plan[plan.index("Scan parquet"):]
    assert "ReadSchema: struct<timestamp_ist:string>" in scan


def test_index_is_broadcast(spark, small_dir):
    assert "BroadcastHashJoin" in _plan(study.pnl_by_regime(spark, small_dir))
