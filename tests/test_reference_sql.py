"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from frames import diff_rows, duck_connection, rows_of_duck, rows_of_spark
from moodledger.plans import ingest, model, study
from moodledger.plans.reference_sql import available, reference_sql


def _function(name):
    for mod in (study, model, ingest):
        fn = getattr(mod, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


@pytest.fixture(scope="module")
def duck(small_dir):
    return duck_connection(small_dir)


@pytest.mark.parametrize("name", available())
def test_matches_reference(spark, small_dir, duck, name):
    cols, got = rows_of_spark(_function(name)(spark, small_dir))
    want = rows_of_duck(duck, reference_sql(name), cols)
    assert diff_rows(got, want) is None, diff_rows(got, want)


@pytest.mark.parametrize("name", ["pnl_by_regime", "enrich_fills", "account_day_features", "ingest_fill_exports"])
def test_matches_reference_on_dirty_tables(spark, data_root, name):
    odd = f"{data_root}/odd"
    cols, got = rows_of_spark(_function(name)(spark, odd))
    want = rows_of_duck(duck_connection(odd), reference_sql(name), cols)
    assert diff_rows(got, want) is None, diff_rows(got, want)
