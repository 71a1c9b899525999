"""Hand-worked cases; the fills and index days are made up for the tests."""

import datetime as dt

from fixtures import FILL_SCHEMA, fill_row
from moodledger.operators import reactions
from moodledger.plans import ingest, study
from moodledger.sources.tables import read_fills

D = dt.date


def _fills(spark, rows):
    """Rows of account, day of January 2024, side and PnL."""
    return spark.createDataFrame(
        [fill_row(i, a, "X", side, f"{day}-1-2024 10:00", 1.0, 0.0, pnl, 1.0) for i, (a, day, side, pnl) in enumerate(rows)], FILL_SCHEMA
    )


def _index(spark, rows):
    rows = [(0, value, regime, D(2024, 1, day)) for day, value, regime in rows]
    return spark.createDataFrame(rows, "sentiment_epoch long, value long, classification string, date date")


def test_drawdowns(spark):
    fills = _fills(spark, [("a", 1, "BUY", 5.0), ("a", 2, "BUY", -3.0), ("a", 3, "BUY", -1.0), ("a", 4, "BUY", 4.0),
                           ("b", 1, "BUY", -2.0), ("b", 2, "BUY", 1.0), ("c", 1, "BUY", 0.0)])
    got = {r.account: tuple(r)[1:] for r in reactions.account_drawdowns(fills).collect()}
    assert got == {
        "a": (4, 5.0, 4.0, D(2024, 1, 1), D(2024, 1, 3), D(2024, 1, 4)),
        "b": (2, -1.0, 2.0, None, D(2024, 1, 1), None),
        "c": (1, 0.0, 0.0, None, None, None),
    }


def test_pnl_around_a_change(spark):
    index = _index(spark, [(1, 10, "Fear"), (2, 80, "Greed"), (3, 80, "Greed"), (5, 9, "Fear"), (6, 9, "Fear"), (6, 9, "Greed")])
    fills = _fills(spark, [("a", 1, "BUY", 2.0), ("a", 1, "BUY", 4.0), ("b", 1, "BUY", 1.0), ("a", 3, "BUY", -1.0)])
    got = {r.day_offset: tuple(r) for r in reactions.regime_change_pnl(fills, index).collect()}
    assert sorted(got) == list(range(-3, 4))
    assert got[-1] == ("Fear", "Greed", -1, 1, 2, 3, 7.0, 3.5)
    assert got[0] == ("Fear", "Greed", 0, 1, 0, 0, 0.0, None)


def test_lead_and_lag(spark):
    index = _index(spark, [(day, value, "Fear") for day, value in ((1, 10), (2, 20), (3, 40))])
    fills = _fills(spark, [("a", day, side, pnl) for day, side, pnl in ((2, "BUY", 1.0), (3, "sell", 2.0), (4, "buy", 4.0))])
    got = {r.lag_days: r for r in reactions.sentiment_lead_lag(fills, index).collect()}
    assert sorted(got) == list(range(-7, 8))
    assert got[1].days == 3 and abs(got[1].pnl_corr - 1) < 1e-12 and got[1].fills_corr is None
    assert got[3].days == 1 and got[3].pnl_corr is None and got[-7].days == 0


def test_restated_days(spark, small_dir):
    before = _fills(spark, [("a", 1, "BUY", 2.0), ("a", 2, "BUY", 4.0)])
    after = _fills(spark, [("a", 1, "BUY", 2.0), ("a", 2, "BUY", 5.0), ("b", 2, "BUY", 0.0)])
    got = {r.account: (r.fills_before, r.fills_after, r.pnl_before, r.pnl_after) for r in reactions.restated_account_days(before, after).collect()}
    assert got == {"a": (1, 1, 4.0, 5.0), "b": (0, 1, 0.0, 0.0)}
    assert study.restated_account_days(spark, small_dir).count() > 0
    merged = ingest.merge_fill_exports(spark, small_dir)
    assert merged.count() > read_fills(spark, small_dir).count()
