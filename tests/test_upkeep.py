"""Account-days updated after a merge equal those built from all merged fills; small tables are made up for the tests."""

import datetime as dt
from frames import diff_rows, rows_of_spark
from moodledger.operators.upkeep import build_account_days, merged_days, refresh_account_days
from moodledger.plans import landing, model
from moodledger.plans.ingest import merge_fill_exports
from moodledger.sources.tables import read_fear_greed, read_fills
from moodledger.sources.versioned import publish, read_current

HEADER = (
    "Account,Coin,Execution Price,Size Tokens,Size USD,Side,Timestamp IST,Start Position,Direction,Closed PnL,"
    "Transaction Hash,Order ID,Crossed,Fee,Trade ID,Timestamp"
)


def visible(days):
    return rows_of_spark(days.select(*[c for c in days.columns if not c.startswith("__")]))[1]


def test_merge_of_whole_exports(spark, small_dir, tmp_path):
    index = read_fear_greed(spark, small_dir)
    want = visible(build_account_days(merge_fill_exports(spark, small_dir), index))
    assert diff_rows(rows_of_spark(model.account_days_after_merge(spark, small_dir))[1], want) is None
    fills, days = str(tmp_path / "fills"), str(tmp_path / "days")
    publish(read_fills(spark, small_dir), fills)
    publish(build_account_days(read_fills(spark, small_dir), index), days)
    assert landing.run_merge_with_days(spark, fills, days, small_dir) == (2, 2)
    assert diff_rows(visible(read_current(spark, days)), want) is None
