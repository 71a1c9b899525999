"""Streams over made-up fills and export lines."""

from fixtures import FILL_SCHEMA, fill_row
from moodledger.scratch import Scratch
from moodledger.streaming.fills import read_account_day_pnl, run_account_day_stream


def test_a_fill_that_lands_sixty_days_late_counts(spark):
    scratch = Scratch(spark, "late-fills-test")
    index = spark.sql("SELECT 0L sentiment_epoch, 50L value, 'Neutral' classification, date d FROM (SELECT explode(sequence(DATE'2024-01-01', DATE'2024-04-01')) date)")
    index = index.withColumnRenamed("d", "date")
    for i, day in enumerate(("5-1-2024", "20-3-2024", "5-1-2024")):
        fills = spark.createDataFrame([fill_row(i, "a", "X", "BUY", f"{day} 10:00", 1.0, 0.0, 2.0, 1.0)], FILL_SCHEMA)
        fills.coalesce(1).write.mode("append").parquet(scratch.path("landing"))
        run_account_day_stream(spark, scratch.path("landing"), index, scratch.path("out"), scratch.path("checkpoint"))
    got = {str(r.date): (r.fills, r.daily_pnl) for r in read_account_day_pnl(spark, scratch.path("out")).collect()}
    assert got == {"2024-01-05": (2, 4.0), "2024-03-20": (1, 2.0)}
