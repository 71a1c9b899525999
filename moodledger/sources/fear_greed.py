"""Checked loading of the daily fear/greed index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The five regime labels, from fear to greed, exactly as published.
REGIMES = ["Extreme Fear", "Fear", "Neutral", "Greed", "Extreme Greed"]


def load_index(index: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(valid days, quarantined rows, repeated dates)``.

    A row is valid when ``value`` is present and within 0..100 and
    ``classification`` is exactly one of ``REGIMES``. Other rows carry the
    reason ``bad_value`` (checked first) or ``bad_label``. Repeated dates are
    kept as they are and reported with their row counts.
    """
    value_ok = F.col("value").isNotNull() & (F.col("value") >= 0) & (F.col("value") <= 100)
    label_ok = F.col("classification").isNotNull() & F.col("classification").isin(REGIMES)
    reason = F.when(~value_ok, F.lit("bad_value")).when(~label_ok, F.lit("bad_label"))
    tagged = index.withColumn("reason", reason)
    valid = tagged.where(F.col("reason").isNull()).select(
        "sentiment_epoch", F.col("value").cast("double").alias("value"), "classification", "date"
    )
    bad = tagged.where(F.col("reason").isNotNull()).select(*index.columns, "reason")
    repeated = index.groupBy("date").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    return valid, bad, repeated
