"""Preprocessing fitted on training rows: clamps, median fill, scaling, category levels, class weights.

Fitted statistics are small tables (one row per feature, level or class); the
transforms built from them are plain column expressions with literals, so they
run inside whole-stage code generation and can be frozen into an MLlib
``SQLTransformer``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.numbers import clamp
from ..functions.stats import exact_quantiles

CLIP_BOUND = 1e12


def numeric_stats(train: DataFrame, cols: Sequence[str], bound: float = CLIP_BOUND) -> DataFrame:
    """Per feature: training NULL count, exact median, then mean and population std after median fill.

    Features without any non-null training value are left out.
    """
    cols = list(cols)
    clipped = train.select(*[clamp(F.col(c).cast("double"), bound).alias(c) for c in cols])
    meds = exact_quantiles(clipped, cols, [0.5])
    live = [c for c in cols if meds[c][0] is not None]
    spark = train.sparkSession
    if not live:
        return spark.createDataFrame([], "feature string, null_count bigint, median double, mean double, std double")
    filled = clipped.select(*[F.coalesce(F.col(c), F.lit(meds[c][0])).alias(c) for c in live], *[
        F.col(c).isNull().cast("int").alias(f"__null_{i}") for i, c in enumerate(live)
    ])
    row = filled.agg(
        *[F.sum(f"__null_{i}").alias(f"n{i}") for i in range(len(live))],
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(live)],
        *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(live)],
    ).collect()[0]
    data = [(c, int(row[f"n{i}"] or 0), float(meds[c][0]), float(row[f"m{i}"]), float(row[f"s{i}"])) for i, c in enumerate(live)]
    return spark.createDataFrame(data, "feature string, null_count bigint, median double, mean double, std double")


def scale_expr(col: str, median: float, mean: float, std: float, bound: float = CLIP_BOUND) -> Column:
    """Clamp, fill with the median, then ``(x - mean) / std`` (0 when std is 0)."""
    x = F.coalesce(clamp(F.col(col).cast("double"), bound), F.lit(median))
    return F.lit(0.0) if std == 0 else (x - F.lit(mean)) / F.lit(std)


def scale_sql(col: str, median: float, mean: float, std: float, bound: float = CLIP_BOUND) -> str:
    """The same transform as SQL text, for a frozen ``SQLTransformer``."""
    if std == 0:
        return "CAST(0.0 AS DOUBLE)"
    c = f"CAST(`{col}` AS DOUBLE)"
    clamped = f"(CASE WHEN {c} > {bound!r} THEN {bound!r} WHEN {c} < {-bound!r} THEN {-bound!r} ELSE {c} END)"
    return f"((COALESCE({clamped}, {median!r}) - {mean!r}) / {std!r})"


def category_levels(train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per category feature: its training levels in code-point order, counts and the mode.

    ``level_index`` is the indicator position; ``is_mode`` marks the most frequent
    level (ties to the smallest), used to fill missing values.
    """
    long = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("level")) for c in cols
    ])).alias("v")).select("v.*").where(F.col("level").isNotNull())
    counts = long.groupBy("feature", "level").agg(F.count(F.lit(1)).alias("train_rows"))
    by_level = Window.partitionBy("feature").orderBy("level")
    by_count = Window.partitionBy("feature").orderBy(F.desc("train_rows"), F.asc("level"))
    return counts.select(
        "feature",
        "level",
        (F.row_number().over(by_level) - 1).cast("int").alias("level_index"),
        "train_rows",
        (F.row_number().over(by_count) == 1).alias("is_mode"),
    )


def class_weights(train: DataFrame, label: str = "profitability_bucket") -> DataFrame:
    """Balanced weight ``n / (classes x class count)`` per class present in training."""
    counts = train.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("train_rows"))
    everything = Window.partitionBy()  # one row per class: a handful of rows
    return counts.select(
        label,
        "train_rows",
        (F.sum("train_rows").over(everything) / (F.count(F.lit(1)).over(everything) * F.col("train_rows"))).alias("weight"),
    )


def population_scaling(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population std of each column, in one aggregate."""
    cols = list(cols)
    row = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)], *[
        F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)
    ]).collect()[0]
    return {c: (float(row[f"m{i}"] or 0.0), float(row[f"s{i}"] or 0.0)) for i, c in enumerate(cols)}


def standardize(df: DataFrame, cols: Sequence[str], stats: dict[str, tuple[float, float]], keep: Sequence[str] = ("account",)) -> DataFrame:
    """``(x - mean) / std`` per column (0 when std is 0), keeping the ``keep`` columns."""
    out = []
    for c in cols:
        mean, std = stats[c]
        out.append((F.lit(0.0) if std == 0 else (F.col(c).cast("double") - F.lit(mean)) / F.lit(std)).alias(c))
    return df.select(*keep, *out)
