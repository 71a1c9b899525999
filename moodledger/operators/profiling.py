"""Data profiling: column types and gaps, duplicates, date coverage, previews, join losses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ..functions.numbers import is_missing
from ..functions.times import parse_fill_time
from .cleaning import with_fill_times
from .joins import broadcast_if_small


def _is_double(f: T.StructField) -> bool:
    return isinstance(f.dataType, (T.DoubleType, T.FloatType))


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name``, ``row_count``, ``null_count`` (NULL, or NaN in doubles).

    All counts come from a single aggregate over the table.
    """
    fields = df.schema.fields
    row = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(is_missing(F.col(f.name), _is_double(f))).alias(f"__n{i}") for i, f in enumerate(fields)],
    )
    pairs = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"), F.col(f"__n{i}").alias("null_count"))
        for i, f in enumerate(fields)
    ])
    return row.select(F.col("__rows").alias("row_count"), F.explode(pairs).alias("c")).select(
        "c.column_name", "c.position", "row_count", "c.null_count"
    )


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Name, place, Spark type and present/missing counts of every column of ``df``."""
    types = df.sparkSession.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in df.schema.fields], "column_name string, data_type string"
    )
    counts = null_counts(df)
    return counts.join(F.broadcast(types), "column_name").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("position").cast("int").alias("position"),
        "data_type",
        "row_count",
        "null_count",
        (F.col("row_count") - F.col("null_count")).alias("non_null_count"),
    )


def duplicate_count(df: DataFrame, table_name: str) -> DataFrame:
    """Rows equal in every column to an earlier row (``row_count - distinct rows``); nothing is removed.

    Rows are compared by a 128-bit fingerprint of all columns plus a NULL mask,
    so the shuffle moves three numbers per row instead of whole rows. NULL
    equals NULL and NaN equals NaN, as in ``DISTINCT``.
    """
    cols = [F.col(c) for c in df.columns]
    mask = F.concat(*[F.when(c.isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    keyed = df.select(
        mask.alias("m"),
        F.xxhash64(mask, *cols).alias("h1"),
        F.xxhash64(*reversed(cols), mask).alias("h2"),
    )
    distinct_rows = keyed.groupBy("m", "h1", "h2").agg(F.count(F.lit(1)).alias("n"))
    return distinct_rows.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
        (F.coalesce(F.sum("n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"),
    ).select(F.lit(table_name).alias("table_name"), "row_count", "duplicate_rows")


def date_range(df: DataFrame, col: str, source: str) -> DataFrame:
    """First and last day and the number of distinct days of a date column (NULLs ignored)."""
    return df.where(F.col(col).isNotNull()).agg(
        F.min(col).alias("first_date"), F.max(col).alias("last_date"), F.count_distinct(col).alias("days")
    ).select(F.lit(source).alias("source"), "first_date", "last_date", "days")


def preview(df: DataFrame, order_by: list, n: int = 5, cols: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows by an explicit order, numbered from 1 (a distributed top-k)."""
    top = df.orderBy(*order_by).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order_by)).cast("int"))
    return ranked.select("rank", *(cols or df.columns))


def source_date_ranges(fills: DataFrame, index: DataFrame) -> DataFrame:
    """The days that fills and the index cover, one row each."""
    return date_range(with_fill_times(fills), "date", "fills").unionByName(date_range(index, "date", "fear_greed"))


def latest_fills(rows: DataFrame, n: int = 5) -> DataFrame:
    """The newest enriched fills."""
    order = [F.desc("trade_ts"), F.desc("trade_epoch"), F.desc("trade_id"), F.asc("account")]
    cols = ["account", "trade_id", "trade_ts", "coin", "side", "size_usd", "closed_pnl", "classification"]
    return preview(rows, order, n, cols)


def unmatched_days(fills: DataFrame, index: DataFrame, text_col: str = "timestamp_ist") -> DataFrame:
    """Days with readable fills but no index row: fills and distinct accounts per day."""
    parsed = fills.select("account", F.to_date(parse_fill_time(text_col)).alias("date")).where(F.col("date").isNotNull())
    index_days = broadcast_if_small(index.select("date").distinct())
    return parsed.join(index_days, "date", "left_anti").groupBy("date").agg(
        F.count(F.lit(1)).alias("fills"), F.count_distinct("account").alias("accounts")
    )


def unparsed_times(fills: DataFrame, text_col: str = "timestamp_ist") -> DataFrame:
    """Fills whose time text cannot be read, grouped by that exact text (NULL is one group)."""
    return (
        fills.where(parse_fill_time(text_col).isNull())
        .groupBy(text_col)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def landing_delay_profile(fills: DataFrame) -> DataFrame:
    """Fills per whole day of delay between trade time and landing time, with their share.

    Both times are UTC (``trade_epoch`` in milliseconds, ``received_at`` wall
    clock), so the delay does not depend on any zone. It bounds how late a fill
    can arrive, which sets the lateness a stream must wait for.
    """
    epoch = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    landed_ms = F.timestamp_diff("MICROSECOND", epoch, F.col("received_at")) / 1000
    delay_days = F.floor((landed_ms - F.col("trade_epoch")) / F.lit(86_400_000)).cast("bigint")
    counts = (
        fills.where(F.col("received_at").isNotNull() & ~F.isnan("trade_epoch") & F.col("trade_epoch").isNotNull())
        .groupBy(delay_days.alias("delay_days"))
        .agg(F.count(F.lit(1)).alias("fills"), F.count_distinct("account").alias("accounts"))
    )
    # One row per delay in days: a few dozen rows.
    total = F.sum("fills").over(Window.partitionBy())
    return counts.select("delay_days", "fills", "accounts", (F.col("fills") / total).alias("share"))
