"""Typing, cleaning and row filters for fills.

Every function maps a DataFrame to a DataFrame and composes with
``DataFrame.transform``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numbers import clamp, finite_or_null, is_non_finite_or_null, safe_ratio
from ..functions.times import fill_day, parse_fill_time

# Category columns that default to "Unknown" when absent or missing.
CATEGORY_LABELS = ["classification", "leverage_group", "freq_group", "consistency_group"]
UNKNOWN = "Unknown"

# Numeric fill columns that are coerced from text when a table arrives untyped.
NUMERIC_FILL_COLUMNS = ["execution_price", "size_tokens", "size_usd", "start_position", "closed_pnl", "fee", "value", "leverage_proxy"]


def double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def with_fill_times(fills: DataFrame, text_col: str = "timestamp_ist", month_first: bool = False) -> DataFrame:
    """Add ``trade_ts`` (parsed wall-clock time) and ``date`` (its day)."""
    return fills.withColumn("trade_ts", parse_fill_time(text_col, month_first)).withColumn(
        "date", fill_day("trade_ts")
    )


def null_non_finite(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Replace NaN and infinities by NULL in the given (default: all double) columns."""
    cols = list(cols) if cols is not None else double_columns(df)
    return df.withColumns({c: finite_or_null(c) for c in cols}) if cols else df


def normalize_side(df: DataFrame, col: str = "side") -> DataFrame:
    """Upper-case the side without trimming; NULL stays NULL."""
    return df.withColumn(col, F.upper(col))


def drop_incomplete(df: DataFrame, implied: Sequence[str] = ()) -> DataFrame:
    """Drop every row holding a NULL in any column, or NaN or an infinity in a double column.

    ``implied`` names columns whose check another column's check already makes
    (so the optimizer need not evaluate their expressions again in the filter).
    """
    doubles = set(double_columns(df))
    bad = None
    for c in [c for c in df.columns if c not in set(implied)]:
        cond = is_non_finite_or_null(F.col(c), c in doubles)
        bad = cond if bad is None else (bad | cond)
    return df.where(~bad) if bad is not None else df


def with_win(df: DataFrame, pnl: str = "closed_pnl") -> DataFrame:
    """``win``: realized PnL strictly above zero; a missing PnL is not a win."""
    return df.withColumn("win", F.coalesce(F.col(pnl) > 0, F.lit(False)))


def with_leverage_proxy(df: DataFrame) -> DataFrame:
    """``leverage_proxy = size_usd / (start_position + 1)``; NULL on a zero denominator."""
    return df.withColumn(
        "leverage_proxy", finite_or_null(safe_ratio(F.col("size_usd"), F.col("start_position") + 1))
    )


def losing_trades(df: DataFrame, pnl: str = "closed_pnl") -> DataFrame:
    return df.where(F.col(pnl) < 0)


# Cleaning of an enriched table that arrives as untyped text (CSV hand-off).


def coerce_numeric(df: DataFrame, cols: Sequence[str] = NUMERIC_FILL_COLUMNS) -> DataFrame:
    """Cast the listed columns that exist to double; junk text becomes NULL."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: F.col(c).try_cast("double") for c in present}) if present else df


def with_win_num(df: DataFrame, col: str = "win") -> DataFrame:
    """``win_num``: 1 when ``win`` reads as true in any letter case, else 0 (0 if absent)."""
    if col not in df.columns:
        return df.withColumn("win_num", F.lit(0))
    return df.withColumn(
        "win_num", F.when(F.lower(F.col(col).cast("string")) == "true", 1).otherwise(0)
    )


def resolve_date(df: DataFrame, time_col: str = "trade_ts", text_col: str = "timestamp_ist") -> DataFrame:
    """Ensure a ``date`` column: keep it, else derive it from the trade time; fail if neither exists."""
    if "date" in df.columns:
        return df.withColumn("date", F.col("date").try_cast("date"))
    if time_col in df.columns:
        return df.withColumn("date", F.to_date(F.col(time_col).try_cast("timestamp_ntz")))
    if text_col in df.columns:
        return df.withColumn("date", fill_day(parse_fill_time(text_col)))
    raise ValueError("no 'date' column and no trade time to derive it from")


def fill_categories(df: DataFrame, cols: Sequence[str] = CATEGORY_LABELS) -> DataFrame:
    """Missing or absent category labels become ``Unknown``."""
    out = df.withColumns({c: F.lit(None).cast("string") for c in cols if c not in df.columns})
    return out.na.fill(UNKNOWN, list(cols))


def drop_keyless(df: DataFrame, keys: Sequence[str] = ("account", "date")) -> DataFrame:
    return df.na.drop(subset=list(keys))


def clean_enriched(df: DataFrame) -> DataFrame:
    """Typing of an enriched hand-off table before feature building; absent columns get their defaults."""
    out = coerce_numeric(conform_features(df, ["value", "leverage_proxy"], CATEGORY_LABELS))
    out = null_non_finite(out)
    out = with_win_num(out)
    out = resolve_date(out)
    if "side" in out.columns:
        out = normalize_side(out)
    else:
        out = out.withColumn("side", F.lit(None).cast("string"))
    out = fill_categories(out)
    return drop_keyless(out)


def labelled_rows(daily: DataFrame, target: str = "profitability_bucket") -> DataFrame:
    return daily.where(F.col(target).isNotNull())


def conform_features(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """Add absent numeric features as NULL doubles and absent categories as ``Unknown``."""
    add = {c: F.lit(None).cast("double") for c in numeric if c not in df.columns}
    add.update({c: F.lit(UNKNOWN) for c in categorical if c not in df.columns})
    return df.withColumns(add) if add else df


def clip_features(df: DataFrame, cols: Sequence[str], bound: float = 1e12) -> DataFrame:
    """Clamp numeric features to ``[-bound, bound]``; NULL stays NULL."""
    return df.withColumns({c: clamp(F.col(c).cast("double"), bound) for c in cols})


def filter_accounts(df: DataFrame, accounts: Sequence[str] | DataFrame | None, col: str = "account") -> DataFrame:
    """Keep the listed accounts; an empty list keeps everything.

    A DataFrame of accounts is applied as a semi-join, so the list can be large.
    """
    if accounts is None:
        return df
    if isinstance(accounts, DataFrame):
        return df.join(accounts.select(F.col(accounts.columns[0]).alias(col)).distinct(), col, "left_semi")
    accounts = list(accounts)
    if not accounts:
        return df
    return df.where(F.col(col).isin(accounts))


def validate_fills(fills: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Type raw fills as they land and split off rows that cannot be used.

    Returns ``(typed, quarantined)``. Typed rows have a parsed ``trade_ts`` and
    ``date``, non-finite doubles turned into NULL and an upper-cased side.
    Rows without an account (reason ``no_account``) or with an unreadable time
    (``bad_time``) go to the quarantine frame with their original columns.
    """
    timed = with_fill_times(fills)
    reason: Column = F.when(F.col("account").isNull(), F.lit("no_account")).when(
        F.col("trade_ts").isNull(), F.lit("bad_time")
    )
    tagged = timed.withColumn("reason", reason)
    typed = tagged.where(F.col("reason").isNull()).drop("reason")
    typed = normalize_side(null_non_finite(typed, [c for c in double_columns(fills)]))
    quarantined = tagged.where(F.col("reason").isNotNull()).select(*fills.columns, "reason")
    return typed, quarantined
