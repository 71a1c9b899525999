"""Fill enrichment: times, the day's index, complete rows, win flag, leverage proxy, segments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from .cleaning import drop_incomplete, with_fill_times, with_leverage_proxy, with_win
from .joins import attach_segments, join_sentiment
from .segments import account_segments


def joined_fills(fills: DataFrame, index: DataFrame, month_first: bool = False) -> DataFrame:
    """Fills with ``trade_ts`` and ``date`` left-joined to the index, before any row is dropped."""
    return join_sentiment(with_fill_times(fills, month_first=month_first), index)


def kept_fills(fills: DataFrame, index: DataFrame, month_first: bool = False, optional: Sequence[str] = ()) -> DataFrame:
    """Joined fills without incomplete rows, with ``win`` and ``leverage_proxy``.

    Columns in ``optional`` may be NULL.

    The proxy is added after the drop, so a fill with a zero denominator is kept
    with a NULL proxy. Repeated rows stay.
    """
    # An index column is only present when the fill's date matched an index
    # day, so the checks on the index columns already cover trade_ts and date.
    complete = drop_incomplete(joined_fills(fills, index, month_first), implied=("trade_ts", "date", *optional))
    return with_leverage_proxy(with_win(complete))


def enrich(fills: DataFrame, index: DataFrame, method: str = "exact") -> tuple[DataFrame, DataFrame]:
    """Enriched fills and the per-account segment table they were labelled from."""
    kept = kept_fills(fills, index)
    segments = account_segments(kept, method=method)
    return attach_segments(kept, segments), segments
