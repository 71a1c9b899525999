"""Fill time parsing.

Fill times arrive as day-first text (``d-M-yyyy H:mm``, day, month and hour one
or two digits) or as ISO text (``yyyy-MM-dd HH:mm`` or ``yyyy-MM-dd HH:mm:ss``).
The whole string must match; anything else, including an impossible date such
as 31 February, becomes NULL. Times are wall clock and are never shifted
between zones: the layout is checked with a whole-string pattern, the numbers
are cut out at the fixed separators (no regular expression per field), and
``try_make_timestamp_ntz`` (which ignores the session time zone) assembles them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted layouts, as whole-string patterns.
DAY_FIRST_PATTERN = r"^(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{2})\z"
ISO_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2})(?::([0-5]\d))?\z"


def _int(piece: Column) -> Column:
    return piece.try_cast("int")


def _day_first(text: Column, month_first: bool = False) -> Column:
    si = F.substring_index
    first, second = _int(si(text, "-", 1)), _int(si(si(text, "-", 2), "-", -1))
    day, month = (second, first) if month_first else (first, second)
    year = _int(si(si(text, " ", 1), "-", -1))
    hour, minute = _int(si(si(text, " ", -1), ":", 1)), _int(si(text, ":", -1))
    return F.when(text.rlike(DAY_FIRST_PATTERN), F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0)))


def _iso(text: Column) -> Column:
    def at(pos: int, n: int) -> Column:
        return _int(F.substring(text, pos, n))

    seconds = F.when(F.length(text) == 19, at(18, 2)).otherwise(F.lit(0))
    return F.when(
        text.rlike(ISO_PATTERN),
        F.try_make_timestamp_ntz(at(1, 4), at(6, 2), at(9, 2), at(12, 2), at(15, 2), seconds),
    )


def parse_fill_time(text: Column | str, month_first: bool = False) -> Column:
    """Parse fill time text to ``timestamp_ntz``; unreadable text gives NULL.

    ``month_first=True`` reads the short layout as ``M-d-yyyy H:mm`` instead.
    """
    text = F.col(text) if isinstance(text, str) else text
    # Once a layout's pattern matches, its numbers sit between fixed separators.
    return F.coalesce(_day_first(text, month_first), _iso(text))


def fill_day(ts: Column | str) -> Column:
    """Calendar day of a wall-clock timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(ts)
