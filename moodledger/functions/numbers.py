"""Numeric column helpers: non-finite values, text numbers, exact sums, clamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values below EXACT_BELOW are summed in this decimal type, so that the result
# does not depend on summation order (and hence on partitioning). Its range
# holds 1e13 of them; larger values are summed as doubles.
EXACT_SUM_TYPE = "decimal(38,10)"
EXACT_BELOW = 1e15
# Holds values below EXACT_BELOW with 22 decimals.
FINE_TYPE = "decimal(37,22)"

# Space, tab and the line breaks, as removed around numbers.
WHITE_SPACE = " \t\n\x0b\x0c\r"

# Plain decimal or scientific notation, after trimming.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
# A whole number without exponent; decimals may only be zeros.
WHOLE_PATTERN = r"^[+-]?\d+(\.0*)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(c: Column | str) -> Column:
    """NaN, +inf and -inf become NULL; other values pass through."""
    c = _col(c)
    return F.when(~(F.isnan(c) | c.isin(float("inf"), float("-inf"))), c)


def is_missing(c: Column | str, is_double: bool) -> Column:
    """NULL, or NaN for a double column."""
    c = _col(c)
    return (c.isNull() | F.isnan(c)) if is_double else c.isNull()


def is_non_finite_or_null(c: Column | str, is_double: bool) -> Column:
    """NULL, or NaN or an infinity for a double column."""
    c = _col(c)
    if not is_double:
        return c.isNull()
    return c.isNull() | F.isnan(c) | c.isin(float("inf"), float("-inf"))


def number_from_text(c: Column | str) -> Column:
    """Trimmed decimal or scientific text to double; junk, NaN and infinities give NULL."""
    t = F.btrim(_col(c), F.lit(WHITE_SPACE))
    return finite_or_null(F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double")))


def whole_from_text(c: Column | str) -> Column:
    """Trimmed text holding a whole number (plain or scientific) to bigint, else NULL."""
    t = F.btrim(_col(c), F.lit(WHITE_SPACE))
    plain = F.when(t.rlike(WHOLE_PATTERN), F.substring_index(t, ".", 1).try_cast("bigint"))
    exponent = t.rlike(NUMBER_PATTERN) & F.lower(t).contains("e")
    value = F.when(exponent, t.try_cast("double"))
    scientific = F.when(value == F.rint(value), t.try_cast("decimal(38,6)").try_cast("bigint"))
    return F.coalesce(plain, scientific)


def sum_parts(c: Column | str) -> list[Column]:
    """Three aggregates of a double column that add up over groups: for ``sum_from_parts``.

    They sum the first ten decimals and the digits after them exactly, and
    values of ``EXACT_BELOW`` and more as doubles.
    """
    c = _col(c).cast("double")
    usual = F.when(F.abs(c) < EXACT_BELOW, c)
    first = usual.cast(EXACT_SUM_TYPE)
    rest = F.when(first.cast("double") != usual, usual.cast(FINE_TYPE) - first.cast(FINE_TYPE))
    return [F.sum(first), F.sum(rest), F.sum(F.when(F.abs(c) >= EXACT_BELOW, c))]


def sum_from_parts(first: Column, rest: Column, large: Column) -> Column:
    """The double that is nearest to the sum of what ``sum_parts`` returns."""
    fine = (first.try_cast(FINE_TYPE) + rest.try_cast(FINE_TYPE)).cast("double")
    exact = F.when(rest.isNull(), first.cast("double")).otherwise(
        F.coalesce(fine, first.cast("double") + rest.cast("double"))
    )
    return F.when(large.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + large)


def exact_sum(c: Column | str) -> Column:
    """Sum of a double column (NULL if no values); order-independent apart from values of 1e15 and more."""
    return sum_from_parts(*sum_parts(c))


def exact_avg(c: Column | str) -> Column:
    """Exact sum over the non-null count, as a double (NULL if no values)."""
    c = _col(c)
    return F.try_divide(exact_sum(c), F.count(c).cast("double"))


def clamp(c: Column | str, bound: float) -> Column:
    """Clamp to [-bound, bound]; NULL stays NULL (``least``/``greatest`` would not keep it)."""
    c = _col(c)
    return F.when(c > bound, F.lit(bound)).when(c < -bound, F.lit(-bound)).otherwise(c)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``, NULL when the denominator is zero or missing (no ANSI error)."""
    return F.try_divide(num.cast("double"), den.cast("double"))
