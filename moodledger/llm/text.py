"""Column expressions on text shared by the operators of this package."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_SPACE = " \t\n\x0b\x0c\r"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def replaced(row: str, columns: list[str], new: dict[str, Column]) -> list[Column]:
    """The fields of the struct column ``row``, with those named in ``new`` replaced, and the rest of ``new`` after them."""
    names = {name.lower(): name for name in new}
    kept = [
        new[names[c.lower()]].alias(c) if c.lower() in names else F.col(row).getField(c).alias(c) for c in columns
    ]
    present = {c.lower() for c in columns}
    return kept + [value.alias(name) for name, value in new.items() if name.lower() not in present]
