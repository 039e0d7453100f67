"""Text cleaning and comparison helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(text: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only (tabs and NBSP stay)."""
    return F.trim(text, F.lit(" "))


def blank_to_null(text: Column) -> Column:
    """Trim spaces, then turn an empty result into NULL."""
    trimmed = trim_spaces(text)
    return F.when(trimmed != F.lit(""), trimmed)


def digits_only(text: Column) -> Column:
    """Keep the ASCII digits 0-9 of a text."""
    return F.regexp_replace(text, r"[^0-9]", "")


def collapse_spaces(text: Column) -> Column:
    """Lower-case and collapse white-space runs to one space."""
    return F.regexp_replace(F.lower(text), r"\s+", " ")


def null_safe_differs(left: Column, right: Column) -> Column:
    """True when two values differ, with NULL equal to NULL."""
    return ~left.eqNullSafe(right)
