"""Coordinate text to double.

A coordinate parses when, white space aside, it is a decimal numeral: an
optional sign, digits with an optional point and fraction, and an optional
exponent. Anything else (``n/a``, ``''``, a trailing comma) is NULL. There is
no range check here; ``coordinate_state`` classifies values against a limit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal numeral with optional surrounding white space; group 1 is the numeral.
NUMERAL_PATTERN = r"^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$"


def parse_coordinate(text: Column) -> Column:
    """The nearest double of a decimal numeral, else NULL."""
    numeral = F.regexp_extract(text, NUMERAL_PATTERN, 1)
    return F.when(text.rlike(NUMERAL_PATTERN), numeral.try_cast("double"))


def coordinate_state(text: Column, limit: float) -> Column:
    """'missing', 'unparseable', 'out_of_range' or 'valid' for one coordinate."""
    value = parse_coordinate(text)
    finite = ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return (
        F.when(text.isNull(), F.lit("missing"))
        .when(value.isNull(), F.lit("unparseable"))
        .when(~finite | (F.abs(value) > F.lit(limit)), F.lit("out_of_range"))
        .otherwise(F.lit("valid"))
    )


def coordinate_invalid(text: Column, limit: float) -> Column:
    """True when a present coordinate does not parse or lies beyond the limit."""
    value = parse_coordinate(text)
    return text.isNotNull() & (value.isNull() | (F.abs(value) > F.lit(limit)))
