"""Shape checks and field extraction for JSON text columns.

Spark's JSON functions are lenient: ``from_json`` and ``try_parse_json``
accept trailing characters after the first value. A line counts as exactly
one JSON value when wrapping it in brackets yields a one-element array, and
wrapping it together with a second value an array of two: a trailing comma,
an extra token or cut-short text makes the first array invalid or longer, and
a stray closing bracket, which ends the array early, makes the second shorter.
They also accept single-quoted strings, which aren't JSON: such a text has a
single quote outside its double-quoted strings.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(text: Column) -> Column:
    """True for an empty or all-white-space line (NULL counts as blank)."""
    return F.coalesce(text.rlike(r"^\s*$"), F.lit(True))


def _has_single_quoted(text: Column) -> Column:
    """True when a single quote stands where a string could begin, outside all double-quoted strings.

    Most texts don't have one at such a place, and only the others are searched in full.
    """
    strings = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
    suspect = text.contains("'") & text.rlike(r"(?:^|[\[{,:])\s*'")
    return F.when(suspect, F.regexp_replace(text, strings, "").contains("'")).otherwise(False)


def is_single_json_value(text: Column) -> Column:
    """True when the whole text, white space aside, is exactly one JSON value."""
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    return F.coalesce((alone == 1) & (followed == 2) & ~_has_single_quoted(text), F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when the whole text is exactly one JSON object."""
    return is_single_json_value(text) & F.coalesce(text.rlike(r"^\s*\{"), F.lit(False))


# A JSON number (RFC 8259 grammar).
JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def number_as_written(text: Column, key: str, parsed: Column) -> Column:
    """The value of ``key`` with a JSON number kept exactly as written.

    Spark's JSON functions print numbers in their shortest form (``45.50``
    becomes ``45.5``). When ``parsed`` is such a number and ``"key":``
    occurs exactly once in the line (inside strings the quotes are escaped,
    so only keys can match), the literal number after it is used instead,
    provided it denotes the same double. Anything else keeps Spark's text.
    """
    key_pattern = r'"' + re.escape(key) + r'"\s*:'
    # Cheap tests first: a quoted value right after the key is text already.
    quoted = text.contains(f'"{key}":"')
    candidate = (
        parsed.isNotNull()
        & ~quoted
        & parsed.rlike("^" + JSON_NUMBER + "$")
        & (F.regexp_count(text, F.lit(key_pattern)) == 1)
    )
    written = F.regexp_extract(text, key_pattern + r"\s*(" + JSON_NUMBER + r")\s*[,}]", 1)
    same_number = (written != F.lit("")) & (written.try_cast("double") == parsed.try_cast("double"))
    return F.when(candidate, F.when(same_number, written).otherwise(parsed)).otherwise(parsed)
