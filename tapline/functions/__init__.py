"""Column expressions built only from Spark's own functions.

They run in the JVM and inside whole-stage code generation where Spark
allows it; no Python runs per row.
"""

from tapline.functions.coordinates import coordinate_state, parse_coordinate
from tapline.functions.json_text import is_blank, is_json_object, is_single_json_value
from tapline.functions.text import blank_to_null, collapse_spaces, digits_only, null_safe_differs, trim_spaces

__all__ = [
    "blank_to_null",
    "collapse_spaces",
    "coordinate_state",
    "digits_only",
    "is_blank",
    "is_json_object",
    "is_single_json_value",
    "null_safe_differs",
    "parse_coordinate",
    "trim_spaces",
]
