"""Column expressions shared by the loaders and reports.

All of them build built-in Spark expressions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from wardflow.functions.dates import month_key, to_datetime, truncate_to_second
from wardflow.functions.hashing import draw, draw_in_range
from wardflow.functions.numbers import round_half_even, to_flag, to_number
from wardflow.functions.phones import is_phone, normalize_phone
from wardflow.functions.text import (
    blank_to_null, format_kpi, full_name, map_values, normalize_text, strip_edges,
)

__all__ = [
    "blank_to_null", "draw", "draw_in_range", "format_kpi", "full_name", "is_phone",
    "map_values", "month_key", "normalize_phone", "normalize_text", "round_half_even",
    "strip_edges", "to_datetime", "to_flag", "to_number", "truncate_to_second",
]
