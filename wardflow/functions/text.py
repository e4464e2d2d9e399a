"""Text cleaning and formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# \s in Java regex covers space, tab, newline, vertical tab, form feed and
# carriage return. Spark's trim() only removes spaces, which would leave a
# trailing tab or newline in place.
_EDGE_SPACE = r"^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def blank_to_null(c) -> Column:
    """Empty text becomes NULL; other values pass unchanged."""
    return F.nullif(_col(c), F.lit(""))


def normalize_text(c, strip: bool = True, lower: bool = True,
                   empty_to_null: bool = False) -> Column:
    """Optionally strip edge white space, lower-case and turn '' into NULL."""
    out = _col(c)
    if strip:
        out = strip_edges(out)
    if lower:
        out = F.lower(out)
    if empty_to_null:
        out = blank_to_null(out)
    return out


def map_values(c, mapping: dict[str, str]) -> Column:
    """Replace listed values; others, NULL included, pass through."""
    c = _col(c)
    out = None
    for src, dst in mapping.items():
        out = (F.when(c == F.lit(src), F.lit(dst)) if out is None
               else out.when(c == F.lit(src), F.lit(dst)))
    return c if out is None else out.otherwise(c)


def full_name(first, last) -> Column:
    """First and last name joined by one space; NULL if either is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def format_kpi(c, decimals: int = 0, suffix: str = "", missing: str = "N/A") -> Column:
    """Thousands separators, fixed decimals (halves to even) and a suffix.

    ``format_number`` rounds half to even; ``format_string('%,.0f')`` would
    round half up.
    """
    text = F.format_number(_col(c).cast("double"), decimals)
    if suffix:
        text = F.concat(text, F.lit(suffix))
    return F.coalesce(text, F.lit(missing))
