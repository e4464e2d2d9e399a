"""Numeric parsing, rounding and flag parsing."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_number(c, dtype: str) -> Column:
    """Parse text or a number; unparseable values become NULL.

    Goes through decimal so '12.0' is a valid integer, while '12.5', 'NaN'
    and '1d' are not (a double parse would accept the last two). Integral
    targets keep only whole values.
    """
    c = _col(c)
    dec = c.cast("string").try_cast("decimal(38,10)")
    if dtype in ("int", "integer", "bigint", "long", "smallint", "tinyint"):
        whole = dec == F.floor(dec)
        return F.when(whole, dec.try_cast(dtype))
    return dec.try_cast(dtype)


def round_half_even(c, scale: int = 0) -> Column:
    """Round to ``scale`` decimals with ties to even (2.5 -> 2, 3.5 -> 4)."""
    return F.bround(_col(c), scale)


_TRUE = ("yes", "true", "1")
_FALSE = ("no", "false", "0")


def to_flag(c) -> Column:
    """yes/true/1 -> true, no/false/0 -> false, ignoring case and edge space.

    Anything else, NULL included, gives NULL so the caller can reject it.
    """
    from wardflow.functions.text import strip_edges
    t = F.lower(strip_edges(_col(c).cast("string")))
    return F.when(t.isin(*_TRUE), F.lit(True)).when(t.isin(*_FALSE), F.lit(False))
