"""Phone number expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_phone(c, n: int = 11) -> Column:
    """Keep the digits, then the last ``n`` of them; fewer than ``n`` gives NULL.

    '010-1234-5678' and '+2 01012345678' both give '01012345678'.
    """
    digits = F.regexp_replace(_col(c).cast("string"), r"[^0-9]", "")
    return F.when(F.length(digits) >= n, F.substring(digits, -n, n))


def is_phone(c, n: int = 11) -> Column:
    """True when the value is exactly ``n`` digits (anchored at both ends)."""
    return _col(c).rlike(r"\A[0-9]{%d}\z" % n)
