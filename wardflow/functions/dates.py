"""Date and time expressions. Timestamps carry no zone (timestamp_ntz)."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_datetime(c, formats: tuple[str, ...] = ()) -> Column:
    """Parse text to timestamp_ntz; values that parse under no format are NULL.

    ISO text is tried first, then each pattern in ``formats``. Each result is
    cast to timestamp_ntz, because try_to_timestamp returns a zoned type.
    """
    c = _col(c)
    tries = [c.cast("string").try_cast("timestamp_ntz")]
    for fmt in formats:
        tries.append(F.try_to_timestamp(c.cast("string"), F.lit(fmt)).cast("timestamp_ntz"))
    return F.coalesce(*tries)


def truncate_to_second(c) -> Column:
    """Cut sub-second precision, keeping timestamp_ntz."""
    return F.date_trunc("second", _col(c)).cast("timestamp_ntz")


def month_key(c) -> Column:
    """yyyy-MM text of a date or timestamp; NULL stays NULL."""
    return F.date_format(_col(c), "yyyy-MM")
