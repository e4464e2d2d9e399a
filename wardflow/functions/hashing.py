"""Deterministic draws that replace random choices.

A draw is the first 15 hex digits of the MD5 of ``seed|tag|key...`` read as
a non-negative bigint. It depends only on the row's own key, so results do
not change with partitioning, retries or executor loss, and the same value
can be computed in other SQL engines.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def draw(seed: int, tag: str, *keys) -> Column:
    text = F.concat_ws("|", F.lit(str(seed)), F.lit(tag), *[_col(k).cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def draw_in_range(seed: int, tag: str, lo: int, hi: int, *keys) -> Column:
    """A whole number in [lo, hi] chosen by ``draw``."""
    return F.lit(lo) + F.pmod(draw(seed, tag, *keys), F.lit(hi - lo + 1))
