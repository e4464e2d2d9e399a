"""Aggregation helpers shared by reports and dashboards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def value_counts(df: DataFrame, col: str, share: bool = False) -> DataFrame:
    """Rows per non-NULL value; with ``share``, its percentage of non-NULL rows.

    The total comes from a window over the grouped result (one row per
    value), not from a second pass over the input.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    if share:
        total = F.sum("count").over(Window.partitionBy())
        counts = counts.withColumn("share_pct", F.lit(100.0) * F.col("count") / total)
    return counts


def most_common(col: str) -> Column:
    """Most frequent non-NULL value; the smallest wins a tie."""
    return F.mode(F.col(col), deterministic=True)


def percent_where(col: str, value) -> Column:
    """Percentage of all rows (NULLs included) equal to ``value``; NULL with no rows."""
    hit = F.count_if(F.coalesce(F.col(col) == F.lit(value), F.lit(False)))
    return F.try_divide(F.lit(100.0) * hit, F.count(F.lit(1)).cast("double"))
