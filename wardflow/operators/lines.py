"""Raw batch lines: redelivered copies and 'first line per key'.

A raw batch may deliver a line twice (same ``line_no``, same values) and may
deliver an id again on a later line. Loaders need, per key, the earliest
line among those passing some check. Both facts come out of one window
partitioned by the key, so a load shuffles its batch once for this step:
copies share the key, so they meet in the same partition, and
``WindowGroupLimit`` is not needed because every line keeps a status.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from wardflow.session import shuffle_partitions

#: Whole lines that a task sorts at a time, on average at most.
TASK_LINES = 200_000


def rank_lines(df: DataFrame, keys: Sequence[str], valid: Column | str | None = None,
               order: str = "line_no", copy_col: str = "_copy",
               rank_col: str = "_rank") -> DataFrame:
    """Flag redelivered copies and rank lines per key in ``order``.

    ``copy_col`` is true on every copy after the first of a ``line_no``;
    ``rank_col`` is 1 for the earliest line of the key among lines with the
    same ``valid`` value (copies share their line's rank). Invalid lines are
    ranked apart, so an invalid early line does not hide a valid later one.
    """
    parts = [F.col(k) for k in keys]
    if valid is not None:
        valid_col = F.col(valid) if isinstance(valid, str) else valid
        df = df.withColumn("_valid_part", F.coalesce(valid_col, F.lit(False)))
        parts.append(F.col("_valid_part"))
    w = Window.partitionBy(*parts).orderBy(F.col(order))
    out = (df.withColumn(copy_col, F.coalesce(F.lag(order).over(w) == F.col(order), F.lit(False)))
             .withColumn(rank_col, F.dense_rank().over(w)))
    return out.drop("_valid_part") if valid is not None else out


def distinct_lines(df: DataFrame, order: str = "line_no") -> DataFrame:
    """One row per ``line_no``; rows equal in ``line_no`` are equal in all."""
    return df.dropDuplicates([order])


def once_per_line(df: DataFrame, order: str = "line_no") -> DataFrame:
    """One row per ``line_no``, left dealt and sorted by it, so that joins on it need no further shuffle.

    Lines are counted first: a large batch is dealt to more tasks, so that the memory
    of one doesn't grow with it. Otherwise Spark sizes tasks by compressed bytes.
    """
    spark, rows = df.sparkSession, df.agg(F.count(F.lit(1))).head()[0]
    if rows > TASK_LINES * spark.sparkContext.defaultParallelism:
        df = df.repartition(max(-(-rows // TASK_LINES), shuffle_partitions(spark)), order)
    before = F.lag(order).over(Window.partitionBy(order).orderBy(order))
    return df.withColumn("_before", before).where(F.col("_before").isNull()).drop("_before")


def first_per_key(df: DataFrame, keys: Sequence[str], order: str = "line_no") -> DataFrame:
    """Keep the earliest line per key (ties impossible: ``order`` is unique).

    Planned as a window with a group limit, which Spark evaluates partially
    before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order))
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
