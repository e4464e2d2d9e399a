"""Dense numbering without funnelling rows through one task.

A global ``row_number()`` sorts every row in a single task. Instead rows are
spread over ``buckets`` buckets, numbered inside each bucket by a window
partitioned by bucket, and shifted by the running total of the bucket sizes.
The size table has one row per bucket, so broadcasting it is bounded by the
bucket count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

#: Tasks that can number a table side by side. Fixed, so that numbers don't depend on the cluster.
BUCKETS = 4096


def _bucket_offsets(numbered: DataFrame) -> DataFrame:
    sizes = numbered.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # One row per bucket: a single-partition window over it stays small.
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("_bucket", F.coalesce(F.sum("_size").over(running), F.lit(0)).alias("_offset"))


def dense_index(df: DataFrame, keys: Sequence[str], index_col: str = "_idx",
                buckets: int = BUCKETS, start: int = 0) -> DataFrame:
    """Number rows 0..n-1 (plus ``start``) in an order fixed by ``keys``.

    Rows must be distinct on ``keys``. Buckets come from a hash of the keys,
    so they stay balanced even when key values cluster. The numbering is a
    deterministic function of the key set, whatever the partitioning.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets))
    w = Window.partitionBy("_bucket").orderBy(*[F.col(k) for k in keys])
    numbered = df.withColumn("_bucket", bucket).withColumn("_rn", F.row_number().over(w) - 1)
    offsets = _bucket_offsets(numbered)
    return (numbered.join(F.broadcast(offsets), "_bucket")
            .withColumn(index_col, F.col("_offset") + F.col("_rn") + F.lit(start))
            .drop("_bucket", "_rn", "_offset"))


def ordered_index(df: DataFrame, order: str, index_col: str = "_idx",
                  buckets: int = BUCKETS, start: int = 0) -> DataFrame:
    """Number rows 0..n-1 (plus ``start``) in ascending ``order``.

    ``order`` is a unique integer column. Buckets are equal-width ranges of
    it between its minimum and maximum (two scalar subqueries), so bucket b
    holds only values below those of bucket b + 1.
    """
    lo = df.select(F.min(order)).scalar()
    hi = df.select(F.max(order)).scalar()
    span = (hi - lo + F.lit(1)).cast("decimal(38,0)")
    bucket = F.floor((F.col(order) - lo).cast("decimal(38,0)") * F.lit(buckets) / span).cast("int")
    w = Window.partitionBy("_bucket").orderBy(F.col(order))
    numbered = df.withColumn("_bucket", bucket).withColumn("_rn", F.row_number().over(w) - 1)
    offsets = _bucket_offsets(numbered)
    return (numbered.join(F.broadcast(offsets), "_bucket")
            .withColumn(index_col, F.col("_offset") + F.col("_rn") + F.lit(start))
            .drop("_bucket", "_rn", "_offset"))
