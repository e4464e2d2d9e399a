"""Regular calendars: fill empty periods between the first and last event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def _calendar(spark: SparkSession, start, stop, step: str, name: str) -> DataFrame:
    one = spark.range(1)
    return one.select(F.explode(F.sequence(start, stop, F.expr(f"INTERVAL 1 {step}"))).alias(name))


def resample_sum(df: DataFrame, time: str, value: str, out: str = "income") -> DataFrame:
    """Sum of ``value`` per calendar month, labelled by month end, empty months 0.

    The calendar runs from the month of the earliest to that of the latest
    event; it has one row per month, so it is built from two scalar
    subqueries rather than from the data.
    """
    spark = df.sparkSession
    months = F.trunc(F.col(time), "month")
    sums = (df.where(F.col(time).isNotNull()).groupBy(F.last_day(F.col(time)).alias("month_end"))
            .agg(F.sum(value).alias("_sum")))
    lo = df.select(F.min(F.trunc(F.col(time), "month"))).scalar()
    hi = df.select(F.max(months)).scalar()
    cal = _calendar(spark, lo, hi, "MONTH", "_m").select(F.last_day("_m").alias("month_end"))
    return (cal.join(sums, "month_end", "left")
            .select("month_end", F.coalesce(F.col("_sum"), F.lit(0)).cast("decimal(20,2)").alias(out))
            .orderBy("month_end"))


def resample_count(df: DataFrame, time: str, out: str = "visits", name: str = "visit_date") -> DataFrame:
    """Rows per calendar day, empty days 0, NULL times dropped."""
    spark = df.sparkSession
    day = F.to_date(F.col(time))
    counts = df.where(F.col(time).isNotNull()).groupBy(day.alias(name)).agg(F.count(F.lit(1)).alias("_n"))
    lo = df.select(F.min(day)).scalar()
    hi = df.select(F.max(day)).scalar()
    cal = _calendar(spark, lo, hi, "DAY", name)
    return (cal.join(counts, name, "left")
            .select(name, F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias(out)).orderBy(name))
