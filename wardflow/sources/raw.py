"""Raw hospital batches stored as one Parquet dataset per table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F

from wardflow.schema import ALL_RAW_TABLES


def raw_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw batch; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(raw_path(folder, name))


def read_raw_tables(spark: SparkSession, folder: str,
                    names: Iterable[str] = ALL_RAW_TABLES) -> dict[str, DataFrame]:
    return {n: read_raw(spark, folder, n) for n in names}


def batch_name(spark: SparkSession, folder: str) -> str:
    """A name for the files of the raw batches in ``folder``; it changes when a file does."""
    files = spark.read.format("binaryFile").load(raw_path(folder, "{" + ",".join(ALL_RAW_TABLES) + "}"))
    files = files.select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("file"))
    total = files.agg(F.sum("file")).head()[0] or 0
    return f"{int(total) % 2 ** 64:016x}"
