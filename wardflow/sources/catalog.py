"""The typed tables of a hospital database, and defaults of columns that a batch leaves out."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from wardflow.schema import DEFAULTS, KEYS, LENGTHS, RULES, TABLES, ddl


def create_tables(spark: SparkSession, database: str, location: str,
                  tables: Iterable[str] = tuple(TABLES)) -> DataFrame:
    """Create the database and one typed Parquet table per name, if absent.

    Returns one row per table with its key, rules and defaults. Parquet enforces
    none of the rules; the loaders do.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    rows = []
    for name in tables:
        path = f"{location.rstrip('/')}/{name}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({ddl(name)}) USING parquet LOCATION '{path}'")
        rules = [rule for rule, _ in RULES.get(name, {}).values()] + [f"length({c}) <= {n}" for c, n in LENGTHS.get(name, {}).items()]
        rows.append((name, ", ".join(KEYS[name]), "; ".join(rules),
                     ", ".join(f"{c} = {v}" for c, v in DEFAULTS.get(name, {}).items()), len(TABLES[name])))
    return spark.createDataFrame(rows, "table_name string, primary_key string, rules string, defaults string, "
                                       "columns int")


def missing_columns(batch: DataFrame, table: str) -> list[str]:
    """Columns with a default that the batch does not have at all."""
    return [c for c in DEFAULTS.get(table, {}) if c not in batch.columns]


def apply_defaults(batch: DataFrame, table: str, now: datetime) -> DataFrame:
    """Add columns that the batch leaves out with their defaults; NULLs in columns it has stay NULL."""
    moment = batch.withColumn("now", F.lit(now).cast("timestamp_ntz"))
    fill = {c: F.expr(DEFAULTS[table][c]).cast(TABLES[table][c]) for c in missing_columns(batch, table)}
    return moment.withColumns(fill).drop("now")
