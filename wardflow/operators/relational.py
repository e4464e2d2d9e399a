"""Projections, filters, membership tests and joins."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F

ALL = "All"


class MissingColumnsError(ValueError):
    """Raised when a batch lacks required columns."""


class DomainError(ValueError):
    """Raised when a column holds values outside its allowed list."""


def require_columns(df: DataFrame, required: Iterable[str],
                    optional: Mapping[str, str] | None = None) -> DataFrame:
    """Fail naming absent required columns; add absent optional ones as typed NULL."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")
    for name, dtype in (optional or {}).items():
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast(dtype))
    return df


def domain_offenders(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Distinct values of ``col`` that are NULL or not listed."""
    c = F.col(col)
    return df.where(c.isNull() | ~c.isin(*values)).select(c).distinct()


def assert_domain(df: DataFrame, col: str, values: Sequence[str], sample: int = 20) -> None:
    """Abort when any value is NULL or unlisted, naming up to ``sample`` of them.

    Runs one small job; only the offending distinct values reach the driver,
    at most ``sample`` of them.
    """
    bad = [r[0] for r in domain_offenders(df, col, values).limit(sample).collect()]
    if bad:
        raise DomainError(f"{col} has values outside {list(values)}: {bad}")


def apply_filters(df: DataFrame, selections: Mapping[str, str | None] | None) -> DataFrame:
    """AND of exact equality filters; the value 'All' (or None) disables one.

    Equality is case-sensitive and NULL never matches. Disabled filters add
    no predicate, so Catalyst sees only the active ones.
    """
    for col, value in (selections or {}).items():
        if value is None or value == ALL:
            continue
        df = df.where(F.col(col) == F.lit(value))
    return df


def lookup(facts: DataFrame, dim: DataFrame, key: str, dim_key: str | None = None,
           row_key: str = "line_no") -> DataFrame:
    """Left-join ``dim``, which has one row per key, onto ``facts``; keys are whole numbers.

    Rows whose key is NULL find nothing; they are dealt by ``row_key``, so they
    never meet in one task. Adaptive execution splits a key shared by many rows
    as long as ``dim`` is scanned, not grouped, right before the join.
    """
    found = dim.withColumnRenamed(dim_key or key, "_found")
    dealt = facts.withColumn("_dealt", F.coalesce(F.col(key), F.xxhash64(row_key)))
    match = (F.col("_dealt") == F.col("_found")) & F.col(key).isNotNull()
    return dealt.join(found, match, "left").drop("_dealt", "_found")


def mark_parent(df: DataFrame, fk: str, parents: DataFrame, pk: str,
                flag: str = "_has_parent", row_key: str = "line_no") -> DataFrame:
    """Add ``flag``: true when ``fk`` is a key of ``parents`` (one row per key), false otherwise."""
    keys = parents.select(pk, F.lit(True).alias(flag))
    return lookup(df, keys, fk, pk, row_key).withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def first_failure(rules: Sequence[tuple[str, Column]]) -> Column:
    """Reason of the first failing rule, or NULL when all pass.

    A rule whose condition is NULL passes, as a SQL CHECK does.
    """
    out = None
    for reason, failing in rules:
        cond = F.coalesce(failing, F.lit(False))
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out if out is not None else F.lit(None).cast("string")
