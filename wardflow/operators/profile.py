"""Data-quality profiles of a set of tables.

Each profile is one aggregate per table, unioned into one small frame, so
a whole profile is a single Spark job and nothing but the per-table numbers
reaches the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, functions as F

from wardflow.functions.text import normalize_text
from wardflow.operators.lines import distinct_lines


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows (repeats included) and columns per table."""
    return _union([df.agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns"))
                   for name, df in tables.items()])


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, NULL cells and their percentage of all cells (0 for an empty table)."""
    frames = []
    for name, df in tables.items():
        nulls = sum((F.count_if(F.col(c).isNull()) for c in df.columns), F.lit(0))
        agg = df.agg(F.count(F.lit(1)).alias("rows"), nulls.cast("bigint").alias("null_cells"))
        cells = F.col("rows") * F.lit(len(df.columns))
        frames.append(agg.select(F.lit(name).alias("table_name"), "rows", "null_cells",
                                 F.coalesce(F.try_divide(F.lit(100.0) * F.col("null_cells"), cells.cast("double")),
                                            F.lit(0.0)).alias("null_pct")))
    return _union(frames)


def duplicate_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, copies after the first of each whole row, and their percentage.

    Grouping by every column treats NULL as equal to NULL; partial
    aggregation collapses copies before the shuffle.
    """
    frames = []
    for name, df in tables.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        agg = groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("_distinct"))
        frames.append(agg.select(
            F.lit(name).alias("table_name"), F.col("rows").cast("bigint").alias("rows"),
            (F.col("rows") - F.col("_distinct")).cast("bigint").alias("duplicate_rows"),
            F.coalesce(F.try_divide(F.lit(100.0) * (F.col("rows") - F.col("_distinct")),
                                    F.col("rows").cast("double")), F.lit(0.0)).alias("duplicate_pct")))
    return _union(frames)


def orphan_report(tables: Mapping[str, DataFrame],
                  references: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Per (child, column, parent): non-NULL references and those with no parent.

    Children count each ``line_no`` once; a parent key is any value of the
    parent table's first column. References are counted per key before they meet
    the parents, so a key in many lines costs no more than another.
    """
    spark = next(iter(tables.values())).sparkSession
    # A zero for each reference keeps those without any value in the report.
    counted = spark.createDataFrame([(*r, None, 0) for r in references],
                                    "child_table string, column string, parent_table string, key bigint, n bigint")
    for child in dict.fromkeys(r[0] for r in references):
        parent_of = {col: parent for name, col, parent in references if name == child}
        keys = distinct_lines(tables[child]).unpivot([], list(parent_of), "column", "key")
        parent = F.create_map(*[F.lit(x) for pair in parent_of.items() for x in pair])[F.col("column")]
        counted = counted.unionByName(
            keys.where(F.col("key").isNotNull()).groupBy("column", "key").agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(child).alias("child_table"), "column", parent.alias("parent_table"), "key", "n"))
    known = _union([tables[p].select(F.lit(p).alias("parent_table"), F.col(tables[p].columns[0]).alias("key"))
                    for p in dict.fromkeys(r[2] for r in references)]).distinct().withColumn("_hit", F.lit(True))
    return (counted.join(known, ["parent_table", "key"], "left").groupBy("child_table", "column", "parent_table")
            .agg(F.sum("n").alias("checked_rows"),
                 F.sum(F.when(F.col("_hit").isNull(), F.col("n")).otherwise(0)).alias("orphan_rows")))


def duplicate_key_report(tables: Mapping[str, DataFrame], order: str = "line_no") -> DataFrame:
    """Per table: lines, ids, ids on several lines, ids whose lines disagree."""
    frames = []
    for name, df in tables.items():
        key = df.columns[0]
        others = [c for c in df.columns if c not in (key, order)]
        lines = distinct_lines(df, order)
        per_id = (lines.groupBy(key)
                  .agg(F.count(F.lit(1)).alias("_lines"),
                       F.count_distinct(F.struct(*[F.col(c) for c in others])).alias("_versions")))
        known = F.col(key).isNotNull()
        frames.append(per_id.agg(
            F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("lines"),
            F.count_if(known).alias("ids"),
            F.count_if(known & (F.col("_lines") > 1)).alias("repeated_ids"),
            F.count_if(known & (F.col("_versions") > 1)).alias("conflicting_ids"))
            .select(F.lit(name).alias("table_name"), "lines", "ids", "repeated_ids", "conflicting_ids"))
    return _union(frames)


def rule_report(tables: Mapping[str, DataFrame], rules: Mapping[str, Mapping[str, tuple[str, str]]], words: Sequence[str] = ()) -> DataFrame:
    """How many lines break the value rules: table_name, column_name, lines, null_lines, broken_lines.

    ``rules`` maps tables and columns to (SQL condition, reason); a NULL value
    counts as NULL, not as broken. Case and edge space of the columns in ``words``
    don't matter. Repeated lines count once. Each table is read once, whatever
    the number of its rules, and only the columns with rules.
    """
    out = None
    for table, checks in rules.items():
        lines = tables[table].select("line_no", *checks).dropDuplicates(["line_no"])
        lines = lines.withColumns({c: normalize_text(c) for c in checks if c in words})
        found = [F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("null_lines"),
                          F.count_if(F.col(c).isNotNull() & ~F.expr(rule)).alias("broken_lines")) for c, (rule, _) in checks.items()]
        report = lines.agg(F.count(F.lit(1)).alias("lines"), F.array(*found).alias("found")).select("lines", F.inline("found"))
        report = report.select(F.lit(table).alias("table_name"), "column_name", "lines", "null_lines", "broken_lines")
        out = report if out is None else out.unionByName(report)
    return out
