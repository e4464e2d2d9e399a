"""CSV batch files: typed reads with missing-value tokens, and exports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wardflow.functions.dates import to_datetime
from wardflow.functions.numbers import to_number
from wardflow.operators.staging import Stager

# Text that means "no value" in raw batch files, compared case-insensitively.
MISSING_TOKENS = ("", "na", "n/a", "null")

_CORRUPT = "_corrupt_line"
_NUMBERS = ("int", "bigint", "smallint", "tinyint", "decimal", "double", "float")
# A comma outside quotes: an even number of quotes follows it.
_FIELD_END = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


#: Ways to write a date that files hold besides the ISO forms.
DATE_FORMATS = ("dd/MM/yyyy HH:mm:ss", "dd/MM/yyyy HH:mm", "dd/MM/yyyy", "dd.MM.yyyy")


def _typed(column: str, dtype: str) -> Column:
    if dtype == "string":
        return F.col(column)
    if dtype in ("timestamp_ntz", "date"):
        return to_datetime(column, DATE_FORMATS).cast(dtype)
    if dtype.startswith(("double", "float")) or not dtype.startswith(_NUMBERS):
        return F.col(column).try_cast(dtype)
    return to_number(column, dtype)


def read_csv(spark: SparkSession, path: str, schema: Mapping[str, str], skip_bad_lines: bool = True,
             multiline: bool = False) -> DataFrame:
    """Read CSV files with a header, one typed column per ``schema`` entry.

    Missing-value tokens and values that do not parse become NULL; ``12.0`` is
    a valid integer, and dates may have any of DATE_FORMATS. The number of fields
    of a line that differs from the header's is counted on the line itself, so
    that empty fields count: a shorter line gets NULL for the missing fields and
    is marked ``_padded``, a longer one is marked ``_skipped`` and, with
    ``skip_bad_lines``, left out. ``multiline`` is for files whose values hold
    line breaks; each such file is read by one task.
    """
    fields = [StructField(c, StringType(), True) for c in schema] + [StructField(_CORRUPT, StringType(), True)]
    # Lines are judged whole: with pruned columns, the reader would miss fields it does not parse.
    raw = (spark.read.schema(StructType(fields)).option("header", True).option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", _CORRUPT).option("columnPruning", False).option("multiLine", multiline)
           .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False).option("enforceSchema", True)
           .option("nullValue", "\u0001").option("emptyValue", "").csv(path))
    count = F.regexp_count(F.col(_CORRUPT), F.lit(_FIELD_END)) + 1
    flagged = raw.withColumns({"_skipped": F.coalesce(count > len(schema), F.lit(False)),
                               "_padded": F.coalesce(count < len(schema), F.lit(False))})
    cleaned = {c: F.when(~F.lower(F.col(c)).isin(*MISSING_TOKENS), F.col(c)) for c in schema}
    typed = flagged.withColumns(cleaned).select(*[_typed(c, t).alias(c) for c, t in schema.items()], "_skipped", "_padded")
    return typed.where(~F.col("_skipped")) if skip_bad_lines else typed


def ingest_csv(spark: SparkSession, path: str, schema: Mapping[str, str], name: str, stage: Stager) -> tuple[DataFrame, DataFrame]:
    """Store a CSV batch as a typed table; returns it and one row of counts.

    The counts are table_name, rows_read (lines kept), skipped_lines (for extra
    fields) and padded_lines (for missing ones). The file is parsed once.
    """
    lines = stage(read_csv(spark, path, schema, skip_bad_lines=False), name)
    kept = lines.where(~F.col("_skipped")).select(*schema)
    counts = lines.agg(F.lit(name).alias("table_name"), F.count_if(~F.col("_skipped")).alias("rows_read"),
                       F.count_if("_skipped").alias("skipped_lines"),
                       F.count_if(F.col("_padded") & ~F.col("_skipped")).alias("padded_lines"))
    return kept, counts


def write_csv(df: DataFrame, path: str, null_value: str = "") -> None:
    """UTF-8 CSV with a header; edge spaces and microseconds kept; values with quotes or line breaks quoted."""
    (df.write.mode("errorifexists").option("header", True).option("escape", '"')
       .option("quoteAll", False).option("nullValue", null_value).option("emptyValue", '""')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("timestampNTZFormat", _TIMESTAMP).option("timestampFormat", _TIMESTAMP + "XXX")
       .option("encoding", "UTF-8").csv(path))


def export_csv(tables: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Write each table to ``folder/<name>`` and report its rows and columns.

    Rows are counted while writing (``observe``), so each table is read once.
    """
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for name, df in tables.items():
        obs = Observation(f"export_{name}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        write_csv(observed, f"{folder.rstrip('/')}/{name}")
        rows.append((name, int(obs.get["rows"]), len(df.columns)))
    return spark.createDataFrame(rows, "table_name string, rows bigint, columns int")
