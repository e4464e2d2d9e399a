"""Small helpers that the text operators share."""

from __future__ import annotations

import functools
import os

from pyspark.sql import Column, DataFrame, functions as F


def text_of(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def text_key(column: str = "text") -> Column:
    """16 bytes that name a text; equal texts share them."""
    return F.unhex(F.md5(text_of(column).cast("binary")))


def tokenizer_json(path: str) -> str:
    """A tokenizer file's content: a few MB, sent to the tasks so that they need no local copy."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@functools.lru_cache(maxsize=2)
def load_tokenizer(content: str):
    """The tokenizer, parsed once for each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    return Tokenizer.from_str(content)


def with_row(documents: DataFrame, *columns: Column | str) -> DataFrame:
    """``columns`` next to ``row``, which holds all of a document's own, whatever their names."""
    return documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), *columns)


def own_columns(columns: list[str], text: Column | None = None) -> list[Column]:
    """The columns that :func:`with_row` put away, with another ``text`` if given."""
    return [(text if text is not None and c == "text" else F.col("row").getField(c)).alias(c) for c in columns]


def row_count(df: DataFrame) -> int:
    return df.agg(F.count(F.lit(1))).head()[0]


def texts_of(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """key and text, once for each distinct ``key`` (see :func:`text_key`) that ``documents`` has.

    One row stands for all copies of a text, so a text that fills a third of
    the table still gives a single row.
    """
    rows = documents.select(text_key().alias("key"), F.col("doc_id").cast("long").alias("_id"), text_of().alias("text"))
    first = (rows.groupBy("key").agg(F.min("_id").alias("_first")).join(keys.select("key").distinct(), "key")
             .withColumnRenamed("key", "_key"))
    same = (F.col("key") == F.col("_key")) & F.col("_id").eqNullSafe(F.col("_first"))
    return rows.join(first, same).select("key", "text").dropDuplicates(["key"])
