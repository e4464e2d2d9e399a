"""One function for each text job, each taking (spark, folder).

``folder`` holds ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``benchmark.parquet`` (item_id, text) and ``pages.parquet`` (page_id, url, html).
Tokenizer files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wardflow.llm import fingerprints, lm_scores, mixing, near_duplicates, packing, quality, repeats, search, secrets, token_counts, urls

#: Sites that a crawl takes or leaves as a whole.
SITES = (("org/", urls.ALLOW), ("example.org/es/", urls.BLOCK), ("example.org/en/1", urls.BLOCK), ("com/fr/", urls.ALLOW), ("com/de/", urls.BLOCK))


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicates.link_near_duplicates(_documents(spark, folder)).select("doc_id", "class_id", "n_links")


def token_count(spark: SparkSession, folder: str) -> DataFrame:
    return token_counts.count_tokens(_documents(spark, folder), _tokenizer("byte_bpe_50k.json"))


def chunk_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    return fingerprints.fingerprint_documents(_documents(spark, folder))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.judge_documents(_documents(spark, folder)).drop("row_key")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    return repeats.remove_repeats(_documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    return mixing.plan_mix(_documents(spark, folder)).drop("row_key")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    return packing.pack_documents(_documents(spark, folder), _tokenizer("word_bpe_49k.json"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    return lm_scores.score_documents(_documents(spark, folder), _tokenizer("byte_bpe_50k.json"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    return secrets.report_secrets(_documents(spark, folder))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    return search.rank_documents(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return urls.judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), urls.make_rules(spark, SITES))
