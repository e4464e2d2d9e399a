"""Reject documents whose statistics lie far from those of their language and source.

Simple rules drop texts that are very short or repeat themselves. For the rest,
a robust centre and covariance are estimated for each language and source by
the minimum covariance determinant: of many subsets that hold three quarters of
the documents, the tightest counts, so junk does not shape what is usual. A
document whose squared Mahalanobis distance exceeds the cut-off is rejected.

All documents take part. A large group is dealt into random blocks of bounded
size, each block gives an estimate, and the group's is their mean; every block
holds the same share of junk. Groups too small for an estimate are pooled by
language, and languages too small with each other.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from wardflow.llm.text import own_columns, row_count, text_key, text_of, with_row
from wardflow.operators.staging import Stager

MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
#: Documents of a block, and the least that a language and source need for an estimate of their own.
BLOCK_ROWS, LEAST_ROWS = 2000, 100
#: Population of the documents whose language is too rare for one of its own.
REST = "rest"
#: The least that any estimate rests on: four documents for each feature.
FEWEST_ROWS = 28
#: Share of a block that the estimate rests on.
CORE_SHARE = 0.75
#: Share of normally distributed documents beyond the cut-off.
TAIL = 1e-9

SYMBOLS = "#*$%&|<>"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~0123456789"
#: Least standard deviation of each feature that counts as a difference.
FEATURES = {"word_length": 0.04, "symbols": 0.05, "capitals": 0.03, "marks": 0.04, "repeats": 0.15, "same_lines": 0.15, "variety": 0.02}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered = Counter(windows), bytearray(len(words))
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered[i:i + 3] = b"\1\1\1"
    return sum(covered)


def statistics(text: str) -> tuple[list[int], list[float]]:
    """The counts of COUNTS and the values of FEATURES; words end at ASCII white space."""
    data = text.encode()
    words = data.split()
    n = len(words)
    if not n:
        return [0] * 5, [0.0] * len(FEATURES)
    joined = b"".join(words)
    chars = len(joined.decode())
    symbols = sum(text.count(s) for s in SYMBOLS)
    lines = [line for line in data.split(b"\n") if line.strip()]
    same_lines, repeats = len(lines) - len(set(lines)), repeated_words(words)
    capitals = len(joined) - len(joined.translate(None, UPPER))
    marks = len(joined) - len(joined.translate(None, MARKS))
    return [n, chars, symbols, same_lines, repeats], [
        np.log(chars / n), np.sqrt(symbols / chars), np.sqrt(capitals / chars), np.sqrt(marks / chars),
        np.sqrt(repeats / n), np.sqrt(same_lines / len(lines)), np.log(len(set(words)) + 1) / np.log(n + 1)]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [statistics(t) for t in batch.column(batch.schema.names.index("_text")).to_pylist()]
        counts = np.array([c for c, _ in found], dtype="i8").reshape(-1, len(COUNTS))
        rest = [n for n in batch.schema.names if n != "_text"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(n) for n in rest), *(pa.array(counts[:, k]) for k in range(len(COUNTS))),
             pa.array([f for _, f in found], pa.list_(pa.float64()))], [*rest, *COUNTS, "features"])


def chi_square_quantile(p: int, upper: float) -> float:
    """Value that a chi-square variable of ``p`` degrees exceeds with probability ``upper`` (Wilson and Hilferty)."""
    from statistics import NormalDist
    return p * (1 - 2 / (9 * p) + NormalDist().inv_cdf(1 - upper) * (2 / (9 * p)) ** 0.5) ** 3


def minimum_covariance(x: np.ndarray, floor: np.ndarray, seed: int = 0, starts: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Centre and covariance of the core of ``x`` whose covariance has the least determinant.

    Begins at random small subsets and moves each to the rows nearest to its
    own estimate until nothing changes; the best few starts are run to the end.
    """
    n, p = x.shape
    core, rng = int(np.ceil(CORE_SHARE * n)), np.random.default_rng(seed)

    def estimate(rows):
        centre = rows.mean(axis=0)
        return centre, (rows - centre).T @ (rows - centre) / len(rows) + np.diag(floor**2)

    def distances(centre, cov):
        return np.einsum("ij,ij->i", (x - centre) @ np.linalg.inv(cov), x - centre)

    def step(found):
        return estimate(x[np.argpartition(distances(*found), core - 1)[:core]])

    tried = [step(step(estimate(x[rng.choice(n, p + 1, replace=False)]))) for _ in range(starts)]
    best = None
    for found in sorted(tried, key=lambda f: np.linalg.slogdet(f[1])[1])[:5]:
        size = np.linalg.slogdet(found[1])[1]
        for _ in range(50):
            found = step(found)
            last, size = size, np.linalg.slogdet(found[1])[1]
            if last - size < 1e-9:
                break
        if best is None or size < best[0]:
            best = size, found
    centre, cov = best[1]
    # The core is narrower than all rows: stretch it until the median distance is that of a normal sample.
    return centre, cov * max(1.0, np.median(distances(centre, cov)) / chi_square_quantile(p, 0.5))


def _estimate_block(block: pd.DataFrame) -> pd.DataFrame:
    floor = np.array(list(FEATURES.values()))
    x = np.stack(block["features"].to_numpy())
    x = x[np.lexsort(x.T)]  # the same estimate in whatever order rows arrive
    if len(x) < FEWEST_ROWS:  # a very small table, or a block that chance left nearly empty
        return pd.DataFrame({"population": [], "estimate": []}, dtype=object)
    centre, cov = minimum_covariance(x, floor)
    return pd.DataFrame({"population": [block["population"].iloc[0]], "estimate": [np.concatenate([centre, cov.ravel()])]})


def _distance(features: pd.Series, estimate: pd.Series) -> pd.Series:
    """Squared Mahalanobis distance; null where there is no estimate."""
    p = len(FEATURES)
    out = np.full(len(features), np.nan)
    known = estimate.notna().to_numpy()
    if known.any():
        x, e = np.stack(features[known].to_numpy()), np.stack(estimate[known].to_numpy())
        away = x - e[:, :p]
        out[known] = np.einsum("ij,ij->i", np.linalg.solve(e[:, p:].reshape(-1, p, p), away[..., None])[..., 0], away)
    return pd.Series(out).astype(object).where(known, None).astype("Float64")


def judge_documents(documents: DataFrame) -> DataFrame:
    """Statistics and verdict for each row of ``documents`` (doc_id, text, lang, source).

    A document is compared with those of its language and source; small groups
    are joined by language, then over all languages, and if even these number
    less than LEAST_ROWS, their documents are compared with all documents of the
    table. Only if the whole table has less than FEWEST_ROWS documents that pass
    the base rules is there nothing to compare with, and these are kept.

    A null text has no words and fails; null languages and sources are groups
    of their own; repeated rows are judged alike; other columns are ignored.
    Returns doc_id, the counts, ``base_failed``, ``kept``, ``distance`` and
    ``row_key``, which names the text with its language and source.
    """
    stage = Stager(documents.sparkSession)
    group = F.to_json(F.struct("lang", "source"))
    rows = documents.select("doc_id", F.col("lang"), group.alias("group"), row_key().alias("row_key"), text_of().alias("_text"))
    kept_columns = "doc_id long, lang string, group string, row_key binary, "
    measured = stage(
        rows.withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(
            _measure, kept_columns + ", ".join(f"{c} long" for c in COUNTS) + ", features array<double>")
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))),
        "statistics")

    usual = measured.where(~F.col("base_failed"))
    n, small = F.col("n"), F.col("n") < LEAST_ROWS
    groups = usual.groupBy("group", "lang").agg(F.count(F.lit(1)).alias("n"))
    # One row for each language and source from here on.
    groups = groups.withColumn("pool", F.sum(F.when(small, n)).over(Window.partitionBy("lang")))
    groups = groups.select("group", "n", F.when(~small, F.col("group")).when(
        F.col("pool") >= LEAST_ROWS, F.to_json(F.struct("lang"))).otherwise(REST).alias("population"))
    size = F.sum("n").over(Window.partitionBy("population"))
    groups = stage(groups.select("group", "population", size.alias("size")), "groups")

    block = F.pmod(F.xxhash64("doc_id", "row_key"), F.ceil(F.col("size") / BLOCK_ROWS))
    members = usual.join(groups.where(F.col("size") >= LEAST_ROWS), "group").select("population", block.alias("block"), "features")
    if not groups.where(F.col("size") < LEAST_ROWS).isEmpty():
        everyone = usual.withColumn("size", F.lit(row_count(usual)))
        members = members.unionByName(everyone.select(F.lit(REST).alias("population"), block.alias("block"), "features"))
    blocks = (members
              .groupBy("population", "block").applyInPandas(_estimate_block, "population string, estimate array<double>"))
    means = (blocks.select("population", F.posexplode("estimate")).groupBy("population", "pos").agg(F.avg("col").alias("mean"))
             .groupBy("population").agg(F.sort_array(F.collect_list(F.struct("pos", "mean"))).alias("all"))
             .select("population", F.col("all.mean").alias("estimate")))
    estimates = stage(groups.join(means, "population").select("group", "estimate"), "estimates")

    cut_off = chi_square_quantile(len(FEATURES), TAIL)
    return (measured.join(estimates, "group", "left").withColumn("distance", F.pandas_udf(_distance, "double")("features", "estimate"))
            .select("doc_id", *COUNTS, "base_failed",
                    (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cut_off)).alias("kept"),
                    "distance", "row_key"))


def row_key():
    """Names a text with its language and source, on which the verdict rests."""
    return F.unhex(F.md5(F.concat(text_key(), F.to_json(F.struct("lang", "source")).cast("binary"))))


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """``documents`` without those that :func:`judge_documents` rejects, null texts among them; all columns stay."""
    rejected = judge_documents(documents).where(~F.col("kept")).select("row_key").distinct()
    return with_row(documents, row_key().alias("row_key")).join(rejected, "row_key", "left_anti").select(*own_columns(documents.columns))
