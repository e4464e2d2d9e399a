"""Link documents whose sets of five-word sequences are nearly the same.

Candidates come from MinHash bands. In a bucket the members' MinHash values are
compared a few at a time, and a pair is dropped as soon as the posterior
probability that its Jaccard similarity reaches the threshold, given the values
that agreed so far, falls below a tolerance. What is left is verified exactly
on the texts.

Pairs are never written out. A bucket gives the links of a spanning forest,
which join candidates to clusters; a cluster's texts are compared all with all
inside tasks, and each text gets its number of links and its class. Copies of a
text are counted but compared once. A bucket or cluster of any size is cut into
chunks of bounded size, and every two chunks meet in a task of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from wardflow.llm.components import local_components
from wardflow.llm.text import own_columns, text_key, text_of, texts_of, with_row
from wardflow.operators.components import connected_components
from wardflow.operators.staging import Stager

SHINGLE_WORDS, THRESHOLD = 5, 0.8
#: With 24 bands of 4 values, 3 of a million pairs at the threshold share none.
BANDS, BAND_VALUES = 24, 4
STEP, TOLERANCE = 16, 1e-6
CHUNK = 512

VALUES = BANDS * BAND_VALUES
_random = np.random.Generator(np.random.PCG64(9_176_201))
FACTORS = _random.integers(0, 2**63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _random.integers(0, 2**63, VALUES, dtype=np.uint64)
PLACES = _random.integers(0, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    """64-bit hashes of words, remembered for a while."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = WordHashes()


def shingles(text: str) -> np.ndarray:
    """Sorted distinct hashes of the text's word sequences; a shorter text is one sequence, an empty one none."""
    words = text.encode().split()
    if not words:
        return np.empty(0, np.uint64)
    values = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    n = max(1, len(values) - SHINGLE_WORDS + 1)
    out = np.zeros(n, np.uint64)
    for k, factor in enumerate(PLACES[:len(values)]):
        out += (values[k:k + n] ^ (values[k:k + n] >> np.uint64(29))) * factor
    return np.unique(out ^ (out >> np.uint64(32)))


def signature(found: np.ndarray) -> bytes:
    """The low 16 bits of each MinHash value."""
    least = np.full(VALUES, 2**64 - 1, np.uint64)
    for at in range(0, len(found), 2048):
        np.minimum(least, (found[at:at + 2048, None] * FACTORS + SHIFTS).min(axis=0), out=least)
    return (least >> np.uint64(40)).astype("<u2").tobytes()


def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> list[int]:
    """For each step, the fewest agreeing values that keep a pair.

    With a uniform prior, m of n agreeing values leave a similarity of the
    threshold or more with the probability that at most m of n + 1 values
    agree at the threshold.
    """
    out = []
    for n in range(STEP, VALUES + 1, STEP):
        total, m = 0.0, -1
        while total < tolerance:
            m += 1
            total += math.comb(n + 1, m) * threshold**m * (1 - threshold)**(n + 1 - m)
        out.append(m)
    return out


LEAST = least_matches()


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, texts = batch.column(1).to_pylist(), batch.column(2).to_pylist()
        known = {}
        for key, text in zip(keys, texts):
            if key not in known:
                found = shingles(text)
                known[key] = signature(found) if len(found) else None
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([known[k] for k in keys], pa.binary())], ["doc_id", "key", "signature"])


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each task of chunks; they arrive sorted by ``task``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        tasks = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(tasks[1:] != tasks[:-1]) + 1).tolist(), len(tasks)]
        for start, end in zip(cuts, cuts[1:]):
            if held and held[0].column(0)[0].as_py() != tasks[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def likely_pairs(values: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that the MinHash values don't rule out, between the two sides or within the only one."""
    left = np.flatnonzero(~side)
    right = np.flatnonzero(side) if side.any() else left
    agree = (values[left, None, :STEP] == values[None, right, :STEP]).sum(axis=2, dtype=np.uint8)
    i, j = np.nonzero(agree >= LEAST[0])
    count = agree[i, j].astype(int)
    a, b = left[i], right[j]
    if right is left:
        a, b, count = a[a < b], b[a < b], count[a < b]
    for step, least in enumerate(LEAST[1:], start=1):
        if not len(a):
            break
        part = slice(step * STEP, (step + 1) * STEP)
        count = count + (values[a, part] == values[b, part]).sum(axis=1)
        a, b, count = (x[count >= least] for x in (a, b, count))
    return a, b


def _link_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A spanning forest of the likely pairs in each bucket, every link once a task."""
    seen: set[tuple[bytes, bytes]] = set()
    for group in _groups(batches):
        if group.num_rows > 1:
            keys = group.column("key").to_pylist()
            values = np.frombuffer(b"".join(group.column("signature").to_pylist()), "<u2").reshape(-1, VALUES)
            a, b = likely_pairs(values, group.column("side").to_numpy())
            if len(a):
                root = local_components(len(keys), a, b)
                seen.update((keys[r], keys[i]) for i, r in enumerate(root.tolist()) if r != i)
        if len(seen) > 100_000:
            yield _links(seen)
            seen = set()
    if seen:
        yield _links(seen)


def _links(pairs) -> pa.RecordBatch:
    a, b = zip(*pairs)
    return pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary())], ["a", "b"])


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share."""
    every, at, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = times > 1  # what only one set has can't be shared
    column, owner = (np.cumsum(common) - 1)[at][common[at]], owner[common[at]]
    out = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for start in range(0, int(common.sum()), 4096):
        low, high = np.searchsorted(column, [start, start + 4096])
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[low:high], column[low:high] - start] = 1
        out += held @ held.T
    return out


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text with links: documents it is linked to, and a text of its class."""
    for group in _groups(batches):
        keys, copies = group.column("key").to_pylist(), group.column("copies").to_numpy()
        sets, side = [shingles(t) for t in group.column("text").to_pylist()], group.column("side").to_numpy()
        sizes = np.array([len(s) for s in sets])
        shared = shared_shingles(sets)
        near = shared >= THRESHOLD * (sizes[:, None] + sizes - shared) - 1e-6
        near &= side[:, None] != side if side.any() else ~np.eye(len(keys), dtype=bool)
        a, b = np.nonzero(near)
        if len(a):
            root, links = local_components(len(keys), a, b), near @ copies
            linked = np.flatnonzero(links).tolist()
            yield pa.RecordBatch.from_arrays(
                [pa.array([keys[i] for i in linked], pa.binary()), pa.array([keys[root[i]] for i in linked], pa.binary()), pa.array(links[linked], pa.int64())],
                ["a", "b", "links"])


def _chunked(members: DataFrame, group: str, size: str) -> DataFrame:
    """Adds ``task`` and ``side``: each two chunks of a group share a task, in which they are the two sides."""
    chunks = F.ceil(F.col(size) / CHUNK)
    own = F.pmod(F.xxhash64("key", F.lit(5)), chunks)
    tasks = F.transform(F.sequence(F.lit(0).cast("long"), chunks - 1), lambda other: F.struct(
        F.xxhash64(F.col(group), F.least(own, other), F.greatest(own, other)).alias("task"), (own > other).alias("side")))
    return members.withColumn("_task", F.explode(tasks)).select("_task.task", "_task.side", *members.columns)


def _in_tasks(rows: DataFrame, run, schema: str) -> DataFrame:
    return rows.repartition("task").sortWithinPartitions("task").mapInArrow(run, schema)


def _classify_texts(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each row's doc_id and text key, and for each key its class, its links and whether it has the class's first id."""
    stage = Stager(documents.sparkSession)
    rows = stage(documents.select(F.col("doc_id").cast("long"), text_key().alias("key"), text_of().alias("text"))
                 .mapInArrow(_signatures, "doc_id long, key binary, signature binary"), "signatures")
    texts = stage(rows.groupBy("key").agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_id"), F.first("signature").alias("signature")), "texts")

    bands = F.array(*[F.xxhash64(F.lit(b), F.substring("signature", 1 + 2 * BAND_VALUES * b, 2 * BAND_VALUES)) for b in range(BANDS)])
    banded = texts.where(F.col("signature").isNotNull()).select("key", F.explode(bands).alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stage(banded.join(shared, "bucket"), "members").join(texts.select("key", "signature"), "key")
    likely = _in_tasks(_chunked(members, "bucket", "size").select("task", "side", "key", "signature"), _link_bucket, "a binary, b binary")

    clusters = connected_components(likely, stage)
    clusters = clusters.unionByName(clusters.select(F.col("root").alias("node"), "root").distinct())
    sizes = clusters.groupBy("root").agg(F.count(F.lit(1)).alias("size"))
    clusters = stage(clusters.join(sizes, "root").withColumnRenamed("node", "key").join(texts.select("key", "copies"), "key"), "clusters")
    compared = _chunked(texts_of(documents, clusters).join(clusters, "key"), "root", "size")
    links = stage(_in_tasks(compared.select("task", "side", "key", "copies", "text"), _verify, "a binary, b binary, links long"), "verified")

    classes = connected_components(links, stage)
    counts = links.groupBy(F.col("a").alias("key")).agg(F.sum("links").alias("links"))
    classed = (texts.select("key", "copies", "first_id").join(counts, "key", "left").join(classes.withColumnRenamed("node", "key"), "key", "left")
               .withColumn("root", F.coalesce("root", "key")))
    # The smallest id of a class, and the text that has it.
    firsts = classed.groupBy("root").agg(F.min(F.struct(F.col("first_id").isNull(), "first_id", "key")).alias("first"))
    found = stage(classed.join(firsts, "root").select(
        "key", F.col("first.first_id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        (F.col("first.key") == F.col("key")).alias("has_first")), "classes")
    return rows.select("doc_id", "key"), found


def link_near_duplicates(documents: DataFrame) -> DataFrame:
    """Class and number of links of each row of ``documents`` (doc_id long, text).

    Two rows are linked if their texts are equal or their similarity is 0.8 or
    more. Returns doc_id, class_id (the smallest doc_id that links lead to) and
    n_links. A null text is empty; texts without a word are linked only to
    equal ones; repeated rows are linked to each other; other columns are
    ignored.
    """
    rows, found = _classify_texts(documents)
    return rows.join(found, "key").select("doc_id", "class_id", "n_links")


def _row_name(key: Column, doc_id: str) -> Column:
    """Text key and id in one value that is never null."""
    return F.concat(key, F.coalesce(F.col(doc_id).cast("long").cast("string"), F.lit("")).cast("binary"))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each class of near duplicates, that of the smallest doc_id; all columns stay.

    Null texts count as empty ones, so one of all null and empty texts stays.
    """
    _, found = _classify_texts(documents)
    # Copies of a text differ in their ids, so a text that fills a third of the table is dealt over all tasks.
    firsts = found.where("has_first").select(_row_name(F.col("key"), "class_id").alias("name"))
    kept = with_row(documents, _row_name(text_key(), "doc_id").alias("name")).join(firsts, "name")
    again = Window.partitionBy("name").orderBy(F.lit(1))  # rows that repeat both id and text
    return kept.withColumn("n", F.row_number().over(again)).where("n = 1").select(*own_columns(documents.columns))
