"""Rank all documents for each query by the words they share, skipping most of the work.

Documents are indexed in blocks: one row holds the postings of some thousand
documents, so a task searches a block without any shuffle. A term adds to a
document's score its weight times a saturating function of its frequency, its
impact. Within a block:

1. the largest impact of each term bounds what it can add to any document;
2. for pairs of frequent terms, the intersection of their postings gives the
   largest impact both have together in one document, mostly less than the sum
   of their maxima;
3. the terms of a query are read from rare to frequent. As soon as the bounds of
   the terms still unread, taken in pairs, can't lift a new document above the
   k-th best score, only documents that can still get there are looked up.

The k-th best score of a first part of the blocks holds for all of them, so that
later blocks start with a high bar. Scores are whole numbers and exact: bounds
only decide what need not be read.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from wardflow.llm.text import row_count, text_of
from wardflow.operators.staging import Stager

#: A block ends at this many documents or words.
BLOCK_DOCUMENTS, BLOCK_WORDS = 8_192, 3_000_000
#: Queries searched in one pass over the index; their texts are held by every task.
QUERY_BLOCK = 2_000
#: Frequent terms of a block for which joint maxima of pairs are kept.
PAIRED_TERMS = 48
#: One in this many blocks is searched first, to find out how high the bar lies.
FIRST_BLOCKS = 16

# ASCII letters become small, other ASCII signs separate; bytes of all other characters are kept.
_FOLD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()

BLOCK = ("block long, documents long, words long, ids binary, sizes binary, terms array<struct<term:binary,documents:long>>, "
         "postings binary, frequencies binary")


def terms_of(text: str) -> list[bytes]:
    return text.encode().translate(_FOLD).split()


def _index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents (id, text) to blocks of postings."""
    block = TaskContext.get().partitionId() << 32
    codes: dict[bytes, int] = defaultdict()
    codes.default_factory = codes.__len__
    ids, sizes, words = [], [], []

    def flush() -> pa.RecordBatch:
        owners = np.repeat(np.arange(len(ids)), sizes)
        pairs, counts = np.unique(np.array(words, dtype="i8") * len(ids) + owners, return_counts=True)
        places, documents = np.divmod(pairs, len(ids))
        held = np.bincount(places, minlength=len(codes))
        terms = pa.StructArray.from_arrays([pa.array(list(codes), pa.binary()), pa.array(held)], ["term", "documents"])
        packed = [np.array(ids, "<i8"), np.array(sizes, "<i8"), documents.astype("<u2"), counts.astype("<u4")]
        ids_, sizes_, postings, frequencies = (pa.array([a.tobytes()]) for a in packed)
        return pa.RecordBatch.from_arrays(
            [pa.array([block]), pa.array([len(ids)]), pa.array([len(words)]), ids_, sizes_,
             pa.ListArray.from_arrays(pa.array([0, len(terms)], pa.int32()), terms), postings, frequencies],
            ["block", "documents", "words", "ids", "sizes", "terms", "postings", "frequencies"])

    for batch in batches:
        for number, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            found = [codes[t] for t in terms_of(text)]
            if number is None or not found:
                continue
            ids.append(number)
            sizes.append(len(found))
            words += found
            if len(ids) >= BLOCK_DOCUMENTS or len(words) >= BLOCK_WORDS:
                yield flush()
                block += 1
                codes.clear()
                ids, sizes, words = [], [], []
    if ids:
        yield flush()


class _Block:
    """One block's postings with the impacts of the terms that queries use."""

    def __init__(self, row: dict, weights: dict[bytes, int], documents: int, words: int):
        self.ids = np.frombuffer(row["ids"], "<i8")
        sizes = np.frombuffer(row["sizes"], "<i8").tolist()
        # Python's whole numbers, as the product can pass 64 bits in a large corpus.
        length = 20 * np.array([50 + 50 * n * documents // words for n in sizes], dtype="i8")
        postings, frequencies = np.frombuffer(row["postings"], "<u2"), np.frombuffer(row["frequencies"], "<u4")
        self.lists, self.top = {}, {}
        end = 0
        for term, size in zip(*(row["terms"].field(i).to_pylist() for i in range(2))):
            part, end = slice(end, end + size), end + size
            weight = weights.get(term)
            if weight:
                held, times = postings[part].astype("i8"), frequencies[part].astype("i8")
                impacts = weight * (1_000_000_000 * times // (1000 * times + length[held]))
                self.lists[term] = held, impacts
                self.top[term] = int(impacts.max())
        self.pairs = self._joint_maxima()

    def _joint_maxima(self) -> dict[tuple[bytes, bytes], int]:
        """For pairs of the most frequent terms, the most that a document gets from both."""
        frequent = sorted(self.lists, key=lambda t: (-len(self.lists[t][0]), t))[:PAIRED_TERMS]
        self.dense = {}
        for term in frequent:
            row = np.zeros(len(self.ids), dtype="i8")
            row[self.lists[term][0]] = self.lists[term][1]
            self.dense[term] = row
        joint = {}
        for i, one in enumerate(frequent):
            held, impacts = self.lists[one]
            for other in frequent[:i]:
                joint[one, other] = joint[other, one] = max(int((impacts + self.dense[other][held]).max()), self.top[other])
        return joint

    def bounds(self, terms: list[bytes]) -> list[int]:
        """The most that the terms from each place on can add to a document, taken in pairs from the end."""
        most = [0] * (len(terms) + 1)
        for i in range(len(terms) - 1, -1, -1):
            most[i] = most[i + 1] + self.top[terms[i]]
            if i + 2 <= len(terms) and (terms[i], terms[i + 1]) in self.pairs:
                most[i] = min(most[i], most[i + 2] + self.pairs[terms[i], terms[i + 1]])
        return most

    def look_up(self, term: bytes, documents: np.ndarray) -> np.ndarray:
        if term in self.dense:
            return self.dense[term][documents]
        held, impacts = self.lists[term]
        at = np.minimum(np.searchsorted(held, documents), len(held) - 1)
        return np.where(held[at] == documents, impacts[at], 0)

    def search(self, query: list[bytes], k: int, bar: int) -> tuple[np.ndarray, np.ndarray]:
        """ids and scores of all documents that can be among the ``k`` best and reach ``bar``."""
        terms = sorted((t for t in query if t in self.lists), key=lambda t: (len(self.lists[t][0]), t))
        most = self.bounds(terms)
        scores = np.zeros(len(self.ids), dtype="i8")
        read = 0
        while read < len(terms) and most[read] >= bar:
            held, impacts = self.lists[terms[read]]
            scores[held] += impacts
            read += 1
            if len(scores) > k and read % 8 == 0:
                bar = max(bar, int(np.partition(scores, -k)[-k]))
        documents = np.flatnonzero((scores > 0) & (scores + most[read] >= bar))
        scores = scores[documents]
        for place in range(read, len(terms)):
            scores = scores + self.look_up(terms[place], documents)
            able = scores + most[place + 1] >= bar
            documents, scores = documents[able], scores[able]
        if len(scores) > k:
            bar = max(bar, int(np.partition(scores, -k)[-k]))
        best = scores >= max(bar, 1)
        return self.ids[documents[best]], scores[best]


def _search(queries: list[tuple[int, list[bytes], int]], weights: dict[bytes, int], documents: int, words: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in ("ids", "sizes", "postings", "frequencies", "terms")}
                row = {name: value.values if name == "terms" else value.as_buffer() for name, value in row.items()}
                block = _Block(row, weights, documents, words)
                for item, terms, bar in queries:
                    ids, scores = block.search(terms, k, bar)
                    if len(ids):
                        yield pa.RecordBatch.from_arrays([pa.array([item] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"])
    return run


def build_index(documents: DataFrame, stage: Stager) -> DataFrame:
    """The written index: a row for each block of documents (doc_id, text)."""
    rows = documents.select(F.col("doc_id").cast("long"), text_of().alias("text"))
    return stage(rows.mapInArrow(_index_blocks, BLOCK), "search-index")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def rank_documents(documents: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents for each query, as item_id, rank, doc_id and score.

    ``documents`` needs doc_id and text, ``queries`` item_id and text. Terms are
    runs of ASCII letters and digits and all other characters; only A-Z are
    lower-cased. Every document that shares a term of weight above 0 with a query
    can be found; equal scores go by ascending doc_id. Null and empty texts have
    no terms, so they neither find nor are found; rows without a doc_id are left
    out. Repeated documents are ranked each; rows of one item_id are one query.
    Other columns are ignored; an empty table on either side gives an empty result.
    """
    spark = documents.sparkSession
    stage = Stager(spark)
    index = build_index(documents, stage)
    totals = index.agg(F.sum("documents"), F.sum("words")).head()
    items = stage(queries.groupBy(F.col("item_id").cast("long")).agg(F.array_join(F.collect_set("text"), " ").alias("text")), "queries")
    blocks = math.ceil(row_count(items) / QUERY_BLOCK) if totals[0] else 0
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()  # about QUERY_BLOCK rows
        texts = {row["item_id"]: sorted(set(terms_of(row["text"]))) for row in part}
        wanted = spark.createDataFrame([(t,) for t in sorted({t for terms in texts.values() for t in terms})], "term binary")
        counts = (index.select(F.inline("terms")).join(F.broadcast(wanted), "term").groupBy("term").agg(F.sum("documents"))).collect()
        weights = {bytes(t): math.floor(1000 * math.log((2 * totals[0] + 2) / (2 * n + 1))) for t, n in counts}

        def search(blocks_read: DataFrame, bars: dict) -> DataFrame:
            asked = [(item, terms, bars.get(item, 0)) for item, terms in texts.items()]
            return blocks_read.mapInArrow(_search(asked, weights, *totals, k), "item_id long, doc_id long, score long")

        first = search(index.where(F.pmod(F.xxhash64("block"), F.lit(FIRST_BLOCKS)) == 0), {})
        bars = {row["item_id"]: row["score"] for row in _best(first, k).where(F.col("rank") == k).collect()}
        best = stage(_best(search(index, bars), k), "ranked")
        found = best if found is None else found.unionByName(best)
    if found is None:
        found = spark.createDataFrame([], "item_id long, doc_id long, score long, rank int")
    return found.select("item_id", "rank", "doc_id", "score")
