"""Fingerprints that survive edits: sets of content-defined chunks.

A gear hash over the last 32 bytes decides where a text is cut, so an
insertion moves the cuts near it and leaves the others. Cuts are normalised:
below the usual size only a strict pattern cuts, above it a loose one, which
keeps chunk sizes close together. A text's fingerprint is the set of its
chunks' digests with their lengths, and the share of a text that another one
contains is the length of the chunks that both have.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from wardflow.llm.text import text_of
from wardflow.session import shuffle_partitions

MIN_CHUNK, USUAL_CHUNK, MAX_CHUNK = 32, 96, 384
STRICT_BITS, LOOSE_BITS = 8, 6
# One random number for each byte value, the same in every process.
GEAR = np.random.Generator(np.random.PCG64(20_240_229)).integers(0, 2**32, 256, dtype=np.uint32)

OUTPUT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of ``data`` end."""
    values = GEAR[np.frombuffer(data, np.uint8)]
    for width in (1, 2, 4, 8, 16):  # each step doubles the bytes that the hash spans
        values[width:] += values[:-width] << np.uint32(width)
    loose = np.flatnonzero(values >> np.uint32(32 - LOOSE_BITS) == 0)
    strict = values[loose] >> np.uint32(32 - STRICT_BITS) == 0
    ends, start = [], 0
    for end, is_strict in zip((loose + 1).tolist() + [len(data)], strict.tolist() + [False]):
        while end - start > MAX_CHUNK:
            start += MAX_CHUNK
            ends.append(start)
        if end - start >= USUAL_CHUNK or is_strict and end - start >= MIN_CHUNK:
            ends.append(end)
            start = end
    if start < len(data):
        ends.append(len(data))
    return ends


def chunks(text: str) -> dict[str, int]:
    """Digest (12 hex digits) and length of each distinct chunk."""
    data, start, found = text.encode(), 0, {}
    for end in chunk_ends(data):
        found[xxhash.xxh3_64_hexdigest(data[start:end])[:12]] = end - start
        start = end
    return found


def fingerprint(found: dict[str, int]) -> str:
    return " ".join(f"{digest}:{length}" for digest, length in sorted(found.items()))


def containment(own: dict[str, int], other: dict[str, int]) -> float:
    """Share of ``own``'s length that ``other`` has too; 1 for two empty texts."""
    if not own:
        return float(not other)
    return sum(length for digest, length in own.items() if digest in other) / sum(own.values())


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive in the order of documents; each is compared with the one after it."""
    last, rows = None, []
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def out():
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    for batch in batches:
        for doc_id, text, is_guest in zip(*(batch.column(k).to_pylist() for k in range(3))):
            found = chunks(text)
            if last is not None:
                last_id, last_text, last_found = last
                n = len(last_text)
                edited = last_text[:n - n // 4] + text[:n // 4]
                edited_found = chunks(edited)
                rows.append((last_id, n, hashlib.sha256(edited.encode()).hexdigest(), fingerprint(last_found),
                             fingerprint(edited_found), containment(last_found, edited_found), containment(last_found, found)))
            last = None if is_guest else (doc_id, text, found)
            if len(rows) >= 1000:
                yield out()
                rows = []
    if rows:
        yield out()


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprint each document (doc_id, text) and its edited text.

    The edited text has its last quarter replaced by the beginning of the next
    document in ascending doc_id; the first document follows the last. Null
    ids come first, equal ids are ordered by text, a null text is empty, other
    columns are ignored. ``near_edited`` and ``near_next`` are the share of the
    document that the edited text and the next document contain.

    Texts move once: they are dealt out in ranges of doc_id that begin at ids
    which occur, and a range's first document is also sent to the range before
    it, as the successor of the last one there.
    """
    spark = documents.sparkSession
    parts = shuffle_partitions(spark)
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63))
    rows = documents.select(F.col("doc_id").cast("long"), text_of().alias("text"), order.alias("_order"))
    # As many numbers as there are partitions.
    starts = rows.agg(F.min("_order"), F.percentile_approx("_order", [k / parts for k in range(1, parts)] or [0.5], 100 * parts)).head()
    starts = np.array(sorted({starts[0], *starts[1]}) if starts[0] is not None else [0], dtype="i8")

    @F.pandas_udf("long")
    def place(ids: pd.Series) -> pd.Series:
        """Twice the range's number, plus 1 for the range's first id."""
        at = np.searchsorted(starts, ids, side="right") - 1
        return pd.Series(2 * at + (starts[at] == ids))

    own = F.col("_place").bitwiseAND(1) == 0
    block = F.shiftright("_place", 1)
    before = F.pmod(block - 1, F.lit(len(starts)))
    target = F.when(own, F.array(F.struct(block.alias("block"), F.lit(False).alias("guest")))).otherwise(
        F.array(F.struct(block.alias("block"), F.lit(False).alias("guest")), F.struct(before.alias("block"), F.lit(True).alias("guest"))))
    return (rows.withColumn("_place", place("_order")).select("doc_id", "text", "_order", F.explode(target).alias("_to"))
            .repartitionById(len(starts), F.col("_to.block").cast("int"))
            .sortWithinPartitions("_to.guest", "_order", "text")
            .select("doc_id", "text", F.col("_to.guest").alias("guest")).mapInArrow(_compare, OUTPUT))
