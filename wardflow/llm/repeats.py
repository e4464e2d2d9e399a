"""Remove long passages that occur more than once in a corpus.

A rolling hash parses each text into phrases, the way prefix-free parsing does:
a 400-byte window belongs to the place in its first bytes where the hash is
lowest, and neighbouring windows that share this trigger form a phrase. The
trigger depends on nothing outside the window, so equal passages are parsed
alike wherever they stand.

Phrases are then brought into an order in which equal ones are neighbours: first
by the bytes that all windows of the phrase share, then by the phrase with all
that its windows reach. A neighbour equal in both proves the whole phrase
repeated; no neighbour equal in the first proves that none of its windows is.
Only phrases between the two, where a repeated passage begins or ends, are cut
into finer ones and ordered again, down to single windows. Ordering uses
fingerprints in place of bytes, since only equality matters here.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from wardflow.llm.text import text_key, text_of, texts_of
from wardflow.operators.staging import Stager

LENGTH = 400
#: Windows whose triggers are sought together, and the bytes that the hash spans.
REACH, GRAM = 192, 32
#: Windows of a phrase after each refinement.
FINER = (16, 1)
GEAR = np.random.Generator(np.random.PCG64(73_056_101)).integers(0, 2**32, 256, dtype=np.uint32)

PHRASE = "shared long, whole long, key binary, starts binary, ahead int, size int, often boolean"
NAMES = ["shared", "whole", "key", "starts", "ahead", "size", "often"]
TYPES = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int32(), pa.int32(), pa.bool_()]


def _fingerprint(data: bytes) -> int:
    return xxhash.xxh3_64_intdigest(data) - 2**63


def triggers(data: bytes) -> np.ndarray:
    """For each window of LENGTH bytes, where the hash is lowest among its first REACH places."""
    values = GEAR[np.frombuffer(data, np.uint8)]
    for width in (1, 2, 4, 8, 16):  # the hash of the GRAM bytes that end at each place
        values[width:] += values[:-width] << np.uint32(width)
    values = values[GRAM - 1:]
    low = values.astype(np.uint64) << np.uint64(32) | np.arange(len(values), dtype=np.uint64)
    width = 1
    while 2 * width <= REACH:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[:len(low) - (REACH - width)], low[REACH - width:])
    return (low[:len(data) - LENGTH + 1] & np.uint64(0xFFFFFFFF)).astype(np.int64)


def phrases(data: bytes) -> dict[tuple[int, int], tuple[list[int], int, int]]:
    """(shared, whole) fingerprints to first windows, places from there to the trigger, and windows."""
    if len(data) < LENGTH:
        return {}
    trigger = triggers(data)
    starts = np.flatnonzero(np.diff(trigger, prepend=-1))
    found: dict = {}
    for start, end, at in zip(starts.tolist(), [*starts[1:].tolist(), len(trigger)], trigger[starts].tolist()):
        names = _fingerprint(data[at:at + LENGTH - REACH + 1]), _fingerprint(data[start:end - 1 + LENGTH])
        if names in found:  # text that repeats itself gives the same phrase again and again
            found[names][0].append(start)
        else:
            found[names] = [start], at - start, end - start
    return found


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), TYPES)], NAMES)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        copies: dict[bytes, list] = {}
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            copies.setdefault(key, [text, 0])[1] += 1
        rows = []
        for key, (text, n) in copies.items():
            for (shared, whole), (starts, ahead, size) in phrases(text.encode()).items():
                rows.append((shared, whole, key, np.array(starts, "<u4").tobytes(), ahead, size, n > 1 or len(starts) > 1))
            if len(rows) >= 50_000:
                yield _rows(rows)
                rows = []
        if rows:
            yield _rows(rows)


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive ordered by shared, whole, key and starts. Adds ``repeated`` and ``open``.

    Open phrases are those to refine, and of equal phrases one or two that
    stand for all in the comparison with them. Of rows from copies of a text one stays.
    """
    before, held = None, None  # what names the last row told, and the row that waits for its successor

    def tell(table: pa.Table, last: bool) -> tuple[pa.Table, tuple | None]:
        nonlocal before
        shared, whole, often = (table.column(n).to_numpy() for n in ("shared", "whole", "often"))
        n = table.num_rows if last else table.num_rows - 1
        same, equal = np.zeros(len(shared) + 1, bool), np.zeros(len(shared) + 1, bool)  # with the row before
        same[1:-1] = shared[1:] == shared[:-1]
        equal[1:-1] = same[1:-1] & (whole[1:] == whole[:-1])
        keys = list(zip(table.column("key").to_pylist(), table.column("starts").to_pylist()))
        copy = np.zeros(len(shared), bool)
        for i in np.flatnonzero(equal[1:-1]) + 1:
            copy[i] = keys[i] == keys[i - 1]
        if before is not None:
            same[0] = before[0] == shared[0]
            equal[0] = same[0] and before[1] == whole[0]
            copy[0] = equal[0] and before[2] == keys[0]
        repeated = often | equal[:-1] | equal[1:]
        edge = same[:-1] & ~equal[:-1] | same[1:] & ~equal[1:]
        keep = (~copy & repeated | edge)[:n]
        if n:
            before = shared[n - 1], whole[n - 1], keys[n - 1]
        out = table.slice(0, n).append_column("repeated", pa.array(repeated[:n])).append_column("open", pa.array(edge[:n]))
        return out.filter(pa.array(keep)), table.slice(n) if not last else None

    for batch in batches:
        table = pa.Table.from_batches([batch])
        if held is not None:
            table = pa.concat_tables([held, table]).combine_chunks()
        if table.num_rows:
            out, held = tell(table, last=False)
            yield from out.combine_chunks().to_batches()
    if held is not None:
        yield from tell(held, last=True)[0].combine_chunks().to_batches()


def _refine(step: int):
    """Cuts each phrase into finer ones that lie alike before its trigger."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text, parts in zip(*(batch.column(k).to_pylist() for k in range(3))):
                data = text.encode()
                for part in parts:
                    ahead = part["ahead"]
                    trigger, low = int.from_bytes(part["start"], "little") + ahead, ahead - part["size"] + 1
                    for n in range(low // step, ahead // step + 1):
                        # Windows from `far` to `near` bytes before the trigger.
                        near, far = max(low, n * step), min(ahead, n * step + step - 1)
                        shared = _fingerprint(data[trigger - n * step:trigger - n * step - step + 1 + LENGTH])
                        whole = _fingerprint(data[trigger - far:trigger - near + LENGTH])
                        rows.append((shared, whole, key, np.array([trigger - far], "<u4").tobytes(), far, far - near + 1, False))
                if len(rows) >= 50_000:
                    yield _rows(rows)
                    rows = []
            if rows:
                yield _rows(rows)
    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts the bytes that repeated windows cover out of each text."""
    for batch in batches:
        keys, texts, found = (batch.column(k).to_pylist() for k in range(3))
        rows = []
        for text, parts in zip(texts, found):
            data = text.encode()
            change = np.zeros(len(data) + 1, np.int64)
            for part in parts:
                starts = np.frombuffer(part["starts"], "<u4").astype(np.int64)
                np.add.at(change, starts, 1)
                np.add.at(change, starts + part["size"] - 1 + LENGTH, -1)
            covered = np.cumsum(change[:-1]) > 0
            kept = np.frombuffer(data, np.uint8)[~covered].tobytes()
            spans = int(np.count_nonzero(np.diff(covered.astype(np.int8), prepend=0) == 1))
            rows.append((int(covered.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.binary()), *(pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.binary())))],
            ["key", "n_removed", "n_spans", "kept_sha256", "kept"]) if rows else batch.slice(0, 0)


def cut_repeats(documents: DataFrame, stage: Stager) -> DataFrame:
    """key (see :func:`wardflow.llm.text.text_key`), n_removed, n_spans, kept_sha256 and kept bytes of each text with repeated passages."""
    schema = PHRASE + ", repeated boolean, open boolean"

    def order(rows: DataFrame, name: str) -> DataFrame:
        return stage(rows.repartition("shared").sortWithinPartitions("shared", "whole", "key", "starts").mapInArrow(_compare_neighbours, schema), name)

    phrase = order(documents.select(text_key().alias("key"), text_of().alias("text")).mapInArrow(_parse, PHRASE), "phrases")
    texts = stage(texts_of(documents, phrase), "texts")
    levels = [phrase]
    for step in FINER:
        # The first window of a phrase stands for its other places in the same text.
        first = F.substring("starts", 1, 4).alias("start")
        parts = levels[-1].where("open").groupBy("key").agg(F.collect_set(F.struct(first, "ahead", "size")).alias("parts"))
        levels.append(order(texts.join(parts, "key").select("key", "text", "parts").mapInArrow(_refine(step), PHRASE), f"phrases-{step}"))
    repeated = levels[0].where("repeated").select("key", "starts", "size")
    for level in levels[1:]:
        repeated = repeated.unionByName(level.where("repeated").select("key", "starts", "size"))
    spans = repeated.groupBy("key").agg(F.collect_list(F.struct("starts", "size")).alias("spans"))
    return texts.join(spans, "key").select("key", "text", "spans").mapInArrow(
        _remove, "key binary, n_removed long, n_spans long, kept_sha256 string, kept binary")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """What is left of each row of ``documents`` (doc_id, text) without repeated passages.

    A byte goes if a string of 400 bytes that covers it also starts anywhere
    else, in the same text or in another one; what is repeated is judged on
    the input. Repeated rows are copies of each other, so all of their bytes
    go if they have 400. A null text is empty; other columns are ignored.
    Returns doc_id, n_bytes, n_removed, n_spans (removed runs) and kept_sha256.
    """
    stage = Stager(documents.sparkSession)
    cut = stage(cut_repeats(documents, stage).drop("kept"), "cut")
    text = text_of().cast("binary")
    rows = documents.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("sha256"), text_key().alias("_key"))
    zero = F.lit(0).cast("long")
    return rows.join(cut, F.col("_key") == F.col("key"), "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", zero).alias("n_removed"), F.coalesce("n_spans", zero).alias("n_spans"),
        F.coalesce("kept_sha256", "sha256").alias("kept_sha256"))
