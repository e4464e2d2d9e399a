"""Pack tokenised documents into sequences of a fixed length.

Each document becomes its token ids and an end token; only documents longer
than a sequence are cut. Pieces are then placed by online best fit in bounded
space: of a fixed number of open sequences the one with the least room that
still suffices takes the piece, and when too many are open the fullest closes.
The open sequences hang on a bit set keyed by free room, so that the best one
is the lowest set bit from the piece's length on.
"""

from __future__ import annotations

import functools
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from wardflow.llm.text import load_tokenizer, text_of, tokenizer_json
from wardflow.operators.staging import Stager

#: Sequences that one task fills, and how many of them may be open at once.
TASK_SEQUENCES, OPEN_SEQUENCES = 2000, 1000
#: Words, and runs of letters or signs, whose ids a Python worker remembers.
KNOWN_WORDS, KNOWN_PARTS = 300_000, 600_000
SIGNS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordIds(dict):
    """Token ids of words, as little-endian 32-bit integers, remembered.

    The vocabulary drops white space and joins nothing across it, so a text's
    ids are those of its words. Letters and the signs after them are separate
    pre-tokens, which lets ``word`` and ``word,`` share what is remembered.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.parts: dict[str, bytes] = {}

    def encode(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():  # a single pre-token that needs no normalising but lower case
            return np.array([t.id for t in self.model.tokenize(word.lower())], "<u4").tobytes()
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def part(self, word: str) -> bytes:
        ids = self.parts.get(word)
        if ids is None:
            if len(self.parts) >= KNOWN_PARTS:
                self.parts.clear()
            ids = self.parts[word] = self.encode(word)
        return ids

    def __missing__(self, data: bytes) -> bytes:
        word = data.decode()
        letters = word.rstrip(SIGNS)
        if letters.isalpha() and max(letters) < "\u0250":
            ids = self.part(letters.lower())
            if len(letters) < len(word):
                ids += self.part(word[len(letters):])
        else:
            ids = self.encode(word)
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[data] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.encode().split()))


@functools.lru_cache(maxsize=1)
def _word_ids(content: str) -> WordIds:
    return WordIds(load_tokenizer(content))


def _cut(content: str, room: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, end = _word_ids(content), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = ids_of.of_text(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * room)):
                    part = ids[at:at + 4 * room]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


class BestFit:
    """Places lengths into sequences of ``room``; at most ``most_open`` are open."""

    def __init__(self, room: int, most_open: int):
        self.room, self.most_open = room, most_open
        self.free_bits = 0                           # bit f: an open sequence has f free places
        self.by_free: dict[int, list[int]] = {}
        self.n_open = self.n_sequences = 0

    def _take(self, free: int) -> int:
        at = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free_bits &= ~(1 << free)
        self.n_open -= 1
        return at

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and the offset in it."""
        fitting = self.free_bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.room, self.n_sequences
            self.n_sequences += 1
        left = free - length
        if left:
            self.by_free.setdefault(left, []).append(sequence)
            self.free_bits |= 1 << left
            self.n_open += 1
            if self.n_open > self.most_open:
                self._take((self.free_bits & -self.free_bits).bit_length() - 1)
        return sequence, self.room - free


def _pack(room: int, most_open: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit, first = BestFit(room, most_open), TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = [fit.place(n) for n in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([first + s for s, _ in placed], pa.int64()), pa.array([o for _, o in placed], pa.int64())],
                [*batch.schema.names, "sequence_id", "offset"])
    return run


def pack_documents(documents: DataFrame, tokenizer_path: str, room: int = 4096, end_id: int = 1,
                   most_open: int = OPEN_SEQUENCES) -> DataFrame:
    """One row for each piece of each row of ``documents`` (doc_id long, text).

    The tokenizer must drop white space and end its words there. A null or
    empty text is the end token alone. Repeated rows are packed each; other
    columns are ignored. Returns doc_id, piece (from 0), start (ids of the
    document before it), length, ids_crc32 (of its little-endian 32-bit ids),
    sequence_id and offset; a sequence's pieces follow each other from 0.
    """
    content = tokenizer_json(tokenizer_path)
    stage = Stager(documents.sparkSession)
    pieces = stage(documents.select(F.col("doc_id").cast("long"), text_of().alias("text"))
                   .mapInArrow(_cut(content, room, end_id), PIECE), "pieces")
    total = pieces.agg(F.sum("length")).head()[0] or 0
    tasks = max(1, math.ceil(total / (room * TASK_SEQUENCES)))
    # Long pieces first: the short ones then fill what is left.
    return (pieces.repartition(tasks, "doc_id", "piece", "ids_crc32")
            .sortWithinPartitions(F.desc("length"), "doc_id", "piece", "ids_crc32")
            .mapInArrow(_pack(room, most_open), PIECE + ", sequence_id long, offset long"))
