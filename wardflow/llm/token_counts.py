"""Count the tokens of documents without producing token ids.

A byte-pair tokenizer first cuts a text into pre-tokens (a word with the space
before it, a number, a run of signs) and then splits each one on its own. The
same pre-tokens return all over a corpus, so:

1. each task turns its documents into frequencies, one row for each distinct
   pre-token of a block of documents, with the documents that hold it;
2. the rows are dealt out by pre-token, each distinct pre-token is split once
   and its number of pieces meets all its frequencies;
3. the products are summed for each document of a block.

Pre-tokens that are a single vocabulary entry need no lookup and are counted
in step 1. Blocks are bounded, and a pre-token has one row in a block however
often it occurs, so a very common word gives no task more than one row a block.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from wardflow.llm.text import load_tokenizer, text_of, tokenizer_json

BLOCK_PIECES, BLOCK_DOCUMENTS = 2_000_000, 60_000

# The split pattern of byte-level BPE vocabularies.
PRE_TOKENS = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Characters on whose class (letter, number, other) all Unicode versions agree.
# Texts with others are cut by the tokenizer itself, which is slower.
SETTLED = regex.compile(r"[^\x00-\u052F\u2010-\u2027\u3041-\u3096\u4E00-\u9FA5\uAC00-\uD7A3]")

DOCUMENT = np.dtype([("id", "<i8"), ("known", "?"), ("bytes", "<i8"), ("tokens", "<i8")])
PARTIAL = np.dtype([("document", "<u2"), ("tokens", "<u4")])
ROWS = "key string, block long, documents boolean, payload binary"


def pre_tokens(text: str, tokenizer) -> list[str]:
    """The pre-tokens of a text that holds no special token."""
    if SETTLED.search(text) is None:
        return PRE_TOKENS.findall(text)
    return [text[start:end] for _, (start, end) in tokenizer.pre_tokenizer.pre_tokenize_str(text)]


@functools.lru_cache(maxsize=2)
def _vocabulary(content: str):
    """The tokenizer, its pre-tokens of a single piece, and its special tokens' pattern."""
    tokenizer = load_tokenizer(content)
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    words = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())], skip_special_tokens=False)
    words = [w for w in words if "\ufffd" not in w and w not in special]
    single = {w for w, n in zip(words, piece_counts(words, tokenizer)) if n == 1}
    return tokenizer, single, regex.compile("|".join(map(regex.escape, special)) or r"(?!)")


def piece_counts(words: list[str], tokenizer) -> list[int]:
    return [len(e) for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One binary value for each run of ``data`` that ends at ``ends`` (in items)."""
    offsets = np.concatenate([[0], ends * data.dtype.itemsize]).astype("<i4")
    return pa.BinaryArray.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())])


def _batch(keys: pa.Array, blocks, documents: bool, payload: pa.Array) -> pa.RecordBatch:
    n = len(payload)
    return pa.RecordBatch.from_arrays(
        [keys, pa.array(np.broadcast_to(np.asarray(blocks, dtype="i8"), n)), pa.array(np.full(n, documents)), payload],
        ["key", "block", "documents", "payload"])


def _frequencies(content: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, single, special = _vocabulary(content)
        block = TaskContext.get().partitionId() << 32
        pieces, owners, documents = [], [], []

        def flush():
            table = np.array(documents, dtype=DOCUMENT)
            yield _batch(pa.array([str(block)]), block, True, _binary(table, np.array([len(table)])))
            if pieces:
                words = pa.array(pieces).dictionary_encode()
                codes = words.indices.to_numpy()
                order = np.argsort(codes, kind="stable")
                ends = np.cumsum(np.bincount(codes, minlength=len(words.dictionary)))
                held = np.repeat(np.arange(len(owners), dtype="<u2"), owners)[order]
                yield from pa.Table.from_batches([_batch(words.dictionary, block, False, _binary(held, ends))]).to_batches(20_000)

        for batch in batches:
            for i, text, size in zip(*(batch.column(k).to_pylist() for k in range(3))):
                parts, tokens = [text], 0
                if special.search(text):
                    parts = special.split(text)
                    tokens = len(parts) - 1
                before = len(pieces)
                for part in parts:
                    found = pre_tokens(part, tokenizer)
                    rare = [p for p in found if p not in single]
                    tokens += len(found) - len(rare)
                    pieces += rare
                owners.append(len(pieces) - before)
                documents.append((i or 0, i is not None, size, tokens))
                if len(pieces) >= BLOCK_PIECES or len(documents) >= BLOCK_DOCUMENTS:
                    yield from flush()
                    block += 1
                    pieces, owners, documents = [], [], []
        if documents:
            yield from flush()
    return run


def _count_pieces(content: str):
    """Rows arrive sorted by pre-token: split each distinct one once, sum for each block's document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(content)
        keys, sums, held = [], [], 0
        last, last_count = None, 0

        def compact():
            places, at = np.unique(np.concatenate(keys), return_inverse=True)
            return places, np.bincount(at, np.concatenate(sums)).astype("i8")

        def flush():
            places, total = compact()
            blocks, starts = np.unique(places >> 16, return_index=True)
            out = np.empty(len(places), PARTIAL)
            out["document"], out["tokens"] = places & 0xFFFF, total
            yield _batch(pa.nulls(len(blocks), pa.string()), blocks, False, _binary(out, np.append(starts[1:], len(places))))

        for batch in batches:
            is_list = batch.column(2).to_numpy(zero_copy_only=False)
            if is_list.any():
                yield batch.filter(batch.column(2))
                batch = batch.filter(pa.array(~is_list))
            if not batch.num_rows:
                continue
            words = batch.column(0).dictionary_encode()
            distinct = words.dictionary.to_pylist()
            counts = [last_count] if distinct[0] == last else []
            counts += piece_counts(distinct[len(counts):], tokenizer)
            last, last_count = distinct[-1], counts[-1]
            lists = batch.column(3).to_pylist()
            each = np.array([len(x) // 2 for x in lists])
            documents = np.frombuffer(b"".join(lists), "<u2").astype("i8")
            blocks = batch.column(1).to_numpy()
            # The low 16 bits hold the document, the others the block.
            keys.append((np.repeat(blocks, each) << 16) | documents)
            sums.append(np.repeat(np.array(counts)[words.indices.to_numpy()], each))
            held += len(documents)
            if held > 4_000_000:
                places, total = compact()
                keys, sums, held = [places], [total], len(places)
                if held > 2_000_000:
                    yield from flush()
                    keys, sums, held = [], [], 0
        if keys:
            yield from flush()
    return run


def _sum_block(table: pa.Table) -> pa.Table:
    lists = table.column("documents").to_pylist()
    payload = table.column("payload").to_pylist()
    documents = np.frombuffer(payload[lists.index(True)], DOCUMENT)
    tokens = documents["tokens"].copy()
    for part in (np.frombuffer(p, PARTIAL) for p, is_list in zip(payload, lists) if not is_list):
        tokens[part["document"]] += part["tokens"]  # a document is named once in a part
    return pa.table({"doc_id": pa.array(documents["id"], mask=~documents["known"]),
                     "n_bytes": pa.array(documents["bytes"]), "n_tokens": pa.array(tokens)})


def count_tokens(documents: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of each row of ``documents`` (doc_id long, text).

    The count equals that of the byte-level BPE file at ``tokenizer_path``
    without added begin or end tokens; a special token's string inside a text
    counts as that token. A null text is empty and has 0 tokens; repeated rows
    are counted each; other columns are ignored. Returns doc_id, n_bytes,
    n_tokens and over_limit (more than ``limit`` tokens).
    """
    content = tokenizer_json(tokenizer_path)
    rows = documents.select(F.col("doc_id").cast("long"), text_of().alias("text"),
                            F.octet_length(text_of()).cast("long").alias("size"))
    frequencies = rows.mapInArrow(_frequencies(content), ROWS)
    partial = (frequencies.repartition("key").sortWithinPartitions("key")
               .mapInArrow(_count_pieces(content), ROWS))
    return (partial.groupBy("block").applyInArrow(_sum_block, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
