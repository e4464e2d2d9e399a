"""Score documents with a small masked language model trained on the corpus.

The model predicts each token of a text from the four tokens on either side of
it, so a text's score is its pseudo-likelihood: the sum of every token's log
probability given those around it. Embeddings of the surrounding tokens,
weighed by their place, make one hidden layer. It predicts first the class of
the token and then the token within its class, two exact softmaxes whose
product is a probability over the whole vocabulary. Classes hold tokens of
similar frequency, so that frequent tokens are in small ones.

Texts are split into tokens once. Spark counts the tokens of all documents,
which gives the classes and the probabilities to start from. Then every
document is trained on: in each round tasks improve the current weights on
their share of the documents, and the results are averaged.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from wardflow.llm.text import load_tokenizer, text_of, tokenizer_json
from wardflow.llm.token_counts import pre_tokens
from wardflow.operators.staging import Stager

SIDE, HIDDEN = 4, 32
#: Neighbouring tokens whose surroundings are weighed as one row; rows of HIDDEN numbers are too short to be fast.
GROUP = 8
ROUNDS, PART_TOKENS, RATE = 4, 8_000_000, 0.1
#: Tokens that a step of training and of scoring looks at.
STEP_TOKENS, SCORE_TOKENS = 8192, 16_384
#: Logits held at once; a step with more is halved.
MOST_CELLS = 16_000_000
#: Up to this many rows of one token are added up together with those of all other tokens.
FEW = 12
#: A small corpus is gone over again until about this many tokens were seen, ten times at most.
LEAST_TOKENS = 4_000_000
#: Rows of weights that travel together.
SLICE = 512
KNOWN_PIECES = 600_000
TOKENS = "doc_id long, n_bytes long, ids binary"


@functools.lru_cache(maxsize=1)
def _pieces(content: str):
    """The tokenizer, its special tokens' pattern, and the ids of pre-tokens, remembered for each worker."""
    tokenizer = load_tokenizer(content)
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    return tokenizer, regex.compile("|".join(map(regex.escape, special)) or r"(?!)"), {}


def _tokenize(content: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, special, known = _pieces(content)
        pack = lambda encoding: np.array(encoding.ids, "<u4").astype(id_type(tokenizer.get_vocab_size())).tobytes()
        for batch in batches:
            sizes, ids = [], []
            for text in batch.column(1).to_pylist():
                sizes.append(len(text.encode()))
                if special.search(text):
                    ids.append(pack(tokenizer.encode(text, add_special_tokens=False)))
                    continue
                found = pre_tokens(text, tokenizer)
                try:
                    ids.append(b"".join(map(known.__getitem__, found)))
                except KeyError:
                    if len(known) >= KNOWN_PIECES:
                        known.clear()
                    new = list(set(found).difference(known))
                    known.update(zip(new, map(pack, tokenizer.encode_batch_fast(new, add_special_tokens=False))))
                    ids.append(b"".join(map(known.__getitem__, found)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "n_bytes", "ids"])
    return run


def id_type(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def tokenize(documents: DataFrame, content: str) -> DataFrame:
    """doc_id, n_bytes and the token ids of each row, as little-endian integers."""
    return documents.select(F.col("doc_id").cast("long"), text_of().alias("text")).mapInArrow(_tokenize(content), TOKENS)


def _count(vocabulary: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary, "i8")
        for batch in batches:
            for ids in batch.column(0):
                counts += np.bincount(np.frombuffer(ids.as_py(), id_type(vocabulary)), minlength=vocabulary)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["token", "n"])
    return run


def _exponentials(runs: list[np.ndarray], cells: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Turns ``cells`` into exponentials. ``runs`` are views of them, with the logits of one choice in each row.

    Returns log probabilities of the chosen cells and the sums of all rows.
    """
    found = cells.take(chosen)
    if cells.max() > 60 or found.min() < -60:  # floats might not hold the sums
        found -= np.concatenate([run.max(axis=1) for run in runs])
        for run in runs:
            run -= run.max(axis=1, keepdims=True)
    np.exp(cells, out=cells)
    ones = np.ones(max(run.shape[1] for run in runs), np.float32)
    sums = np.concatenate([run @ ones[:run.shape[1]] for run in runs])
    return found - np.log(sums), sums


def _around(rows: np.ndarray) -> np.ndarray:
    """A view of ``rows``: for each GROUP of places, the rows at every shift from 0 to 2 * SIDE."""
    groups, wide = (len(rows) - 2 * SIDE) // GROUP, GROUP * HIDDEN
    return np.lib.stride_tricks.as_strided(rows, (groups, 2 * SIDE + 1, wide), (4 * wide, 4 * HIDDEN, 4), writeable=False)


def _weigh(rows: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each place the sum of the rows from there on, each times the weights of its shift."""
    return np.einsum("nkj,kj->nj", _around(rows), np.tile(places, GROUP)).reshape(-1, HIDDEN)


def _sum_by_token(ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``ids`` and the sum of each one's rows."""
    order = np.argsort(ids, kind="stable")
    ids, rows = ids.take(order), rows.take(order, axis=0)
    starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    counts = np.diff(starts, append=len(ids))
    sums = rows.take(starts, axis=0)
    few = np.flatnonzero(counts <= FEW)
    for k in range(1, FEW):
        few = few[counts[few] > k]
        sums[few] += rows.take(starts[few] + k, axis=0)
    ones = np.ones(counts.max(), np.float32)
    many = np.flatnonzero(counts > FEW)
    for at, start, count in zip(many.tolist(), starts[many].tolist(), counts[many].tolist()):
        np.matmul(ones[:count], rows[start:start + count], out=sums[at])
    return ids[starts], sums


class TokenNetwork:
    """Weights are rows of one table: tokens around (and the end of a text), places, classes, tokens predicted.

    The last hidden number is always 1, which makes the last column of the
    predicted rows a bias. Tokens are numbered by falling frequency.
    """

    def __init__(self, content: str, counts: np.ndarray):
        self.content, n = content, len(counts)
        order = np.argsort(-counts, kind="stable")
        self.rank = np.empty(n, id_type(n + 1))
        self.rank[order] = np.arange(n)
        share = (counts[order] + 0.1) / (counts.sum() + 0.1 * n)
        starts, held, used = [0], 0.0, int(np.count_nonzero(counts))
        for at, part in enumerate(share[:used].tolist()):
            # A wider class costs each of its tokens more, another class costs all tokens: both matter alike here.
            if at > starts[-1] and (held + part) * (at + 1 - starts[-1]) > 1:
                starts.append(at)
                held = 0.0
            held += part
        if 0 < used < n:
            starts.append(used)
        self.starts = np.array([*starts, n])
        # The end of a text is in no class; it is never predicted.
        self.class_of = np.append(np.repeat(np.arange(len(starts)), np.diff(self.starts)), len(starts)).astype("<u2")
        self.at = np.cumsum([0, n + 1, 2 * SIDE, len(starts), n])
        rng = np.random.default_rng(11)
        self.table = np.zeros((self.at[-1], HIDDEN), np.float32)
        self.table[:n + 1] = rng.normal(0, 0.1, (n + 1, HIDDEN))
        self.table[self.at[1]:self.at[2]] = rng.normal(0, 1, (2 * SIDE, HIDDEN))
        of_class = np.add.reduceat(share, starts)
        self.table[self.at[2]:self.at[3], -1] = np.log(of_class)
        self.table[self.at[3]:, -1] = np.log(share / of_class[self.class_of[:-1]])
        self.slopes = np.zeros(len(self.table), np.float32)  # mean squares so far, which slow the steps

    def joined(self, texts: list[bytes]) -> np.ndarray:
        """The tokens of all texts by rank, with SIDE ends before, between and after them."""
        n = len(self.rank)
        gap = np.full(SIDE, n, self.rank.dtype)
        return np.concatenate([gap, *(x for t in texts for x in (self.rank[np.frombuffer(t, id_type(n))], gap))])

    def _step(self, first: int, slope: np.ndarray, rate: float, rows: np.ndarray | None = None) -> None:
        rows = slice(first, first + len(slope)) if rows is None else rows
        self.slopes[rows] += np.einsum("ij,ij->i", slope, slope) / HIDDEN
        self.table[rows] -= rate * slope / np.sqrt(self.slopes[rows] + 1e-8)[:, None]

    def run(self, ids: np.ndarray, rate: float = 0.0) -> np.ndarray:
        """Log probability of each of ``ids`` but the SIDE outer ones on both sides; with a rate, also one step of training."""
        size = len(ids) - 2 * SIDE
        ids = np.append(ids, np.full(-size % GROUP, len(self.rank), ids.dtype))
        n, n_classes = len(ids) - 2 * SIDE, len(self.starts) - 1
        # In the order of their classes, each class is a range; ends of texts come last and are left out.
        target = ids[SIDE:SIDE + n]
        kinds = self.class_of.take(target)
        order = np.argsort(kinds, kind="stable")
        ends = np.cumsum(np.bincount(kinds, minlength=n_classes + 1)[:-1])
        used = int(ends[-1])
        out = np.zeros(n, np.float32)
        if not used:
            return out[:size]
        kinds, wanted = kinds.take(order[:used]).astype("i8"), target.take(order[:used])
        # Two choices for each token: its class, then itself within the class.
        sizes = np.concatenate([np.full(used, n_classes), np.diff(self.starts).take(kinds)])
        starts = np.cumsum(sizes) - sizes
        n_cells = int(starts[-1] + sizes[-1])
        if n_cells > MOST_CELLS and n > GROUP:
            half = n // 2
            return np.concatenate([self.run(ids[:half + 2 * SIDE], rate), self.run(ids[half:], rate)])[:size]

        places = np.insert(self.table[self.at[1]:self.at[2]], SIDE, 0, axis=0)  # the token itself is hidden
        near = self.table.take(ids, axis=0)
        hidden = _weigh(near, places)
        np.tanh(hidden, out=hidden)
        hidden[:, -1] = 1
        hidden = hidden.take(order, axis=0)
        cells, weights = np.empty(n_cells, np.float32), self.table[self.at[2]:]
        parts, done = [], 0
        for a, b, low, high in [(0, used, 0, n_classes), *zip([0, *ends.tolist()], ends.tolist(), (n_classes + self.starts).tolist(), (n_classes + self.starts[1:]).tolist())]:
            if a < b:
                part = cells[done:done + (b - a) * (high - low)].reshape(b - a, high - low)
                np.matmul(hidden[a:b], weights[low:high].T, out=part)
                parts.append((part, a, b, low, high))
                done += part.size
        chosen = starts + np.concatenate([kinds, wanted - self.starts.take(kinds)])
        found, sums = _exponentials([part[0] for part in parts], cells, chosen)
        out[order[:used]] = found[:used] + found[used:]
        if rate:
            cells *= np.repeat(1 / sums, sizes)
            cells[chosen] -= 1
            back, slope = np.zeros((n, HIDDEN), np.float32), np.zeros((parts[-1][-1], HIDDEN), np.float32)
            for part, a, b, low, high in parts:
                back[a:b] += part @ weights[low:high]
                np.matmul(part.T, hidden[a:b], out=slope[low:high])
            self._step(self.at[2], slope, rate)
            hidden *= hidden
            back *= np.subtract(1, hidden, out=hidden)
            place = np.empty(n, "i8")
            place[order] = np.arange(n)
            # Slopes lie between 2 * SIDE empty rows, so that each token meets all places it was seen from.
            slope = np.zeros((n + 4 * SIDE, HIDDEN), np.float32)
            slope[2 * SIDE:-2 * SIDE] = back.take(place, axis=0)
            of_places = np.einsum("nkj,nj->kj", _around(near), slope[2 * SIDE:-2 * SIDE].reshape(-1, GROUP * HIDDEN))
            rows, spread = _sum_by_token(ids, _weigh(slope, places[::-1]))
            self._step(0, spread, rate, rows)
            self._step(self.at[1], np.delete(of_places.reshape(-1, GROUP, HIDDEN).sum(axis=1), SIDE, axis=0), rate)
        return out[:size]

    def train(self, ids: np.ndarray, passes: int, seed: int, rate: float) -> None:
        step, rng = int(np.clip(len(ids) // 200, 256, STEP_TOKENS)), np.random.default_rng(seed)
        for _ in range(passes):
            for at in rng.permutation(np.arange(0, len(ids) - 2 * SIDE, step)):
                self.run(ids[at:at + step + 2 * SIDE], rate)

    def log_probabilities(self, ids: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.float32), *(self.run(ids[at:at + SCORE_TOKENS + 2 * SIDE]) for at in range(0, len(ids) - 2 * SIDE, SCORE_TOKENS))])

    def seen(self, ids: np.ndarray) -> np.ndarray:
        """How often ``ids`` give each row of weights a slope."""
        n = np.bincount(ids, minlength=len(self.rank) + 1)
        of_class = np.add.reduceat(n[:-1], self.starts[:-1])
        return np.concatenate([n, np.full(2 * SIDE, len(ids)), np.full(len(of_class), len(ids)), of_class[self.class_of[:-1]]])


def _train_part(network: TokenNetwork, passes: int, turn: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = [t for b in batches for t in b.column(0).to_pylist()]
        if any(texts):
            ids = network.joined(texts)
            network.train(ids, passes, turn, RATE)
            seen = network.seen(ids)
            trained = np.flatnonzero(seen)  # only these rows travel, each with its place in the slice
            rows = np.column_stack([trained % SLICE, network.table[trained], network.slopes[trained], seen[trained]]).astype("<f4")
            slices, starts = np.unique(trained // SLICE, return_index=True)
            pieces = {int(at): part.tobytes() for at, part in zip(slices, np.split(rows, starts[1:]))}
            yield pa.RecordBatch.from_arrays([pa.array(pieces.keys(), pa.int32()), pa.array(pieces.values(), pa.binary())], ["slice", "rows"])
    return run


def _average(table: pa.Table) -> pa.Table:
    """Mean of a slice's rows over all parts, each counting as much as it was trained there."""
    total = np.zeros((SLICE, HIDDEN + 2))
    for part in table.column("rows"):
        rows = np.frombuffer(part.as_py(), "<f4").reshape(-1, HIDDEN + 3).astype("f8")
        total[rows[:, 0].astype(int)] += np.column_stack([rows[:, 1:-1] * rows[:, -1:], rows[:, -1]])
    total[:, :-1] /= np.maximum(total[:, -1:], 1)
    return pa.table({"slice": table.column("slice")[:1], "rows": pa.array([total.astype("<f4").tobytes()])})


def _train(tokens: DataFrame, content: str) -> TokenNetwork:
    """Trains on all of ``tokens``, a stored table. Only token counts and weights come to the driver, about 14 MB a round."""
    vocabulary = load_tokenizer(content).get_vocab_size()
    counts = np.zeros(vocabulary, "i8")
    for token, n in tokens.select("ids").mapInArrow(_count(vocabulary), "token long, n long").groupBy("token").agg(F.sum("n")).collect():
        counts[token] = n
    network, total = TokenNetwork(content, counts), int(counts.sum())
    parts = max(1, -(-total // PART_TOKENS))
    rounds = min(ROUNDS, parts)
    passes = min(10, max(1, LEAST_TOKENS // max(total, 1)))
    # Dealt by row, so that copies of one text spread and each part is a fair sample.
    dealt = tokens.select("ids", F.xxhash64(F.monotonically_increasing_id()).alias("deal"))
    size = -(-parts // rounds)
    for turn in range(rounds):
        mine = dealt.where(F.pmod("deal", F.lit(rounds)) == turn).repartition(size)
        trained = mine.select("ids").mapInArrow(_train_part(network, passes, turn), "slice int, rows binary")
        for at, rows in trained.groupBy("slice").applyInArrow(_average, "slice int, rows binary").collect():
            rows = np.frombuffer(bytes(rows), "<f4").reshape(-1, HIDDEN + 2)
            known = np.flatnonzero(rows[:, -1])
            network.table[at * SLICE + known], network.slopes[at * SLICE + known] = rows[known, :HIDDEN], rows[known, HIDDEN]
    return network


def train_network(documents: DataFrame, tokenizer_path: str) -> TokenNetwork:
    """A network over the tokens of the byte-level BPE file at ``tokenizer_path``, trained on all texts."""
    content = tokenizer_json(tokenizer_path)
    return _train(Stager(documents.sparkSession)(tokenize(documents, content), "tokens"), content)


def _score(network: TokenNetwork):
    def flush(rows: list[tuple]) -> pa.RecordBatch:
        doc_ids, sizes, texts = zip(*rows)
        ids = network.joined(texts)
        sums = np.concatenate([[0.0], np.cumsum(network.log_probabilities(ids), dtype="f8")])
        lengths = np.array([len(t) for t in texts]) // np.dtype(id_type(len(network.rank))).itemsize
        ends = np.cumsum(lengths + SIDE) - SIDE
        total, sizes = sums[ends] - sums[ends - lengths], np.array(sizes)
        return pa.RecordBatch.from_arrays(
            [pa.array(doc_ids, pa.int64()), pa.array(sizes), pa.array(total), pa.array(total / np.maximum(sizes, 1), mask=sizes == 0)],
            ["doc_id", "n_bytes", "log_likelihood", "mean_log_likelihood"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                rows.append(row)
                held += len(row[2])
                if held >= 4_000_000:
                    yield flush(rows)
                    rows, held = [], 0
        if rows:
            yield flush(rows)
    return run


def score_documents(documents: DataFrame, tokenizer_path: str, network: TokenNetwork | None = None) -> DataFrame:
    """Pseudo-log-likelihood of each row of ``documents`` (doc_id long, text), in nats.

    Without ``network``, one is trained on the documents themselves, over the
    tokens of the byte-level BPE file at ``tokenizer_path``. A null or empty
    text scores 0 and has no mean; repeated rows score alike; other columns
    are ignored. Training goes over a corpus of few tokens up to ten times, as
    one pass would teach little. Returns doc_id, n_bytes, log_likelihood and
    mean_log_likelihood (for each byte).
    """
    if network is None:
        content = tokenizer_json(tokenizer_path)
        tokens = Stager(documents.sparkSession)(tokenize(documents, content), "tokens")
        network = _train(tokens, content)
    else:
        tokens = tokenize(documents, network.content)
    return tokens.mapInArrow(_score(network), "doc_id long, n_bytes long, log_likelihood double, mean_log_likelihood double")
