"""Scores texts with a hidden Markov model whose counts are gathered over the whole training corpus.

A text is a sequence of words and one end.  Latent states follow each other and emit symbols: each of the
``OWN_SYMBOL`` most frequent words is a symbol, and the rest share one for their last two letters.  A shared
symbol's probability is divided among its words by their counts.  Baum-Welch begins on a bounded
sample and goes on with ``PASSES`` passes over every training text, whose expected counts
are summed across partitions.  The scaled forward recursion then gives a text's exact likelihood.

Words are told apart by 64-bit hashes.  Counts of frequent words travel to the tasks, up to ``SENT_WORDS`` of them;
those of all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrahex.llm.words import Words, mix, row_starts, split_words
from terrahex.session import materialize

STATES, PASSES = 8, 2
OWN_SYMBOL, SENT_WORDS = 1 << 13, 1 << 18
ENDINGS = 1 << 10
#: For training, texts are taken in segments of so many tokens.
SEGMENT = 256
SAMPLE_SEGMENTS, SAMPLE_ROUNDS = 3000, 15
#: Tokens that a task holds at once while training.
HELD_TOKENS = 400_000
_END = np.uint64(0)


def token_ids(words: Words) -> np.ndarray:
    """An id for each word; its low bits tell the word's last two letters."""
    lower = lambda b: np.where((b >= 65) & (b <= 90), b + 32, b).astype(np.uint64)
    last = lower(words.data[words.ends - 1])
    before = np.where(words.ends - words.starts > 1, lower(words.data[words.ends - 2]), np.uint64(0))
    ending = mix(last * np.uint64(256) + before) % np.uint64(ENDINGS)
    return ((words.hashes | np.uint64(ENDINGS)) & ~np.uint64(ENDINGS - 1)) | ending  # never 0, which is the end


def sequences(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For a part of the texts at a time: the first one's number, all token ids with their ends, and lengths."""
    for words in split_words(texts):
        ends = np.cumsum(words.counts)
        yield words.first, np.insert(token_ids(words), ends, _END), words.counts + 1


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, counts = np.unique(np.concatenate([ids for _, ids, _ in sequences(batch.column(0))] or [np.zeros(0, np.uint64)]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(ids.view(np.int64)), pa.array(counts, pa.int64())], names=["token", "n"])


class Vocabulary(NamedTuple):
    """What the tasks know of the words' counts."""

    tokens: int
    types: int
    ids: np.ndarray  # of the frequent words, sorted
    counts: np.ndarray
    symbols: np.ndarray  # the word's own symbol, or -1
    own: int  # number of own symbols
    shared: np.ndarray  # for each ending, the counts of its words without an own symbol, one more for each, and one for the unseen

    def look_up(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's symbol, and its count where that is known here, else 0."""
        ending = self.own + (ids % np.uint64(ENDINGS)).astype(np.int64)
        if not len(self.ids):
            return ending, np.zeros(len(ids), np.int64)
        at = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
        hit = self.ids[at] == ids
        own = np.where(hit, self.symbols[at], -1)
        return np.where(own >= 0, own, ending), np.where(hit, self.counts[at], 0)


class Model(NamedTuple):
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray  # symbols x states


def count_words(docs: DataFrame) -> tuple[DataFrame, Vocabulary]:
    """The counts of all training tokens, as a table and in short."""
    table = materialize(docs.select(F.col("text").cast("string")).mapInArrow(_count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")))
    sizes = table.groupBy("n").agg(F.count("*").alias("types")).orderBy(F.desc("n")).toPandas()
    above = np.cumsum(sizes.types.to_numpy(np.int64))
    floor = lambda most: int(sizes.n.to_numpy()[np.searchsorted(above, most, side="right")]) if len(above) and above[-1] > most else 0
    own_floor = floor(OWN_SYMBOL)
    known = table.where(F.col("n") > floor(SENT_WORDS)).toPandas()
    ids, counts = known.token.to_numpy(np.int64).view(np.uint64), known.n.to_numpy(np.int64)
    order = np.argsort(ids)
    ids, counts = ids[order], counts[order]
    own = counts > own_floor
    symbols = np.where(own, np.cumsum(own) - 1, -1)
    shared = np.ones(ENDINGS)
    ending = F.col("token").bitwiseAND(ENDINGS - 1)
    for e, n in table.where(F.col("n") <= own_floor).groupBy(ending).agg(F.sum(F.col("n") + 1)).collect():
        shared[e] += n
    return table, Vocabulary(int((sizes.n * sizes.types).sum()), int(sizes.types.sum()), ids, counts, symbols, int(own.sum()), shared)


def expected_counts(model: Model, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each state is expected to start, to follow each other and to emit each symbol."""
    order = np.argsort(-lengths, kind="stable")
    lengths, first = lengths[order], (np.cumsum(lengths) - lengths)[order]
    steps = int(lengths[0])
    live = np.searchsorted(-lengths, -np.arange(steps), side="left")  # texts longer than t
    seen, forward, scale = [], [], []
    a = None
    for t in range(steps):
        e = model.emits[symbols[first[: live[t]] + t]]
        a = e * (model.start if a is None else a[: live[t]] @ model.moves)
        s = a.sum(1, keepdims=True)
        a = a / s
        seen.append(e), forward.append(a), scale.append(s)
    share, moves = np.empty((len(symbols), STATES)), np.zeros((STATES, STATES))
    b = np.ones((live[-1], STATES))
    for t in range(steps - 1, -1, -1):
        if t < steps - 1:
            ahead = seen[t + 1] * b / scale[t + 1]
            moves += forward[t][: live[t + 1]].T @ ahead
            b = np.ones((live[t], STATES))
            b[: live[t + 1]] = ahead @ model.moves.T
        share[first[: live[t]] + t] = forward[t] * b
    emits = np.stack([np.bincount(symbols, share[:, k], len(model.emits)) for k in range(STATES)], axis=1)
    return share[first].sum(0), moves * model.moves, emits


def improved(starts: np.ndarray, moves: np.ndarray, emits: np.ndarray, usual: np.ndarray) -> Model:
    """The model that fits expected counts; ``usual``, the symbols' shares in the corpus, smooths what a state emits."""
    share = lambda x: x / x.sum(-1, keepdims=True)
    emits = emits + 50 * usual[:, None]
    return Model(share(starts + 1), share(moves + 0.1), emits / emits.sum(0))


def _segments(lengths: np.ndarray) -> np.ndarray:
    parts = -(-lengths // SEGMENT)
    out = np.full(parts.sum(), SEGMENT)
    out[np.cumsum(parts) - 1] = lengths - (parts - 1) * SEGMENT
    return out


def _gather(vocabulary: Vocabulary, model: Model):
    """Sums expected counts over a partition; symbols -1 and below have the moves and the starts."""
    columns = ["symbol", *(f"s{k}" for k in range(STATES))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: list[np.ndarray] = []
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def add() -> None:
            found = expected_counts(model, *(np.concatenate(x) for x in zip(*held)))
            total[:] = [a + b for a, b in zip(total, found)] if total else found
            held.clear()

        for batch in batches:
            for _, ids, lengths in sequences(batch.column(0)):
                held.append((vocabulary.look_up(ids)[0], _segments(lengths)))
                if sum(len(s) for s, _ in held) >= HELD_TOKENS:
                    add()
        if held:
            add()
        if total:
            rows = np.concatenate([total[2], total[1], total[0][None]])
            number = np.concatenate([np.arange(len(total[2])), -1 - np.arange(STATES + 1)])
            some = rows.any(1)
            yield pa.RecordBatch.from_arrays([pa.array(number[some]), *(pa.array(c) for c in rows[some].T)], names=columns)

    return run


def train(docs: DataFrame, vocabulary: Vocabulary) -> Model:
    """Fits the model to all rows' ``text``; NULL counts as empty.  ``doc_id`` chooses the sample to begin with."""
    usual = np.concatenate([np.bincount(vocabulary.symbols[vocabulary.symbols >= 0], vocabulary.counts[vocabulary.symbols >= 0] + 1, vocabulary.own), vocabulary.shared])
    usual /= usual.sum()
    random = np.random.default_rng(3)
    emits = usual[:, None] * random.uniform(0.9, 1.1, (len(usual), STATES))
    model = Model(np.full(STATES, 1 / STATES), np.eye(STATES) * 0.98 + 0.02 / STATES, emits / emits.sum(0))

    rows = docs.select("doc_id", "text").where(F.length("text") > 0)
    chosen = rows.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_SEGMENTS).distinct()
    place = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.ceil(F.length("text") / 1500)).cast("int") * 1500 + 1
    sample = pa.array([r.t for r in rows.join(F.broadcast(chosen), "doc_id").select(
        "doc_id", F.substring("text", place, F.lit(1500)).alias("t")).orderBy("doc_id", "t").limit(SAMPLE_SEGMENTS).collect()], pa.string())
    parts = [(vocabulary.look_up(ids)[0], _segments(lengths)) for _, ids, lengths in sequences(sample)]
    for _ in range(SAMPLE_ROUNDS if parts else 0):
        found = [expected_counts(model, *part) for part in parts]
        model = improved(*(sum(x) for x in zip(*found)), usual)

    sums = [F.sum(f"s{k}") for k in range(STATES)]
    schema = "symbol long, " + ", ".join(f"s{k} double" for k in range(STATES))
    for _ in range(PASSES):
        found = docs.select(F.col("text").cast("string")).mapInArrow(_gather(vocabulary, model), schema).groupBy("symbol").agg(*sums).toPandas().to_numpy()
        counts = np.zeros((len(usual) + STATES + 1, STATES))
        counts[np.where(found[:, 0] >= 0, found[:, 0], len(usual) - 1 - found[:, 0]).astype(int)] = found[:, 1:]
        model = improved(counts[-1], counts[len(usual) : -1], counts[: len(usual)], usual)
    return model


def log_likelihood(model: Model, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The natural logarithm of each sequence's probability, by the scaled forward recursion."""
    order = np.argsort(-lengths, kind="stable")
    sorted_lengths, first = lengths[order], (np.cumsum(lengths) - lengths)[order]
    steps = int(sorted_lengths[0])
    live = np.searchsorted(-sorted_lengths, -np.arange(steps), side="left")
    total, a = np.zeros(len(lengths)), None
    for t in range(steps):
        n = live[t]
        a = model.emits[symbols[first[:n] + t]] * (model.start if a is None else a[:n] @ model.moves)
        s = a.sum(1)
        a /= s[:, None]
        total[:n] += np.log(s)
    out = np.empty(len(lengths))
    out[order] = total
    return out


def _score(vocabulary: Vocabulary, model: Model):
    names = ["row", "doc_id", "token", "n", "n_tokens", "n_known", "base", "score"]
    shared = np.log10(vocabulary.shared)
    whole = np.log10(vocabulary.tokens + vocabulary.types + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for first, ids, lengths in sequences(batch.column(2)):
                symbols, counts = vocabulary.look_up(ids)
                starts = row_starts(lengths)[:-1]
                add = lambda x: np.add.reduceat(x, starts)
                logs = np.log10(counts + 1.0)
                tail = symbols >= vocabulary.own
                inside = np.where(tail, logs - shared[np.maximum(symbols - vocabulary.own, 0)], 0)
                parts.append((symbols.astype(np.int32), lengths, add((counts > 0).astype(np.int64)), add(logs) - lengths * whole, add(inside)))
                # What isn't known here is looked up by a join: one row for each text and such word.
                rare = np.flatnonzero(counts == 0)
                row = first + np.repeat(np.arange(len(lengths)), lengths)[rare]
                word, row = ids[rare].view(np.int64), batch.column(0).take(pa.array(row))
                none = lambda kind: pa.nulls(len(rare), kind)
                yield pa.RecordBatch.from_arrays([row, none(pa.int64()), pa.array(word), pa.array(np.ones(len(rare), np.int64)), none(pa.int64()),
                                                  none(pa.int64()), none(pa.float64()), none(pa.float64())], names=names)
            if parts:
                symbols, lengths, known, base, inside = (np.concatenate(x) for x in zip(*parts))
                score = log_likelihood(model, symbols, lengths) / np.log(10) + inside
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(0), pa.array(np.zeros(len(lengths), np.int64)),
                                                  pa.array(lengths), pa.array(known), pa.array(base), pa.array(score)], names=names)

    return run


def score_texts(docs: DataFrame, table: DataFrame, vocabulary: Vocabulary, model: Model) -> DataFrame:
    """Returns, for every row, ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the model's log10 probability of the text, ``base_score`` that of its words drawn independently by
    their counts plus one.  ``n_known`` counts tokens that the training texts have.  NULL and empty texts are one end.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    scored = rows.mapInArrow(_score(vocabulary, model), "row long, doc_id long, token long, n long, n_tokens long, n_known long, base double, score double")
    seen = table.withColumnRenamed("n", "c")
    log = F.coalesce(F.sum(F.col("n") * F.log10(F.col("c") + 1)), F.lit(0.0))
    found = F.coalesce(F.sum(F.when(F.col("c") > 0, F.col("n"))), F.lit(0))
    return scored.join(seen, "token", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"), (F.max("n_known") + found).alias("n_known"),
        (F.max("base") + log).alias("base_score"), (F.max("score") + log).alias("score")).drop("row")
