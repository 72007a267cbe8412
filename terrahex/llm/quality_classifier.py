"""Tells good texts from junk by attention-based learning from bags of passages.

Labels belong to whole texts, but junk may fill only part of one.  So a text is a bag of passages.  Every passage is
encoded, gated attention learns from the texts' labels alone which passages matter, and the text is scored on
the mean of its passages' encodings, weighted by attention.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrahex.llm.words import row_starts, split_words

#: Words of a passage.
PASSAGE = 64
#: Labelled texts that train the model, and passages of each: evenly spaced ones where a text has more.
LABELLED, MOST_PASSAGES = 4_000, 32
#: Sizes of a passage's encoding and of the attention's hidden layer, and steps of training.
ENCODING, HIDDEN, STEPS = 16, 8, 250

#: Shares of a passage's bytes that are of each kind: classes of ASCII bytes, and all above.
KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>@^~=+_\\/{}[]", b".,;:?'\"()-", b"!", bytes(range(128, 256)))
#: Random projections of the words themselves.
PROJECTIONS = 32
FEATURES = len(KINDS) + 4 + PROJECTIONS


def describe(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For a part of the texts at a time: the first one's number, each text's number of passages, and all passages' features.

    Features are shares of kinds of bytes, distinct words, words equal to the one before, the words' mean length, and whether
    there is any word; then, for each bit of the words' hashes, how much more often it is set than not.
    A text without words has one passage of zeros.
    """
    for words in split_words(texts):
        counts, h = words.counts, words.hashes
        passages = np.maximum(-(-counts // PASSAGE), 1)
        x = np.zeros((passages.sum(), FEATURES), np.float32)
        if len(h):
            text_of = np.repeat(np.arange(len(counts)), counts)
            within = np.arange(len(h)) - row_starts(counts)[text_of]
            row = row_starts(passages)[text_of] + within // PASSAGE
            cut = np.flatnonzero(np.diff(row, prepend=-1))
            used, n = row[cut], np.diff(cut, append=len(h))[:, None]
            size = words.ends - words.starts
            letters = np.add.reduceat(size, cut)[:, None]
            for k, kind in enumerate(KINDS):
                table = np.zeros(256, np.int64)
                table[list(kind)] = 1
                seen = np.concatenate([[0], np.cumsum(table[words.data])])
                x[used, k] = (np.add.reduceat(seen[words.ends] - seen[words.starts], cut)[:, None] / letters)[:, 0]
            order = np.lexsort((h, row))
            new = np.ones(len(h))
            new[1:] = (h[order][1:] != h[order][:-1]) | (row[order][1:] != row[order][:-1])
            same = np.zeros(len(h))
            same[1:] = (h[1:] == h[:-1]) & (row[1:] == row[:-1])
            k = len(KINDS)
            x[used, k : k + 4] = np.hstack([np.add.reduceat(new, cut)[:, None] / n, np.add.reduceat(same, cut)[:, None] / n,
                                            np.minimum(letters / n / 10, 5), np.ones_like(n)])
            for b in range(PROJECTIONS):
                up = np.add.reduceat(((h >> np.uint64(b)) & np.uint64(1)).astype(np.int64), cut)[:, None]
                x[used, k + 4 + b] = ((2 * up - n) / np.sqrt(n * PASSAGE))[:, 0]
        yield words.first, passages, x


class Model(NamedTuple):
    """Weights of the encoder, of attention (its content and its gate), and of the final score."""

    encode: np.ndarray  # (features + 1) x encoding
    content: np.ndarray  # encoding x hidden
    gate: np.ndarray  # encoding x hidden
    attend: np.ndarray  # hidden
    weigh: np.ndarray  # encoding + 1


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def forward(model: Model, x: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, ...]:
    """Encodings, attention's content and gate, each passage's share of attention, the texts' encodings and scores."""
    first = row_starts(passages)[:-1]
    e = np.tanh(x @ model.encode[:-1] + model.encode[-1])
    c, g = np.tanh(e @ model.content), sigmoid(e @ model.gate)
    a = np.exp(np.clip((c * g) @ model.attend, -30, 30))
    a /= np.repeat(np.add.reduceat(a, first), passages)
    z = np.add.reduceat(a[:, None] * e, first)
    return e, c, g, a, z, sigmoid(z @ model.weigh[:-1] + model.weigh[-1])


def gradients(model: Model, x: np.ndarray, passages: np.ndarray, truth: np.ndarray) -> Model:
    """How the mean log loss changes with each weight."""
    e, c, g, a, z, p = forward(model, x, passages)
    error = (p - truth) / len(truth)
    d_z = np.repeat(error, passages)[:, None] * model.weigh[:-1]
    d_share = (d_z * e).sum(1)
    d_logit = a * (d_share - np.repeat(np.add.reduceat(a * d_share, row_starts(passages)[:-1]), passages))
    d_content = d_logit[:, None] * model.attend * g * (1 - c**2)
    d_gate = d_logit[:, None] * model.attend * c * g * (1 - g)
    d_e = (a[:, None] * d_z + d_content @ model.content.T + d_gate @ model.gate.T) * (1 - e**2)
    return Model(np.vstack([x.T @ d_e, d_e.sum(0)]), e.T @ d_content, e.T @ d_gate, (c * g).T @ d_logit, np.append(z.T @ error, error.sum()))


def fit(x: np.ndarray, passages: np.ndarray, truth: np.ndarray) -> Model:
    """Minimises the log loss with Adam, from fixed random weights."""
    draw = np.random.default_rng(11)
    normal = lambda *shape: draw.normal(0, 1 / np.sqrt(shape[0]), shape)
    weights = [normal(FEATURES + 1, ENCODING), normal(ENCODING, HIDDEN), normal(ENCODING, HIDDEN), normal(HIDDEN), normal(ENCODING + 1)]
    mean, square = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step in range(1, STEPS + 1):
        for w, m, s, d in zip(weights, mean, square, gradients(Model(*weights), x, passages, truth)):
            d = d + 1e-4 * w
            m += 0.1 * (d - m)
            s += 0.01 * (d * d - s)
            w -= 0.03 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return Model(*weights)


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, passages, x in describe(batch.column(0)):
            starts, rows = row_starts(passages), []
            for i, n in enumerate(passages):
                chosen = x[starts[i] : starts[i + 1]][np.unique(np.linspace(0, n - 1, min(n, MOST_PASSAGES)).astype(int))]
                rows.append(chosen.astype("<f4").tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1).slice(first, len(passages))], names=["passages", "label"])


def train(docs: DataFrame, labels: DataFrame, label: str = "quality") -> Model | float:
    """Learns from up to ``LABELLED`` labelled texts, chosen by the hash of ``doc_id``.

    ``labels`` has ``doc_id`` and the label's column, which is 0 or 1; other rows are ignored, and so are texts whose labels disagree.  Of rows that
    share an id, one teaches.  Where all labels are equal, or there are none, the model is just their mean (or 0.5).
    """
    clear = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.min(label).cast("int").alias("label"), F.max(label).cast("int").alias("other")).where("label = other")
    chosen = clear.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED).select("doc_id", "label")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(
        F.min("text").alias("text"), F.min("label").alias("label"))
    rows = texts.orderBy("doc_id").select("text", "label").mapInArrow(_sample, "passages binary, label int").collect()
    truth = np.array([r.label for r in rows], float)
    if not 0 < truth.sum() < len(truth):
        return float(truth.mean()) if len(truth) else 0.5
    bags = [np.frombuffer(r.passages, "<f4").reshape(-1, FEATURES) for r in rows]
    return fit(np.concatenate(bags).astype(np.float64), np.array([len(b) for b in bags]), truth)


def _score(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, passages, x in describe(batch.column(1)):
                scores = forward(model, x, passages)[-1]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(passages)), pa.array(scores.astype(np.float64))], names=["doc_id", "score"])

    return run


def score(docs: DataFrame, model: Model | float) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for better texts) of every row, from its whole ``text``; NULL counts as empty."""
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    if isinstance(model, float):
        return rows.select("doc_id", F.lit(model).alias("score"))
    return rows.mapInArrow(_score(model), "doc_id long, score double")
