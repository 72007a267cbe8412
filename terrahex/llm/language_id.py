"""Tells a text's language with a string kernel, Nyström landmarks and kernel ridge regression.

The kernel counts the n-grams of one to three bytes that two pieces of text both have, whatever their
number, over the root of what each has.  A bounded sample of landmarks stands for the whole kernel space, and
one ridge regression per language separates it from the rest.  Texts of any length are scored in pieces,
by matrix products over many pieces at once; a text's scores are the mean of its pieces'.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of a piece, and n-grams that can be told apart.
PIECE, GRAMS = 2048, 4096
#: Training pieces per language, and landmarks in all.
PER_LANGUAGE, LANDMARKS = 600, 256
RIDGE = 1e-3


class Model(NamedTuple):
    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray


def presence(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Which n-grams each piece has, as a row of zeros and ones, and how many pieces each text has; at least one."""
    pieces = np.array([max(1, -(-len(t) // PIECE)) for t in texts])
    data = np.frombuffer(b"".join(t.lower() + b"\n\n" for t in texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    text_of = np.repeat(np.arange(len(texts)), sizes)
    first = np.cumsum(sizes + 2) - sizes - 2
    at = np.arange(len(text_of)) + 2 * text_of  # the places of the texts' own bytes
    row = ((np.cumsum(pieces) - pieces)[text_of] + (at - first[text_of]) // PIECE) * GRAMS
    has = np.zeros(int(pieces.sum()) * GRAMS, np.float32)
    gram = data.astype(np.uint32)
    for n in range(3):
        if n:
            gram = gram[:-1] * np.uint32(0x01000193) + data[n:]
        has[row + ((gram[at] * np.uint32(0x9E3779B1)) >> np.uint32(20))] = 1
    return has.reshape(-1, GRAMS), pieces


def kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of n-grams that pieces have in common."""
    size = lambda x: np.sqrt(np.maximum(x.sum(1), 1))
    return (a @ b.T) / size(a)[:, None] / size(b)


def train(labelled: DataFrame) -> Model:
    """Learns from ``text`` and ``lang`` of up to ``PER_LANGUAGE`` rows of each language, chosen by the hash of ``doc_id``.

    Rows without id, text, letters or language teach nothing, and of rows that share an id, one does.  Each chosen text gives one piece from a
    place that its hash tells.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & F.col("doc_id").isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = usable.select("doc_id", "lang").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PER_LANGUAGE).select("doc_id", "lang").distinct()
    place = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.ceil(F.length("text") / PIECE)).cast("int")
    pieces = usable.select("doc_id", "lang", F.substring("text", place * PIECE + 1, F.lit(PIECE)).alias("text")).join(F.broadcast(chosen), ["doc_id", "lang"])
    sample = pieces.groupBy("lang", "doc_id").agg(F.min("text").alias("text")).orderBy("lang", "doc_id").collect()
    if not sample:
        return Model([], np.zeros((0, GRAMS), np.float32), np.zeros((0, 0), np.float32))
    languages = sorted({r.lang for r in sample})
    grams = np.concatenate([presence([r.text.encode()[:PIECE]])[0] for r in sample])
    landmarks = grams[np.random.default_rng(7).permutation(len(grams))[:LANDMARKS]]
    k = kernel(grams, landmarks).astype(np.float64)
    truth = np.where(np.array([r.lang for r in sample])[:, None] == np.array(languages), 1.0, -1.0)
    balance = 1 / np.array([sum(r.lang == l for r in sample) for l in languages])[[languages.index(r.lang) for r in sample]]
    left = (k * balance[:, None]).T @ k + RIDGE * kernel(landmarks, landmarks)
    weights = np.linalg.solve(left + 1e-6 * np.eye(len(landmarks)), (k * balance[:, None]).T @ truth)
    return Model(languages, landmarks, weights.astype(np.float32))


def _score(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, i = batch.column(1).cast(pa.binary()).to_pylist(), 0
            while i < len(texts):
                j, size = i, 0
                while j < len(texts) and (j == i or size + len(texts[j]) < PIECE * 256):
                    size, j = size + len(texts[j]) + PIECE // 4, j + 1
                has, pieces = presence(texts[i:j])
                each = kernel(has, model.landmarks) @ model.weights
                mean = np.add.reduceat(each, np.cumsum(pieces) - pieces) / pieces[:, None]
                share = np.exp(4 * (mean - mean.max(1, keepdims=True)))
                share /= share.sum(1, keepdims=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), batch.column(2).slice(i, j - i), pa.array(np.array(model.languages)[share.argmax(1)].tolist()),
                     pa.array(share.max(1).astype(np.float64))], names=["doc_id", "letters", "lang_pred", "score"])
                i = j

    return run


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Returns ``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every row, from its ``text`` alone.

    Texts that are NULL or have no letter are ``und`` with a score of 0, as are all if the model has no language.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("letters", F.col("text").rlike(r"\p{L}"))
    if not model.languages:
        return rows.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    scored = rows.mapInArrow(_score(model), "doc_id long, letters boolean, lang_pred string, score double")
    return scored.select("doc_id", F.when(F.col("letters"), F.col("lang_pred")).otherwise("und").alias("lang_pred"),
                         F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"))
