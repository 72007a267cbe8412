"""Finds passages that repeat themselves over and over, and drops the repeats.

A run is a stretch of words with smallest period ``q`` that is at least ``REPEATS * q`` and ``SHORTEST`` words long and can't
be extended.  Any run with a period from ``L`` up to ``2 L`` holds a whole block of ``L`` words (at a multiple of ``L``) and its
copy one period on.  So for each ``L`` = 8, 16, 32, ..., every block is compared with the words after it at all
distances at once: the sum of squared differences of word numbers is a convolution, which a number-theoretic
transform computes exactly modulo a prime.  It is zero where the block occurs again, and such distances are then extended
word by word.  The work grows as n log^2 n with the words of a text, whatever it repeats.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has so many words at least, and so many periods.  The method needs ``SHORTEST >= 3 * BLOCK`` and ``REPEATS >= 3``.
SHORTEST, REPEATS = 24, 3
#: Words of the shortest block.
BLOCK = 8
#: Characters of whole texts that are searched together, and numbers transformed at once.
TOGETHER, AT_ONCE = 1 << 20, 1 << 16

#: 15 * 2^27 + 1: a prime with roots of unity for every power of two up to 2^27.
PRIME = 2013265921
_P = np.uint64(PRIME)
#: A generator of the numbers modulo ``PRIME``.
GENERATOR = 31


def modulo(x: np.ndarray) -> np.ndarray:
    """``x % PRIME`` in place; numpy divides by a constant much faster than it takes remainders."""
    x -= (x // _P) * _P
    return x


@cache
def roots(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a primitive root of unity."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    if inverse:
        root = pow(root, -1, PRIME)
    powers = np.ones(1, np.uint64)
    while len(powers) < size // 2:
        powers = np.concatenate([powers, modulo(powers * np.uint64(pow(root, len(powers), PRIME)))])
    return powers


def transform(columns: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of each column, in bit-reversed order."""
    size, m = columns.shape
    half = size // 2
    while half:
        pairs = columns.reshape(-1, 2, half, m)
        a, b = pairs[:, 0], pairs[:, 1]
        out = np.empty_like(pairs)
        np.add(a, b, out=out[:, 0])
        np.minimum(out[:, 0], out[:, 0] - _P, out=out[:, 0])  # numbers below the prime wrap round and stay
        out[:, 1] = modulo((a + (_P - b)) * roots(2 * half, False)[:, None])
        columns, half = out, half // 2
    return columns.reshape(size, m)


def restore(columns: np.ndarray) -> np.ndarray:
    """Undoes ``transform``."""
    size, m = columns.shape
    half = 1
    while half < size:
        pairs = columns.reshape(-1, 2, half, m)
        a, b = pairs[:, 0], modulo(pairs[:, 1] * roots(2 * half, True)[:, None])
        out = np.empty_like(pairs)
        np.add(a, b, out=out[:, 0])
        np.add(a, _P - b, out=out[:, 1])
        np.minimum(out, out - _P, out=out)
        columns, half = out, half * 2
    return modulo(columns.reshape(size, m) * np.uint64(pow(size, -1, PRIME)))


def recurrences(words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of blocks of ``size`` words that occur again from ``size`` up to ``2 * size`` words later, and the distances.

    The shortest blocks are also sought at all smaller distances.
    """
    blocks = -(-len(words) // size)
    padded = np.full((blocks + 2) * size, words.max() + 1, np.uint64)
    padded[: len(words)] = words
    places, distances = [], []
    step = max(1, AT_ONCE // (2 * size))
    for first in range(0, blocks, step):
        n = min(step, blocks - first)
        part = padded[first * size : (first + n + 2) * size].reshape(-1, size).T  # a block in each column
        backward = np.zeros((2 * size, n), np.uint64)
        backward[:size] = part[::-1, :n]
        spectrum = transform(backward)
        squares = np.zeros((size + 1, n + 2), np.uint64)
        np.cumsum(modulo(part * part), axis=0, out=squares[1:])  # stays far below 2^64
        for ahead in (0, 1) if size == BLOCK else (1,):
            here, after = slice(ahead, ahead + n), slice(ahead + 1, ahead + 1 + n)
            window = np.concatenate([part[:, here], part[:, after]])
            products = restore(modulo(spectrum * transform(window)))[size - 1 : 2 * size - 1]
            theirs = squares[size, here] - squares[:size, here] + squares[:size, after]
            mismatch = modulo(squares[size, :n] + theirs + np.uint64(2) * (_P - products))
            lag, block = np.nonzero(mismatch == 0)
            places.append((block + first) * size)
            distances.append(lag + ahead * size)
    place, distance = np.concatenate(places), np.concatenate(distances)
    return place[distance > 0], distance[distance > 0]


def matching(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two sequences share from their start on."""
    n, at, step = min(len(a), len(b)), 0, 64
    while at < n:
        differ = a[at : min(at + step, n)] != b[at : min(at + step, n)]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, step * 2
    return n


def find_runs(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All runs of several texts as rows of start, length and period, sorted by start and period.

    ``words`` are numbers from 0, equal for equal words.  The texts follow each other, the longest first, each with a number
    of its own at its end, which no run can cross; ``lengths`` are their words, with that number.
    """
    found: dict[tuple[int, int], int] = {}
    marked: set[tuple[int, int]] = set()
    starts, ends = np.full(len(words), -1), np.full(len(words), -1)  # for each word, where the last marked run that covers it starts and ends
    bounds, size = np.cumsum(lengths), BLOCK
    while texts := int(np.searchsorted(-lengths, -max(SHORTEST, REPEATS * size), side="right")):
        part = words[: bounds[texts - 1]]
        place, distance = recurrences(part, size)
        inside = place + distance < len(part)
        place, distance = place[inside], distance[inside]
        # A block within a marked run occurs all over similar runs. That shows a new run only where it reaches past the
        # marked one, so that the ends (or starts) of the runs around both copies are as far apart as the copies.
        a, b = place, place + distance
        periodic = (starts[a] >= 0) & (a + size <= ends[a]) & (starts[b] >= 0) & (b + size <= ends[b])
        worth = ~periodic | (ends[b] - ends[a] == distance) | (starts[b] - starts[a] == distance)
        place, distance = place[worth], distance[worth]
        order = np.lexsort((place, distance))
        known, until = 0, -1
        for i, d in zip(place[order].tolist(), distance[order].tolist()):
            if d == known and i < until:
                continue  # an earlier block led there
            ahead = matching(part[i:], part[i + d :])
            known, until = d, i + ahead
            if ahead < size:
                continue  # the sum was a multiple of the prime
            start = i - matching(part[:i][::-1], part[: i + d][::-1])
            length = i + ahead + d - start
            if length >= max(SHORTEST, REPEATS * d):
                found[start, length] = min(d, found.get((start, length), d))
        # Two runs with periods up to half a block can't both hold a whole block, so next time each block has one at most.
        for (start, length), period in found.items():
            if period <= size and (start, length) not in marked:
                marked.add((start, length))
                starts[start : start + length], ends[start : start + length] = start, start + length
        size *= 2
    return np.array(sorted((s, q, n) for (s, n), q in found.items()), np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def search(texts: list[str]) -> list[tuple[np.ndarray, str]]:
    """For each text, its runs (word number, length, period) and its words without those that only repeat a period before."""
    split = [t.encode().split() for t in texts]  # at ASCII white space only
    order = sorted(range(len(texts)), key=lambda i: -len(split[i]))
    number: defaultdict[bytes, int] = defaultdict(count().__next__)
    words = np.fromiter((number[w] for i in order for w in (*split[i], i)), np.int64)  # the text's own place is the number at its end
    lengths = np.array([len(split[i]) + 1 for i in order])
    runs, first = find_runs(words, lengths), np.cumsum(lengths) - lengths
    cuts = np.searchsorted(runs[:, 0], [*first, len(words)])
    out: list[tuple[np.ndarray, str]] = [(runs[:0], "")] * len(texts)
    for k, i in enumerate(order):
        own = runs[cuts[k] : cuts[k + 1]] - [first[k], 0, 0]
        kept = split[i]
        if len(own):
            change = np.zeros(len(kept) + 1, np.int64)
            np.add.at(change, own[:, 0] + own[:, 2], 1)
            np.add.at(change, own[:, 0] + own[:, 1], -1)
            kept = list(compress(kept, np.cumsum(change) == 0))
        out[i] = own, b" ".join(kept).decode()
    return out


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, i = batch.column(1).fill_null("").to_pylist(), 0
        while i < len(texts):
            j, size = i + 1, len(texts[i])
            while j < len(texts) and size + len(texts[j]) <= TOGETHER:
                size, j = size + len(texts[j]), j + 1
            found = search(texts[i:j])
            runs = np.concatenate([r for r, _ in found])
            lists = pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *(len(r) for r, _ in found)]), pa.int32()),
                pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(runs[:, c])) for c in range(3)], fields=list(_RUN)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, j - i), lists, pa.array([t for _, t in found], pa.string())],
                                             names=["doc_id", "runs", "collapsed"])
            i = j


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """Returns ``doc_id``, ``runs`` and ``collapsed`` for every row, from its whole ``text``.

    Words are runs of anything but ASCII white space and are compared as written.  ``runs`` lists start (a word number from 0),
    length and period of each run, by start and then period.  ``collapsed`` has the words, joined by single
    spaces, without those that a run only repeats from one period before.  NULL is an empty text, which has no runs.  Rows are taken one by one, so
    repeated ids do no harm, and other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _search, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
