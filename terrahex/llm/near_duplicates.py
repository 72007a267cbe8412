"""Finds near copies among documents with circulant MinHash and confirms every link on full shingle sets.

Two documents are linked if their sets of word shingles are similar enough (Jaccard).

1. Every shingle gets a place in a universe of 2^32 by a first permutation.  A second
   permutation, shifted round by one place for each coordinate, ranks the places; the lowest
   rank in a document's set is the coordinate.  So two permutations give all coordinates.
2. Documents with equal sets become one.  Of the coordinates, ``ROWS`` at a time make a band;
   documents that agree on a band are candidates.  With ``BANDS`` bands, a pair right at a similarity of
   0.8 agrees on none with a chance of 3 in a million.
3. Each document is compared with the first one of each of its bands on full sets.  Bands whose
   documents are still not all connected are then compared block by block, and only for
   documents of different groups.  So a group of copies costs as many comparisons as it has members,
   and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrahex.llm.components import connected_components
from terrahex.llm.words import Words, mix, row_starts, split_words
from terrahex.session import materialize

BANDS, ROWS = 32, 5
#: Most members of a band on either side of one comparison of blocks.
BLOCK = 256
#: Up to so many candidates, their ids are sent to the scan of the texts; more are joined by a shuffle.
SENT_IDS = 1_000_000


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of ``size`` words, sorted, in one array, and how many each text has.

    A text with fewer words has one shingle of all its words, one without words has none.
    """
    counts, h = words.counts, words.hashes
    bounds = row_starts(counts)
    left = np.repeat(bounds[1:], counts) - np.arange(len(h))  # words from here to the text's end
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    full = np.flatnonzero(left >= size)
    joined = h[full]
    for k in range(1, size):
        joined = mix(joined * np.uint64(3) + h[full + k])
    out = np.empty(made.sum(), np.uint64)
    first = row_starts(made)
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = np.ones(len(out), bool)
    whole[first[short]] = False
    out[whole] = joined
    for row in short:
        x = np.uint64([counts[row]])
        for y in h[bounds[row] : bounds[row + 1]]:
            x = mix(x * np.uint64(5) + y)
        out[first[row]] = x[0]
    for a, b in zip(first[:-1], first[1:]):
        out[a:b].sort()
    new = np.ones(len(out), bool)
    new[1:] = out[1:] != out[:-1]
    new[first[:-1][made > 0]] = True
    return out[new], np.diff(np.concatenate([[0], np.cumsum(new)])[first])


def signature(sets: np.ndarray, starts: np.ndarray, coordinates: int) -> np.ndarray:
    """Circulant MinHash of non-empty sets: one row for each coordinate, one column for each set."""
    place = (sets >> np.uint64(32)).astype(np.uint32)
    rank, high = np.empty_like(place), np.empty_like(place)
    out = np.empty((coordinates, len(starts)), np.uint32)
    for k in range(coordinates):
        np.add(place, np.uint32(k), out=rank)  # the shift; what passes the universe's end starts again at 0
        rank *= np.uint32(0x85EBCA6B)
        np.right_shift(rank, np.uint32(15), out=high)
        rank ^= high
        rank *= np.uint32(0xC2B2AE35)
        np.right_shift(rank, np.uint32(13), out=high)
        rank ^= high
        np.minimum.reduceat(rank, starts, out=out[k])
    return out


def _describe(size: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()),
                        ("set_b", pa.int64()), ("bands", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(1)):
                sets, counts = shingles(words, size)
                n, some = len(counts), np.flatnonzero(counts)
                a, b = np.zeros(n, np.uint64), np.zeros(n, np.uint64)
                keys = np.zeros((0, BANDS), np.uint64)
                if len(some):
                    starts = row_starts(counts)[some]
                    a[some] = np.add.reduceat(mix(sets), starts)
                    b[some] = np.add.reduceat(mix(sets ^ np.uint64(0x5DEECE66D)), starts)
                    rows = signature(sets, starts, BANDS * ROWS).reshape(BANDS, ROWS, -1).astype(np.uint64)
                    keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], len(some), axis=1)
                    for r in range(ROWS):
                        keys = mix(keys * np.uint64(7) + rows[:, r])
                    keys = np.ascontiguousarray(keys.T)
                lists = pa.ListArray.from_arrays(
                    pa.array(row_starts(np.where(counts > 0, BANDS, 0)), pa.int32()), pa.array(keys.ravel().view(np.int64)))
                ids = batch.column(0).slice(words.first, n)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(counts, pa.int64()), pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), lists], schema=schema)

    return run


def describe(docs: DataFrame, size: int) -> DataFrame:
    """Per document: the size of its shingle set, a 128-bit digest of the set, and its MinHash bands."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _describe(size), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(1)):
                sets, counts = shingles(words, size)
                blobs = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(counts), [None, pa.py_buffer(row_starts(counts) * 8), pa.py_buffer(sets)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.first, len(counts)), blobs.cast(pa.binary())], names=["doc_id", "set"])

    return run


def sendable(ids: DataFrame) -> DataFrame:
    """Marks a table of ids to be sent to all tasks if it is small enough; else a join will shuffle."""
    return F.broadcast(ids) if ids.count() <= SENT_IDS else ids


def shingle_sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """The sorted shingle sets, as 64-bit little-endian numbers, of the documents that ``ids`` names."""
    return docs.join(sendable(ids), "doc_id", "left_semi").select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _sets(size), "doc_id long, set binary")


def linked(common: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of these sizes with so many common elements are similar enough."""
    return 100 * common >= percent * (size_a + size_b - common)


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (a, b))
                near = 100 * min(len(x), len(y)) >= percent * max(len(x), len(y))
                keep.append(bool(near and linked(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y), percent)))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def common_counts(a: list[np.ndarray], b: list[np.ndarray], columns: int = 8192) -> np.ndarray:
    """How many elements each set of ``a`` has in common with each set of ``b``, by matrix products."""
    flat_a, flat_b = np.concatenate(a), np.concatenate(b)
    row_a, row_b = (np.repeat(np.arange(len(x)), [len(v) for v in x]) for x in (a, b))
    both = np.intersect1d(flat_a, flat_b)
    out = np.zeros((len(a), len(b)), np.int64)
    for i in range(0, len(both), columns):
        part, sides = both[i : i + columns], []
        for flat, row, n in ((flat_a, row_a, len(a)), (flat_b, row_b, len(b))):
            at = np.minimum(np.searchsorted(part, flat), len(part) - 1)
            hit = part[at] == flat
            side = np.zeros((n, len(part)), np.float32)
            side[row[hit], at[hit]] = 1
            sides.append(side)
        out += np.rint(sides[0] @ sides[1].T).astype(np.int64)
    return out


def _compare_blocks(percent: int):
    def run(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        group = table["component"].to_numpy()
        sets = [np.frombuffer(v.as_buffer(), np.uint64) for v in table["set"]]
        left, right = np.flatnonzero(asks), np.flatnonzero(~asks)
        a, b = [sets[i] for i in left], [sets[i] for i in right]
        size_a, size_b = (np.array([len(v) for v in x]) for x in (a, b))
        found = linked(common_counts(a, b), size_a[:, None], size_b[None], percent)
        x, y = np.nonzero(found & (group[left][:, None] != group[right][None]))
        pairs = np.unique(np.stack([group[left][x], group[right][y]]), axis=1)
        return pa.table({"a": pairs[0], "b": pairs[1]})

    return run


def find_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Words are runs of
    anything but ASCII white space, with A-Z lower-cased.  ``component_id`` is the smallest ``doc_id``
    that links lead to, and ``kept`` is true where that is the document itself.  Texts that are NULL
    or have no word have ``n_shingles`` 0 and are linked with nothing.  Rows without a ``doc_id`` are kept,
    with a NULL component.  Ids should be unique: rows that share one count as the same document.
    """
    docs = docs.select("doc_id", "text")
    described = materialize(describe(docs, shingle_words))
    distinct = described.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("doc"), F.first("bands").alias("bands"))
    banded = distinct.select("doc", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(
        F.min("doc").alias("pivot"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc")).alias("who")).where("n > 1")
    members = materialize(banded.join(shared.dropDuplicates(["n", "who", "pivot"]), "band"))

    pairs = members.where("doc != pivot").select("doc", "pivot").distinct()
    sets = materialize(shingle_sets(docs, members.select(F.col("doc").alias("doc_id")).distinct(), shingle_words))
    confirmed = (pairs.join(sets.select(F.col("doc_id").alias("doc"), F.col("set").alias("set_a")), "doc")
                 .join(sets.select(F.col("doc_id").alias("pivot"), F.col("set").alias("set_b")), "pivot")
                 .select("doc", "pivot", "set_a", "set_b").mapInArrow(_confirm(percent), "doc long, pivot long"))
    groups = connected_components(confirmed.select(F.col("doc").alias("a"), F.col("pivot").alias("b")))

    more = connected_components(_remaining_links(members, groups, sets, percent))
    groups = materialize(groups.join(more.select(F.col("node").alias("component"), F.col("component").alias("wider")), "component", "left")
                         .select("node", F.coalesce("wider", "component").alias("component"))
                         .union(more.join(groups, "node", "left_anti").select("node", "component")))
    copies = distinct.join(groups, F.col("doc") == F.col("node"), "left").select(
        "set_a", "set_b", F.coalesce("component", "doc").alias("component"))
    return described.join(copies, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _remaining_links(members: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between groups that still meet in a band, as edges between the groups' ids.

    In each such band, the documents outside its largest group are compared with all of the band.
    """
    placed = members.where("n > 2").join(groups, F.col("doc") == F.col("node"), "left").select(
        "band", "doc", "n", F.coalesce("component", "doc").alias("component"))
    split = placed.groupBy("band", "component").agg(F.count("*").alias("m")).groupBy("band").agg(
        F.max_by("component", F.struct("m", "component")).alias("largest"), F.max("m").alias("m"), F.count("*").alias("groups")
    ).where("groups > 1")
    blocks = placed.join(split, "band").join(sets.withColumnRenamed("doc_id", "doc"), "doc").select(
        "band", "doc", "component", "set", (F.col("component") != F.col("largest")).alias("outside"),
        F.ceil(F.col("n") / BLOCK).cast("int").alias("n_all"), F.ceil((F.col("n") - F.col("m")) / BLOCK).cast("int").alias("n_outside"))
    own = lambda n: F.pmod(F.xxhash64("doc"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["band", "ask", "all", "asks", "component", "set"]
    asked = blocks.withColumn("ask", every("n_outside")).withColumn("all", own("n_all")).withColumn("asks", F.lit(False))
    asking = blocks.where("outside").withColumn("all", every("n_all")).withColumn("ask", own("n_outside")).withColumn("asks", F.lit(True))
    return asked.select(columns).union(asking.select(columns)).groupBy("band", "ask", "all").applyInArrow(
        _compare_blocks(percent), "a long, b long")
