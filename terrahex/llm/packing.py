"""Packs tokenised documents into as few training sequences as possible with a grouping genetic algorithm.

Only documents longer than a sequence are cut.  Pieces are dealt into groups of about ``GROUP``; for
each group several islands evolve a way to pack it, starting from best-fit decreasing.  A
crossover injects one parent's fullest sequences whole into the other, dissolves the sequences that
hold one of the same pieces, and puts displaced pieces where they fit best.  Between epochs each island
gets its neighbour's elite.  What lies in poorly filled sequences at the end is dealt and packed once more,
so groups leave no gaps of their own.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrahex.session import materialize

GROUP = 8192
ISLANDS, EPOCHS, CHILDREN = 3, 2, 6
#: Sequences with a smaller share of tokens are packed again across groups.
WELL_FILLED = 0.97
#: Distinct words whose ids a process remembers before it starts anew.
REMEMBERED_WORDS = 300_000


class WordIds:
    """Token ids of single words, as little-endian 32-bit numbers; remembers the words that a process has met.

    For tokenizers that ignore case and never join characters across white space, nor letters with a full stop or comma.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task its core
        self.tokenizer, self.known = Tokenizer.from_file(tokenizer_file), dict[bytes, bytes]()

    def learn(self, words: set[bytes]) -> None:
        """Makes sure that ``known`` has all these words, given in UTF-8."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        known = self.known
        new = words.difference(known)
        ended = [w for w in new if w.endswith((b".", b",")) and w[-2:-1].isalpha()]
        self._encode(list(new.difference(ended).union([w[:-1] for w in ended], [b".", b","]).difference(known)))
        for w in ended:
            known[w] = known[w[:-1]] + known[w[-1:]]

    def _encode(self, words: list[bytes]) -> None:
        for i in range(0, len(words), 256):
            part = words[i : i + 256]
            text = b" ".join(part).decode()
            found = self.tokenizer.encode(text, add_special_tokens=False)
            ids = np.array(found.ids, "<u4").tobytes()
            at = np.array([first for first, _ in found.offsets], np.int64)
            ends = (4 * np.searchsorted(at, np.cumsum([len(w) + 1 for w in text.split(" ")]))).tolist()
            self.known.update(zip(part, [ids[a:b] for a, b in zip([0, *ends], ends)]))


@lru_cache(maxsize=1)
def word_ids(tokenizer_file: str) -> WordIds:
    """One per worker process, so tasks that share a process share what it has learned."""
    return WordIds(tokenizer_file)


def _cut(tokenizer_file: str, length: int, end_id: int):
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer_file)
        end = np.uint32([end_id]).tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                # The vocabulary has lower case only; A-Z are lowered here, so fewer words differ.
                texts = [(t or b"").lower().replace(b"\n", b" ").split(b" ") for t in batch.column(1).slice(at, 1000).cast(pa.binary()).to_pylist()]
                encoder.learn(set().union(*texts))
                rows = []
                for doc_id, words in zip(batch.column(0).slice(at, 1000).to_pylist(), texts):
                    ids = b"".join(map(encoder.known.__getitem__, words)) + end
                    for piece, first in enumerate(range(0, len(ids), 4 * length)):
                        part = ids[first : first + 4 * length]
                        rows.append((doc_id, piece, first // 4, len(part) // 4, zlib.crc32(part)))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return run


def cut_pieces(docs: DataFrame, tokenizer_file: str, length: int = 4096, end_id: int = 1) -> DataFrame:
    """One row for each piece of at most ``length`` tokens: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``.

    A document's ids end with ``end_id``, which is all that NULL and empty texts have.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _cut(tokenizer_file, length, end_id), "doc_id long, piece int, start long, length long, ids_crc32 long")


class Bins:
    """Open sequences, found by the room that they have left."""

    def __init__(self, size: int):
        self.size, self.rooms, self.by_room = size, 0, {}
        self.members: list[list[int]] = []

    def add(self, items: list[int], room: int) -> None:
        self._open(len(self.members), room)
        self.members.append(items)

    def _open(self, bin_: int, room: int) -> None:
        self.by_room.setdefault(room, []).append(bin_)
        self.rooms |= 1 << room

    def put(self, item: int, length: int) -> None:
        """Puts an item where it leaves the least room, or else in a new sequence."""
        if fits := self.rooms >> length:
            room = length + (fits & -fits).bit_length() - 1
            same = self.by_room[room]
            bin_ = same.pop()
            if not same:
                self.rooms ^= 1 << room
            self.members[bin_].append(item)
            self._open(bin_, room - length)
        else:
            self.add([item], self.size - length)


def best_fit(lengths: list[int], items: list[int], bins: Bins) -> list[list[int]]:
    """Adds ``items``, longest first, to ``bins`` and returns all sequences."""
    for i in sorted(items, key=lengths.__getitem__, reverse=True):
        bins.put(i, lengths[i])
    return bins.members


def fitness(lengths: list[int], packing: list[list[int]], size: int) -> tuple[int, float]:
    """Lower is better: how many sequences, then how evenly their room is spread."""
    return len(packing), -sum((sum(lengths[i] for i in b) / size) ** 2 for b in packing)


def crossover(lengths: list[int], donor: list[list[int]], other: list[list[int]], size: int, random: np.random.Generator) -> list[list[int]]:
    """A child of two packings that has about half of the donor's full sequences whole."""
    fill = np.array([sum(lengths[i] for i in b) for b in donor])
    chosen = np.flatnonzero((fill >= np.median(fill)) & (random.random(len(fill)) < 0.5))
    bins, taken = Bins(size), set()
    for b in chosen:
        bins.add(list(donor[b]), size - int(fill[b]))
        taken.update(donor[b])
    displaced = []
    for b in other:
        if taken.isdisjoint(b):
            bins.add(list(b), size - sum(lengths[i] for i in b))
        else:
            displaced += [i for i in b if i not in taken]
    return best_fit(lengths, displaced, bins)


def evolve(lengths: list[int], elites: list[list[list[int]]], size: int, seed: int) -> list[list[int]]:
    """One epoch of an island; ends early if no packing can be smaller."""
    random, least = np.random.default_rng(seed), -(-sum(lengths) // size)
    score = lambda p: fitness(lengths, p, size)
    if not elites:
        order = list(range(len(lengths)))
        elites = [best_fit(lengths, order, Bins(size))]
        if len(elites[0]) > least:  # a second parent, whose short pieces come in another order
            bins = Bins(size)
            for i in sorted(order, key=lambda i: lengths[i] * random.uniform(0.8, 1), reverse=True):
                bins.put(i, lengths[i])
            elites.append(bins.members)
    population = sorted(elites, key=score)
    for _ in range(CHILDREN):
        if len(population[0]) <= least or len(population) < 2:
            break
        a, b = random.permutation(len(population))[:2]
        population = sorted([*population, crossover(lengths, population[a], population[b], size, random)], key=score)[:4]
    return population[0]


def _island(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n = len(row["lengths"])
                elites = []
                for bin_of in row["elites"]:
                    packing: list[list[int]] = [[] for _ in range(max(bin_of) + 1)]
                    for i, b in enumerate(bin_of):
                        packing[b].append(i)
                    elites.append(packing)
                best = evolve(row["lengths"], elites, size, row["island"] + 1)
                bin_of = np.empty(n, np.int32)
                for b, members in enumerate(best):
                    bin_of[members] = b
                yield pa.RecordBatch.from_pylist([row | {"elites": [bin_of], "bins": len(best), "slack": fitness(row["lengths"], best, size)[1]}],
                                                 schema=batch.schema.append(pa.field("bins", pa.int32())).append(pa.field("slack", pa.float64())))

    return run


def _place(size: int):
    def run(pieces: pa.Table, best: pa.Table) -> pa.Table:
        pieces = pieces.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        bin_of, length = np.array(best["bin_of"][0].as_py()), pieces["length"].to_numpy()
        order = np.argsort(bin_of, kind="stable")
        ends = np.cumsum(length[order])
        first = np.flatnonzero(np.diff(bin_of[order], prepend=-1))
        before = np.repeat((ends - length[order])[first], np.diff([*first, len(order)]))
        offset, filled = np.empty_like(length), np.bincount(bin_of, length)[bin_of]
        offset[order] = ends - length[order] - before
        return pieces.append_column("bin", pa.array(bin_of, pa.int64())).append_column("offset", pa.array(offset, pa.int64())).append_column(
            "filled", pa.array(filled / size, pa.float64()))

    return run


def _pack_groups(pieces: DataFrame, size: int, level: int) -> DataFrame:
    groups = max(1, -(-pieces.count() // GROUP))
    dealt = pieces.withColumn("pack", F.pmod(F.xxhash64("doc_id", "piece", F.lit(level)), F.lit(groups)))
    schema = "pack long, lengths array<int>, island int, elites array<array<int>>"
    state = dealt.groupBy("pack").agg(F.sort_array(F.collect_list(F.col("length").cast("int")), asc=False).alias("lengths")).select(
        "pack", "lengths", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), F.array().cast("array<array<int>>").alias("elites"))
    for epoch in range(EPOCHS):
        if epoch:
            both = F.explode(F.array(F.col("island"), (F.col("island") + 1) % ISLANDS))
            state = state.select("pack", "lengths", both.alias("island"), F.col("elites")[0].alias("elite")).groupBy("pack", "island").agg(
                F.first("lengths").alias("lengths"), F.collect_set("elite").alias("elites")).select("pack", "lengths", "island", "elites")
        state = state.repartition("pack", "island").mapInArrow(_island(size), f"{schema}, bins int, slack double")
    best = state.groupBy("pack").agg(F.min_by(F.col("elites")[0], F.struct("bins", "slack", "island")).alias("bin_of"))
    return dealt.groupBy("pack").cogroup(best.groupBy("pack")).applyInArrow(
        _place(size), "doc_id long, piece int, start long, length long, ids_crc32 long, pack long, bin long, offset long, filled double")


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 4096, end_id: int = 1) -> DataFrame:
    """Returns each piece's columns of ``cut_pieces`` with its ``sequence_id`` and its ``offset`` there.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Every row is packed, also
    repeated ones and those with a NULL id or text.  Pieces of a sequence follow each other without gaps.
    """
    pieces = materialize(cut_pieces(docs, tokenizer_file, length, end_id))
    first = materialize(_pack_groups(pieces, length, 0))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    again = _pack_groups(first.where(F.col("filled") < WELL_FILLED).select(columns), length, 1)
    number = lambda level: (2 * F.col("pack") + level) * (1 << 20) + F.col("bin")
    done = lambda df, level: df.select(*columns, number(level).alias("sequence_id"), "offset")
    return done(first.where(F.col("filled") >= WELL_FILLED), 0).union(done(again, 1))
