"""Finds word sequences that occur together far more often than their parts do, in each language.

The counts come from stripes.  A stripe belongs to a prefix of one to three words and maps each next word to the number of
times it follows; what follows a word rarely is counted together.  Each task makes stripes of its texts, and stripes of a
prefix are merged element by element.  One merged stripe holds all extensions of its prefix, a word's own count (the sum),
and the most frequent extension, which tells whether a longer phrase subsumes the prefix.

A phrase is frequent only if its parts are.  So words are counted first, then the stripes of frequent words give the frequent
pairs, those of pairs the triples, and those of triples the phrases of four.  What is frequent is sent to the tasks as a table of
bits of fixed size.  It lets through everything frequent and, by chance, some of the rest, which the exact counts then drop.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrahex.llm.words import Words, mix, row_starts, split_words
from terrahex.session import materialize

LONGEST = 4
#: Characters that no phrase crosses, beside line breaks, and those that part words.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
INSIDE = bytes(b not in PIECE_ENDS + b" \t" for b in range(256))
_ENDS = np.array([b in PIECE_ENDS for b in range(256)])

#: The table of what is frequent has 2^FILTER_BITS bits.
FILTER_BITS = 25
#: Words that a task counts before it hands out what it has.
AT_ONCE = 3 << 20
#: A prefix word with a larger share of all words than one in ``COMMON`` has its stripes in ``PARTS`` parts, by next word.
COMMON, PARTS = 4096, 64
#: Stands for all next words that aren't frequent.
REST = np.uint64(0)


def tokens(words: Words, language: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word in its text's language, and whether the next word continues the same piece."""
    of_text = np.repeat(language[words.first : words.first + len(words.counts)], words.counts)
    ends = np.concatenate([[0], np.cumsum(_ENDS[words.data])])
    joined = np.zeros(len(words.hashes), bool)
    joined[:-1] = ends[words.starts[1:]] == ends[words.ends[:-1]]
    return mix(words.hashes + of_text) | np.uint64(1), joined


def _languages(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column(2).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)


def _spell(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The words at some places of the texts' bytes, with A-Z lower-cased."""
    bounds = row_starts(ends - starts)
    letters = data[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], ends - starts)]
    letters = letters + np.where((letters >= 65) & (letters <= 90), np.uint8(32), np.uint8(0))
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(letters)]).cast(pa.string())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        language, names = _languages(batch), batch.column(1)
        held, size, length = [], 0, 0

        def hand_out() -> pa.RecordBatch:
            token, text, starts, ends, data = (np.concatenate(c) for c in zip(*held))
            token, first, n = np.unique(token, return_index=True, return_counts=True)
            return pa.RecordBatch.from_arrays(
                [names.take(pa.array(text[first])), pa.array(token.view(np.int64)), _spell(data, starts[first], ends[first]), pa.array(n, pa.int64())],
                names=["lang", "token", "word", "n"])

        for words in split_words(batch.column(0), INSIDE):
            text = np.repeat(np.arange(len(words.counts)) + words.first, words.counts)
            held.append((tokens(words, language)[0], text, words.starts + length, words.ends + length, words.data))
            size, length = size + len(text), length + len(words.data)
            if size >= AT_ONCE:
                yield hand_out()
                held, size, length = [], 0, 0
        if size:
            yield hand_out()


def longer_key(key: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The number of a phrase with one more word; that of a single word is its token."""
    return mix(key * np.uint64(3) + following)


def _places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = mix(keys) >> np.uint64(64 - FILTER_BITS)
    return (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)


def _in(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at, bit = _places(keys)
    return (table[at] >> bit) & np.uint64(1) == 1


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    for batch in batches:
        at, bit = _places(batch.column(0).to_numpy().view(np.uint64))
        np.bitwise_or.at(table, at, np.uint64(1) << bit)
    at = np.flatnonzero(table)
    yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(table[at].view(np.int64))], names=["at", "bits"])


def frequent_table(keys: DataFrame) -> np.ndarray:
    """The table of bits for a column of keys."""
    parts = keys.mapInArrow(_mark, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toPandas()
    table = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    table[parts["at"].to_numpy(np.int64)] = parts["bits"].to_numpy(np.int64).view(np.uint64)
    return table


def _numbers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All 64-bit numbers of a column of binary values, and how many each value has."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64), pc.binary_length(column).to_numpy() // 8


def _binary(numbers: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer((bounds * 8).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(numbers))])


def _stripes(key: np.ndarray, part: np.ndarray, following: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """Adds up what follows each prefix, in a stripe for each key and part."""
    order = np.lexsort((following, part, key))
    key, part, following = key[order], part[order], following[order]
    stripe = np.ones(len(key), bool)
    stripe[1:] = (key[1:] != key[:-1]) | (part[1:] != part[:-1])
    entry = stripe.copy()
    entry[1:] |= following[1:] != following[:-1]
    at, first = np.flatnonzero(entry), np.flatnonzero(stripe)
    bounds = np.append(np.searchsorted(at, first), len(at))
    return pa.RecordBatch.from_arrays([pa.array(key[first].view(np.int64)), pa.array(part[first]), _binary(following[at], bounds),
                                       _binary(np.add.reduceat(n[order], at), bounds)], names=["key", "part", "next", "n"])


def _make(frequent: np.ndarray, common: np.ndarray, width: int):
    """Stripes of prefixes of ``width`` words; ``frequent`` has the frequent phrases of that length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def hand_out() -> pa.RecordBatch:
            key, part, following = (np.concatenate(c) for c in zip(*held))
            return _stripes(key, part, following, np.ones(len(key), np.int64))

        for batch in batches:
            language = _languages(batch)
            for words in split_words(batch.column(0), INSIDE):
                token, joined = tokens(words, language)
                places = len(token) - width  # where a prefix and its next word can start
                if places < 0:
                    continue
                key, whole, split = token[: places + 1], np.ones(places + 1, bool), _in(common, token)
                usual = split[: places + 1]
                for k in range(1, width):
                    key = longer_key(key, token[k : places + 1 + k])
                    whole = whole & joined[k - 1 : places + k]
                    usual = usual & split[k : places + 1 + k]
                whole &= _in(frequent, key)
                goes_on = np.append(whole[:-1] & whole[1:] & joined[width - 1 : -1], False)
                following = np.where(goes_on, np.append(token[width:], REST), REST)
                at = np.flatnonzero(whole if width == 1 else goes_on)
                part = np.where(usual[at], (following[at] >> np.uint64(32)) % np.uint64(PARTS), np.uint64(0)).astype(np.int8)
                held.append((key[at], part, following[at]))
                size += len(at)
                if size >= AT_ONCE:
                    yield hand_out()
                    held, size = [], 0
        if size:
            yield hand_out()

    return run


def _merge(least: int):
    """Adds up stripes that arrive sorted by key and part, and keeps next words that follow at least ``least`` times."""

    def add(rows: pa.RecordBatch) -> pa.RecordBatch:
        (following, each), (n, _) = _numbers(rows.column(2)), _numbers(rows.column(3))
        return _stripes(np.repeat(rows.column(0).to_numpy().view(np.uint64), each), np.repeat(rows.column(1).to_numpy(), each), following, n.view(np.int64))

    def finish(rows: pa.RecordBatch) -> pa.RecordBatch:
        (following, each), n = _numbers(rows.column(2)), _numbers(rows.column(3))[0].view(np.int64)
        bounds = np.concatenate([[0], np.cumsum(each)])
        keep = (n >= least) & (following != REST)
        longer = longer_key(np.repeat(rows.column(0).to_numpy().view(np.uint64), each), following)
        kept = pa.array(np.concatenate([[0], np.cumsum(keep)])[bounds], pa.int32())
        lists = [pa.ListArray.from_arrays(kept, pa.array(c[keep].view(np.int64))) for c in (following, longer, n)]
        return pa.RecordBatch.from_arrays([rows.column(0), pa.array(np.add.reduceat(n, bounds[:-1])), pa.array(np.maximum.reduceat(np.where(keep, n, 0), bounds[:-1])),
                                           *lists], names=["key", "total", "most", "next", "longer", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_stripe: list[pa.RecordBatch] = []  # may go on in the next batch
        for batch in batches:
            if batch.num_rows:
                rows = pa.Table.from_batches([*open_stripe, batch]).combine_chunks().to_batches()[0]
                key, part = rows.column(0).to_numpy(), rows.column(1).to_numpy()
                done = len(key) - int(((key == key[-1]) & (part == part[-1])).sum())
                if done:
                    yield finish(add(rows.slice(0, done)))
                open_stripe = [add(rows.slice(done))]
        for last in open_stripe:
            yield finish(last)

    return run


def merged_stripes(texts: DataFrame, frequent: np.ndarray, common: np.ndarray, width: int, least: int) -> DataFrame:
    """The stripes of all frequent prefixes of ``width`` words.

    ``next`` has the words that follow ``least`` times or more, ``n`` how often, and ``longer`` the keys of the phrases that they make.
    """
    made = texts.mapInArrow(_make(frequent, common, width), "key long, part byte, next binary, n binary")
    merged = made.repartition("key", "part").sortWithinPartitions("key", "part").mapInArrow(
        _merge(least), "key long, total long, most long, next array<long>, longer array<long>, n array<long>")
    return materialize(merged if width == 1 else merged.where("most > 0"))


def cohesion(a: Column, left: Column, right: Column) -> Column:
    """How far two parts of a phrase keep to each other: floor(2000000 a / (left + right)), exact for any counts."""
    wide = lambda c: c.cast("decimal(20,0)")
    parts = wide(left) + wide(right)
    product = wide(a) * F.lit(2_000_000).cast("decimal(7,0)")
    return F.floor((product - product % parts) / parts).cast("long")


def find_phrases(docs: DataFrame, least: int = 30, top: int = 2000, subsumed_percent: int = 80) -> DataFrame:
    """The best phrases of two to four words in each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``docs`` needs ``text`` and ``lang`` (NULL counts as ``und``, a NULL text as empty); other columns are ignored, and repeated
    rows count as often as they occur.  Words end at spaces and tabs, with A-Z lower-cased, and phrases don't cross punctuation or lines.
    ``a`` is how often the phrase occurs, at least ``least`` times.  Its score is that of its weakest cut into two parts,
    which occur ``l`` and ``r`` times.  Phrases are left out if one more word goes with them ``subsumed_percent`` of the time
    or more.  ``n`` is the number of words in the language.  Ties go to the more frequent phrase, then to the first by bytes.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    texts = docs.select(F.col("text").cast("string").alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("lang_hash"))
    words = materialize(texts.mapInArrow(_count_words, "lang string, token long, word string, n long").groupBy("lang", "token", "word").agg(F.sum("n").alias("n")))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    everything = words.agg(F.sum("n")).first()[0] or 0
    common = frequent_table(words.where(F.col("n") > max(least, everything // COMMON)).select("token"))
    known = frequent = words.where(F.col("n") >= least).select(F.col("token").alias("key"), F.array("token").alias("words"))
    counts, longer = [], []
    for width in range(1, LONGEST):
        stripes = merged_stripes(texts, frequent_table(frequent.select("key")), common, width, least)
        if width == 1:
            counts.append(stripes.groupBy("key").agg(F.sum("total").alias("a")).join(known, "key").select("words", "a"))
        longer.append(stripes.join(frequent, "key").select("words", F.col("most").alias("longer")))
        frequent = materialize(stripes.select("key", F.explode(F.arrays_zip("next", "longer", "n")).alias("e")).join(frequent.select("key", "words"), "key").select(
            F.col("e.longer").alias("key"), F.concat("words", F.array("e.next")).alias("words"), F.col("e.n").alias("a")))
        counts.append(frequent.select("words", "a"))
        longer.append(frequent.select(F.slice("words", 2, LONGEST), "a"))
    counts = materialize(reduce(DataFrame.union, counts))
    longer = reduce(DataFrame.union, longer).groupBy("words").agg(F.max("longer").alias("longer"))
    phrases = counts.where(F.size("words") > 1).join(longer, "words", "left").where(
        F.coalesce(100 * F.col("longer").cast("decimal(20,0)") < subsumed_percent * F.col("a").cast("decimal(20,0)"), F.lit(True)))

    cuts = phrases.select("words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "words", "a", "k", F.slice("words", F.lit(1), F.col("k")).alias("first"), F.slice("words", F.col("k") + 1, F.lit(LONGEST)).alias("rest"))
    cuts = cuts.join(counts.select(F.col("words").alias("first"), F.col("a").alias("l")), "first").join(
        counts.select(F.col("words").alias("rest"), F.col("a").alias("r")), "rest")
    weakest = F.min(F.struct(cohesion(F.col("a"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r"))
    scored = cuts.groupBy("words", "a").agg(weakest.alias("cut")).select("words", "a", "cut.l", "cut.r", "cut.score", F.col("words")[0].alias("token"))

    spelled = words.where(F.col("n") >= least).select("lang", "token", "word")
    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    best = scored.join(spelled.select("lang", "token"), "token").withColumn("place", F.rank().over(by_score)).where(F.col("place") <= top)
    written = best.select("lang", "words", "a", "l", "r", "score", F.posexplode("words").alias("at", "token")).join(spelled, ["lang", "token"]).groupBy(
        "lang", "words", "a", "l", "r", "score").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    ranked = written.withColumn("rank", F.row_number().over(by_score.orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long")).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
