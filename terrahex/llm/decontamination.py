"""Finds benchmark items in documents, also when their numbers, names and units were changed.

Words become templates: numbers, names and units turn into typed placeholders.  Windows of
``WINDOW`` template words are joined by hash; a match counts only if each value of the item always
became the same value in the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrahex.llm.words import ALPHANUMERIC, Words, mix, split_words
from terrahex.session import materialize

WINDOW = 8
#: Literal words that a window needs, so that rows of numbers or names alone don't match.
LITERALS = 4
#: Words that count as a leak if they are quoted in one piece, though they may be a small part of an item.
QUOTED = 30
#: Places of the bit table that tells scanning tasks which windows may be in the benchmark; 2 MB at any size.
FILTER_BITS = 24

UNITS = ("mm cm m km in ft mi mg g kg lb oz ml l s ms min h hr hours minutes seconds days weeks years "
         "meters metres kilometers grams kilograms liters litres miles feet inches pounds dollars euros cents percent usd eur kmh mph").split()
#: Words that often begin a sentence; other capitalised ones there may be names.
OPENERS = ("a after all an and as at before but by calculate each every find for from given he her his how i if in is it its let many no not of on one "
           "she some that the their then there these they this to we what when where which while who why with you").split()
_NUMBER, _NAME, _UNIT = np.uint64([11, 13, 17])


def _hashes(words: list[str]) -> np.ndarray:
    return np.sort(np.concatenate([w.hashes for w in split_words(pa.array(words))]))


def _among(h: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[np.minimum(np.searchsorted(table, h), len(table) - 1)] == h


class Template(NamedTuple):
    """Template words as hashes, which of them are placeholders, the values they had, and the row of each."""

    words: np.ndarray
    slot: np.ndarray
    values: np.ndarray
    row: np.ndarray


def templates(words: Words, units: np.ndarray, openers: np.ndarray) -> tuple[Template, Template]:
    """Two templates of the texts, as a capitalised word that begins a sentence or line may be a name or not.

    A number has digits only, and a unit is a word of ``UNITS`` right after a number.  In the first template, a name
    begins with a capital and doesn't begin a sentence or line.  In the second, it may begin one if it isn't
    among ``OPENERS``; there, names in a row are one name, and the parts of 1,200 or 3.5 are one number.
    """
    h, data, starts, ends = words.hashes, words.data, words.starts, words.ends
    digit = (data >= 48) & (data <= 57)
    digits = np.concatenate([[0], np.cumsum(digit)])
    number = digits[ends] - digits[starts] == ends - starts
    # What stands before a word: the last byte that is no space, or the text's start.
    before = np.maximum.accumulate(np.where(data != 32, np.arange(len(data)), -1))
    last = np.where(starts > 0, data[before[np.maximum(starts - 1, 0)]], 10)
    begins = np.isin(last, np.frombuffer(b".!?\n:", np.uint8))
    capital = (data[starts] >= 65) & (data[starts] <= 90)
    after_number = np.concatenate([[False], number[:-1]])
    unit = after_number & _among(h, units)
    row = np.repeat(np.arange(len(words.counts)), words.counts)
    fill = lambda name: np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name, _NAME, h)))
    name = capital & ~begins
    plain = Template(fill(name), number | unit | name, h, row)

    name = capital & ~(begins & _among(h, openers)) & ~unit
    near, between = starts[1:] == ends[:-1] + 1, data[ends[:-1]]
    one_number = number[1:] & number[:-1] & ((between == 44) | (between == 46))
    goes_on = np.concatenate([[False], near & (one_number | (name[1:] & name[:-1] & (between == 32)))])
    keep = np.flatnonzero(~goes_on)
    part = np.arange(len(h)) - keep[np.cumsum(~goes_on) - 1]
    values = np.add.reduceat(mix(h + part.astype(np.uint64)), keep)
    return plain, Template(fill(name)[keep], (number | unit | name)[keep], values, row[keep])


def _windows(id_name: str, wanted: np.ndarray | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, openers = _hashes(UNITS), _hashes(OPENERS)
        for batch in batches:
            for words in split_words(batch.column(1), ALPHANUMERIC):
                if len(words.hashes) < WINDOW:
                    continue
                for form, (t, slot, originals, row) in enumerate(templates(words, units, openers)):
                    bounds = np.searchsorted(row, np.arange(len(words.counts)))
                    at = np.arange(len(t) - WINDOW + 1)
                    joined = t[at] + np.uint64(form)
                    for k in range(1, WINDOW):
                        joined = mix(joined * np.uint64(3) + t[at + k])
                    literal = np.concatenate([[0], np.cumsum(~slot)])
                    good = (row[at] == row[at + WINDOW - 1]) & (literal[at + WINDOW] - literal[at] >= LITERALS)
                    if wanted is not None:
                        place = joined & np.uint64((1 << FILTER_BITS) - 1)
                        good &= (wanted[place >> np.uint64(3)] >> (7 - (place & np.uint64(7))).astype(np.uint8) & 1).astype(bool)
                    at = np.flatnonzero(good)
                    values = np.where(slot, originals, np.uint64(0))[at[:, None] + np.arange(WINDOW)].view(np.int64)
                    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * WINDOW, pa.int32()), pa.array(values.ravel()))
                    ids = batch.column(0).take(pa.array(words.first + row[at]))
                    yield pa.RecordBatch.from_arrays(
                        [ids, pa.array(np.full(len(at), form, np.int32)), pa.array(joined[at].view(np.int64)), pa.array(at - bounds[row[at]], pa.int64()), lists],
                        names=[id_name, "form", "window", "at", "values"])

    return run


def template_windows(texts: DataFrame, id_name: str, wanted: np.ndarray | None = None) -> DataFrame:
    """Each text's windows in both forms of its template: their hash, their place in words, and the values of their placeholders."""
    return texts.select(F.col(id_name).cast("long"), F.col("text").cast("string")).mapInArrow(
        _windows(id_name, wanted), f"{id_name} long, form int, window long, at long, values array<long>")


def find_contamination(docs: DataFrame, benchmark: DataFrame, share: float = 0.5) -> DataFrame:
    """Returns ``doc_id``, ``item_id``, ``coverage`` and ``exact`` of each benchmark item found in a document.

    An item is found if at least ``share`` of its windows are in the document, either with their own values, which
    makes it ``exact``, or with values that changed consistently.  They need to be consistent only within one copy of the item:
    a document can have several, each with values of its own.  A quote of ``QUOTED`` words or more in one place also counts, however long the item is.  ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id``
    and ``text``; other columns are ignored.  Texts that are NULL or have fewer than ``WINDOW`` words match nothing.
    Rows without an id are left out.
    """
    items = materialize(template_windows(benchmark.where("item_id is not null"), "item_id"))
    places = items.select(F.col("window").bitwiseAND((1 << FILTER_BITS) - 1).alias("place")).distinct().toPandas()["place"]
    wanted = np.zeros(1 << FILTER_BITS, bool)
    wanted[places.to_numpy(np.int64)] = True
    found = template_windows(docs.where("doc_id is not null"), "doc_id", np.packbits(wanted))
    count = lambda form: F.countDistinct(F.when(F.col("form") == form, F.col("window")))
    sizes = items.groupBy("item_id").agg(count(0).alias("plain"), count(1).alias("named"))
    # Where names leave few windows in the second form, these few don't stand for the item.
    windows = F.when(F.col("form") == 0, F.col("plain")).otherwise(F.greatest("named", F.ceil(F.col("plain") / 2)))
    originals = items.join(sizes, "item_id").select(
        "item_id", "form", windows.alias("windows"), "window", F.col("at").alias("item_at"), F.col("values").alias("originals"))
    # One pair of values for each slot of a window, over all windows of a copy.
    pairs = F.filter(F.arrays_zip(F.col("originals").alias("a"), F.col("values").alias("b")), lambda p: p["a"] != 0)
    unchanged = F.when(F.col("originals") == F.col("values"), F.col("window"))
    # The windows of one copy are all as far from their places in the item.
    quoted = F.size("unchanged") > QUOTED - WINDOW
    copies = found.drop("form").join(originals, "window").groupBy("doc_id", "item_id", "form", "windows", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.collect_set("window").alias("hits"), F.collect_set(unchanged).alias("unchanged"),
        F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs"))
    consistent = F.size("pairs") == F.size(F.array_distinct(F.transform("pairs", lambda p: p["a"])))
    enough = lambda hits: F.size(hits) >= share * F.col("windows")
    union = lambda name: F.array_distinct(F.flatten(F.collect_list(name))).alias(name)
    # A copy with words put in or left out has several shifts, so all of them together may pass as well.
    per = copies.withColumn("whole", (enough("hits") & consistent) | quoted).groupBy("doc_id", "item_id", "form", "windows").agg(
        union("hits"), union("unchanged"), union("pairs"), F.max("whole").alias("whole"))
    return per.where(F.col("whole") | enough("unchanged") | (enough("hits") & consistent)).groupBy("doc_id", "item_id").agg(
        F.max(F.size("hits") / F.col("windows")).alias("coverage"), F.max(enough("unchanged")).alias("exact"))
