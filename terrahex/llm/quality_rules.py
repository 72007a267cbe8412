"""Keeps or rejects documents by a table of thresholds, compiled into Spark expressions.

Each rule bounds the ratio of two counts of a text.  No user function runs: the
counts and the verdict are projections over the whole text.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """Passes if ``low * per <= count <= high * per``; None bounds nothing."""

    name: str
    count: str
    per: str | None
    low: float | None
    high: float | None


RULES = (
    Rule("word length", "word_chars", "n_words", 2.0, 14.0),
    Rule("symbols", "n_symbols", "n_words", None, 0.1),
    Rule("stop words", "n_stop_words", "n_words", 0.05, None),
    Rule("shouting", "n_shouted_words", "n_words", None, 0.3),
    Rule("repeated lines", "n_dup_lines", "n_lines", None, 0.5),
)

#: Frequent words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from he in is it of on or that the this to was what with you "
    "als auf aus das dem den der des die ein eine für im in ist mit nicht sich und von zu "
    "avec au dans de des du elle en est et la le les par pas pour que qui sur un une "
    "como con del el es la las lo los no o para por que se su un una y"
).split()

WORD_BREAK = r"[\x20\x09-\x0D]+"
WINDOW = 8


def with_counts(docs: DataFrame) -> DataFrame:
    """Adds the counts that rules use; those of NULL and empty texts are 0.

    ``n_words`` and ``word_chars``: words, parted by ASCII white space, and their characters.
    ``n_symbols``: characters of ``#*$%&|<>``.  ``n_lines``: lines with a word; ``n_dup_lines``: those equal
    to an earlier one.  ``n_repeat_words``: words within a window of 8 words that the text holds twice or more.
    ``n_stop_words``: frequent words of four languages.  ``n_shouted_words``: words of two letters or more, all capitals.
    Windows are compared by 64-bit hashes.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, WORD_BREAK), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    joined = lambda of, step: F.transform(of, lambda h, i: F.xxhash64(h, F.get(of, i + step)))  # pairs, then fours, then eights
    windows = F.slice("_fours", F.lit(1), F.greatest(F.size("_fours") - (WINDOW - 1), F.lit(0)))
    again = F.size(F.array_distinct("_windows")) < F.size("_windows")
    ordered = F.when(again, F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    same = lambda x, k: F.get("_ordered", k).getField("h") == x.getField("h")
    places = F.sort_array(F.array_compact(F.transform(
        "_ordered", lambda x, k: F.when(same(x, k + 1) | ((k > 0) & same(x, F.greatest(k - 1, F.lit(0)))), x.getField("i")))))
    covered = F.aggregate(
        F.transform("_places", lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get("_places", k + 1) - p, F.lit(WINDOW)))),
        F.lit(0), lambda a, x: a + x)
    count = lambda c: F.size(c).cast("long")
    return (
        docs.withColumns({"_words": words, "_lines": lines})
        .withColumns({
            "n_words": count("_words"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_lines": count("_lines"),
            "n_dup_lines": count("_lines") - count(F.array_distinct("_lines")),
            "n_stop_words": count(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))),
            "n_shouted_words": F.regexp_count(text, F.lit(r"(?<![\p{L}])\p{Lu}{2,}(?![\p{L}])")).cast("long"),
            "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
        })
        .withColumn("_pairs", joined("_hashes", 1))
        .withColumn("_fours", joined("_pairs", 2))
        .withColumn("_windows", F.transform(windows, lambda h, i: F.xxhash64(h, F.get("_fours", i + 4))))
        .withColumn("_ordered", ordered)
        .withColumn("_places", places)
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
        .drop("_words", "_lines", "_hashes", "_pairs", "_fours", "_windows", "_ordered", "_places")
    )


def passes(rules: tuple[Rule, ...] = RULES) -> Column:
    """One boolean expression for all rules of a table; it holds where a rule's ``per`` is 0."""

    def test(rule: Rule) -> Column:
        per = F.col(rule.per) if rule.per else F.lit(1)
        low = F.col(rule.count) >= per * rule.low if rule.low is not None else F.lit(True)
        high = F.col(rule.count) <= per * rule.high if rule.high is not None else F.lit(True)
        return low & high

    return reduce(lambda a, b: a & b, map(test, rules), F.lit(True))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Adds the counts, ``base_failed`` and ``kept`` to every row; other columns stay.

    ``base_failed``: under 20 words, or over 30 % of the words in repeated windows.  ``kept`` is
    false then, and else tells whether all rules pass.  NULL and empty texts fail.  Columns that are named like
    the added ones are replaced.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return with_counts(docs).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & passes(rules))


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with their own columns only, whatever these are called."""
    judged = judge(docs.select(F.struct("*").alias("_doc"), "text"), rules)
    # The row number holds the filter above the counts; Spark would else copy all their expressions into it.
    return judged.withColumn("_row", F.monotonically_increasing_id()).where(F.col("kept") & (F.col("_row") >= 0)).select("_doc.*")
