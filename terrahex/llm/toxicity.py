"""Scores texts for toxicity with a weighted grammar of clauses.

Four finite-state transducers run one after the other over each clause that holds an insult or a threat.
They read word classes and rewrite them: one marks what is negated, one what is reported speech, one what is aimed
at somebody, and the last sums up the clause.  So "you are an idiot" and "he said 'idiot'" end as different
findings.  Labels teach which other words are slurs, in any language, and what each kind of finding weighs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Word classes of the grammar.
LEXICON = {
    "insult": "bastard clown crook coward degenerate disgusting dumb fool freak garbage idiot idiots imbecile jerk liar loser losers moron morons "
              "parasite pathetic pig rat scum stupid trash ugly vermin worthless",
    "threat": "beat burn crush destroy hang hurt kill murder punch shoot stab strangle",
    "target": "he her him his she their them they u you your yours yourself",
    "negation": "cannot never no nobody none not without",
    "report": "called claimed quote quoted reported said says wrote",
}
CLASS_OF = {word: kind for kind, words in LEXICON.items() for word in words.split()} | {",": "comma"}
HARMFUL = ("insult", "threat", "slur")
#: Findings of a kind that count.
MOST = 4
#: Labelled texts that slurs are learned from; a slur is in so many toxic ones, and in few others.
LABELLED, SUPPORT, TOXIC_SHARE = 20_000, 5, 0.8

_CLAUSE_END = re.compile(r"[.!?;:\n|]")
_WORD = re.compile(r"[^\W\d_]+")
_SYMBOL = re.compile(r"[^\W\d_]+|,")
_NOT = re.compile(r"n['’]t\b")

#: A transducer has states 0, 1, ...; (state, class read) gives (next state, class written).
#: Classes without an entry are written as they are, and ``ANY`` tells the state they lead to.
Transducer = dict[tuple[int, str], tuple[int, str]]
ANY = "*"

#: A negation reaches three words ahead, but not across a comma.
NEGATING: Transducer = {(0, "negation"): (3, "negation"), **{(s, "comma"): (0, "comma") for s in (1, 2, 3)}, **{(s, "negation"): (3, "negation") for s in (1, 2, 3)},
                        **{(s, k): (s - 1, f"negated {k}") for s in (1, 2, 3) for k in HARMFUL},
                        **{(s, ANY): (s - 1, ANY) for s in (1, 2, 3)}}
#: After a verb of speech, the rest of the clause is reported.
REPORTING: Transducer = {(0, "report"): (1, "report"), **{(1, k): (1, f"reported {k}") for k in HARMFUL}}
#: Somebody who was named is the target of what follows, and of a threat that waits for its target.
AIMING: Transducer = {(0, "target"): (1, "target"), **{(1, k): (1, f"aimed {k}") for k in HARMFUL},
                      (0, "threat"): (2, "threat"), (2, "target"): (1, "aimed threat")}
#: A threat without a target says nothing; neither do words outside the grammar.
FINDINGS = ("insult", "aimed insult", "negated insult", "reported insult", "aimed threat", "slur", "aimed slur")


def transduce(machine: Transducer, symbols: Iterator[str]) -> Iterator[str]:
    """Runs one transducer; fed with another's output, both are composed."""
    state = 0
    for symbol in symbols:
        state, written = machine.get((state, symbol)) or machine.get((state, ANY), (state, ANY))
        yield symbol if written == ANY else written


def findings(text: str, classes: dict[str, str], harmful: frozenset[str]) -> list[int]:
    """How often the text has each of ``FINDINGS``; ``harmful`` are the words whose clauses are worth reading."""
    counts, text = [0] * len(FINDINGS), text.lower()
    if harmful.isdisjoint(_WORD.findall(text)):
        return counts
    for clause in _CLAUSE_END.split(text):
        words = _SYMBOL.findall(_NOT.sub(" not", clause))
        if harmful.isdisjoint(words):
            continue
        symbols = (classes.get(w, "other") for w in words)
        for machine in (NEGATING, REPORTING, AIMING):
            symbols = transduce(machine, symbols)
        for symbol in symbols:
            if symbol in FINDINGS:
                counts[FINDINGS.index(symbol)] += 1
    return counts


def learn_slurs(docs: DataFrame, labels: DataFrame) -> list[str]:
    """Words that are common in toxic texts and rare in others, from up to ``LABELLED`` labelled rows chosen by hash."""
    chosen = labels.where("toxic in (0, 1)").select(F.col("doc_id").cast("long"), "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED)
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{2,}"), F.lit(0)))
    return [r.word for r in docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", F.explode(words).alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("n")).where((F.col("toxic") >= SUPPORT) & (F.col("toxic") >= TOXIC_SHARE * F.col("n"))).select("word").collect()]


def _find(slurs: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = dict.fromkeys(slurs, "slur") | CLASS_OF
        harmful = frozenset(w for w, k in classes.items() if k in HARMFUL)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows = pa.array([findings(t or "", classes, harmful) for t in part.column(1).to_pylist()], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column(0), rows], names=["doc_id", "findings"])

    return run


def find(docs: DataFrame, slurs: list[str]) -> DataFrame:
    """``doc_id`` and ``findings`` of every row's whole ``text``; NULL has none."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_find(slurs), "doc_id long, findings array<int>")


class Weights(NamedTuple):
    """Log-odds of a text without findings, and what each finding adds."""

    base: float
    each: list[float]


#: Used where there are no labels of both kinds.
DEFAULT = Weights(-4.0, [4.0, 5.0, 1.0, 1.0, 4.0, 2.0, 2.5])


def fit(found: DataFrame, labels: DataFrame) -> Weights:
    """Learns the weights by logistic regression of ``toxic`` (0 or 1) in ``labels`` on the findings.

    Labelled texts are grouped by their findings, up to ``MOST`` of a kind, so the regression sees a small table of counts.
    Rows without id or label teach nothing.
    """
    few = F.transform("findings", lambda n: F.least(n, F.lit(MOST)))
    table = found.join(labels.where("toxic in (0, 1)").select(F.col("doc_id").cast("long"), "toxic"), "doc_id").groupBy(
        few.alias("findings")).agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).collect()
    toxic, n = (np.array([r[c] for r in table], float) for c in ("toxic", "n"))
    if not 0 < toxic.sum() < n.sum():
        return DEFAULT
    x = np.array([[1, *r.findings] for r in table], float)
    w = np.array([DEFAULT.base, *DEFAULT.each])
    prior, pull = w.copy(), np.array([0.01, *[0.05] * len(FINDINGS)])  # findings that the labels hardly show keep their usual weight
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + np.diag(pull), x.T @ (toxic - n * p) - pull * (w - prior))
        w += np.clip(step, -2, 2)
    return Weights(float(w[0]), np.maximum(w[1:], 0).tolist())


def score(found: DataFrame, weights: Weights) -> DataFrame:
    """Adds ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) to the rows of ``find``."""
    total = F.lit(weights.base)
    for k, w in enumerate(weights.each):
        total += w * F.least(F.col("findings")[k], F.lit(MOST))
    return found.withColumn("score", 1 / (1 + F.exp(-total))).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
