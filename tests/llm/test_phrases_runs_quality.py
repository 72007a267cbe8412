"""Phrases, repeated passages and text quality on made-up rows, against plain Python or known answers."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from terrahex.llm import periodic_runs, phrases, quality_classifier

ODD = [None, "", " \n\t", "one", "A b", "ß é 漢字 x", "same same same", "x" * 70_000, "word " * 9_000]


def plain_phrases(rows, least, top, percent=80):
    counts, sizes = {}, Counter()
    for text, lang in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            found.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        parts = lambda q: {q[i:j] for i in range(len(q)) for j in range(i + 2, len(q) + 1)} - {q}
        subsumed = {p for q, a in frequent.items() for p in parts(q) if 100 * a >= percent * f[p]}
        scored = []
        for p, a in frequent.items():
            if p not in subsumed:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def test_phrases_match_plain_counts(spark):
    pick = random.Random(1)
    words = ["a", "b", "C", "Dd", "ß", ".", "x,", "the", "the", "the", "é\t", "!?"]
    rows = [(" ".join(pick.choice(words) for _ in range(pick.randrange(60))), pick.choice(["en", None, "und", "de"])) for _ in range(1500)]
    rows += [(t, "en") for t in ODD] + [("new york city hall", "xx")] * 40 + [("rare pair", "xx")] * 29
    docs = spark.createDataFrame([(t, l, 1, "x") for t, l in rows], "text string, lang string, n long, token string")
    assert sorted(map(tuple, phrases.find_phrases(docs, top=60).collect())) == plain_phrases(rows, 30, 60)


def test_parts_of_common_words_stripes_add_up(spark, monkeypatch):
    monkeypatch.setattr(phrases, "COMMON", 10**9)  # every frequent word's stripe is split
    rows = [(f"the w{i % 50} of the w{i % 7} house", "en") for i in range(1500)]
    got = phrases.find_phrases(spark.createDataFrame(rows, "text string, lang string"))
    assert sorted(map(tuple, got.collect())) == plain_phrases(rows, 30, 2000)


def test_no_phrases_in_empty_tables(spark):
    assert phrases.find_phrases(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_score_is_exact_beyond_64_bits(spark):
    big = 9_007_199_254_740_993
    row = spark.createDataFrame([(big, big, big + 2)], "a long, l long, r long").select(phrases.cohesion(*map(phrases.F.col, "alr"))).first()
    assert row[0] == 2_000_000 * big // (2 * big + 2)


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(24, 3 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((s, q, n) for (s, n), q in found.items())


def repeating_texts():
    pick = random.Random(3)
    some = lambda letters, n: [pick.choice(letters) for _ in range(n)]
    a, b = ["a"], ["a", "b"]
    while len(b) < 400:
        a, b = b, b + a  # Fibonacci words are as full of runs as can be
    texts = [b, ["a"] * 300, (["a"] * 99 + ["b"]) * 12, ((["a"] * 9 + ["b"]) * 5 + ["c"]) * 4 + ["a"] * 40]
    for _ in range(60):
        base = some("abc", pick.randrange(1, 60))
        texts += [some("ab", pick.randrange(300)), some("abc", 9) + base * pick.randrange(2, 6) + base[: pick.randrange(len(base) + 1)] + some("abc", 9)]
    return [" ".join(t) for t in texts]


def test_runs_match_every_period_tried(spark):
    values = repeating_texts() + ODD[:-1]
    docs = spark.createDataFrame([(i % 7, t, 1) for i, t in enumerate(values)], "doc_id long, text string, runs long").coalesce(1)
    got = periodic_runs.find_periodic_runs(docs).collect()
    assert len(got) == len(values)
    for value, row in zip(values, got):
        words = (value or "").encode().split()
        runs = plain_runs(words)
        assert [(r.start, r.period, r.length) for r in row.runs] == runs
        repeats = {i for s, q, n in runs for i in range(s + q, s + n)}
        assert row.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in repeats)


def test_transform_multiplies_modulo_the_prime():
    draw = np.random.default_rng(1)
    x = draw.integers(0, periodic_runs.PRIME, (64, 3)).astype(np.uint64)
    assert (periodic_runs.restore(periodic_runs.transform(x)) == x).all()


def test_one_very_long_repetition():
    (runs, collapsed), = periodic_runs.search(["a b " * 60_000])
    assert runs.tolist() == [[0, 120_000, 2]] and collapsed == "a b"


def graded(spark, n=400, first=0):
    """Made-up texts: calm prose, and the same with a passage of symbols and shouting somewhere."""
    pick, rows, labels = random.Random(first + 5), [], []
    for i in range(first, first + n):
        words = [f"w{pick.randrange(300)}" for _ in range(pick.randrange(40, 600))]
        good = i % 3 > 0
        if not good:
            at = pick.randrange(len(words))
            words[at:at] = [f"BUY{pick.randrange(50)}$$$" for _ in range(70)]
        rows.append((i, " ".join(words), "x"))
        labels.append((i, int(good), 0))
    return spark.createDataFrame(rows, "doc_id long, text string, score string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_junk_passages_are_found_in_unseen_texts(spark):
    model = quality_classifier.train(*graded(spark))
    docs, labels = graded(spark, 300, first=10_000)
    rows = quality_classifier.score(docs, model).join(labels, "doc_id").collect()
    assert sum((r.score >= 0.5) == bool(r.quality) for r in rows) >= 0.95 * len(rows) == 285


def test_attention_gradients_match_differences():
    draw = np.random.default_rng(2)
    passages, truth = np.array([1, 3, 2]), np.array([0.0, 1.0, 1.0])
    x = draw.normal(size=(6, quality_classifier.FEATURES))
    shapes = [(quality_classifier.FEATURES + 1, 16), (16, 8), (16, 8), (8,), (17,)]
    weights = [draw.normal(0, 0.3, s) for s in shapes]

    def loss():
        p = quality_classifier.forward(quality_classifier.Model(*weights), x, passages)[-1]
        return -np.mean(truth * np.log(p) + (1 - truth) * np.log(1 - p))

    for w, d in zip(weights, quality_classifier.gradients(quality_classifier.Model(*weights), x, passages, truth)):
        place = np.unravel_index(w.size // 2, w.shape)
        before = w[place]
        w[place] = before + 1e-5
        up = loss()
        w[place] = before - 1e-5
        assert (up - loss()) / 2e-5 == pytest.approx(d[place], rel=1e-4, abs=1e-8)
        w[place] = before


def test_quality_of_odd_rows(spark):
    docs, labels = graded(spark, 60)
    again = docs.union(docs.limit(5))
    conflicting = labels.union(labels.selectExpr("doc_id", "1 - quality", "toxic").limit(3)).union(spark.createDataFrame([(None, 1, 0), (7, None, 0)], labels.schema))
    model = quality_classifier.train(again, conflicting)
    odd = spark.createDataFrame([(None if i == 1 else 3, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    scores = [r.score for r in quality_classifier.score(odd, model).collect()]
    assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)
    assert quality_classifier.train(docs, labels.where("quality = 1")) == 1.0
    assert quality_classifier.train(docs, labels.limit(0)) == 0.5
    assert [r.score for r in quality_classifier.score(odd.limit(1), 0.5).collect()] == [0.5]
