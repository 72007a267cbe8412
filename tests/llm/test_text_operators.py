"""Text corpus operators on small made-up rows: odd values, and results worked out by plainer means."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from terrahex.llm import decontamination, language_id, language_model, near_duplicates, packing, personal_data, quality_rules, sharding, toxicity, warc
from terrahex.llm.components import connected_components
from terrahex.llm.words import split_words

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
ODD = [None, "", " \n\t", "one", "A b", "ß é 漢字 x", "same same same", "x" * 70_000, "word " * 9_000]


def texts(spark, values, first=0):
    """Documents with columns whose names could clash with those that operators add."""
    rows = [(first + i, t, "en" if i % 2 else None, None, 7, "own") for i, t in enumerate(values)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words long, kept string")


def prose(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return [f"w{int(pick.paretovariate(0.7)) % 5000}" for _ in range(n)]


def test_words_match_bytes_split():
    values = [t or "" for t in ODD]
    got = [h for w in split_words(pa.array(ODD, pa.string())) for h in np.split(w.hashes, np.cumsum(w.counts)[:-1])]
    want = [t.encode().lower().split() for t in values]
    assert [len(g) for g in got] == [len(w) for w in want]
    pairs = {(w, int(h)) for g, ws in zip(got, want) for w, h in zip(ws, g)}
    assert len(pairs) == len({w for w, _ in pairs}) == len({h for _, h in pairs})


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 130)] + [(5, 5)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 130)}}


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_all_pairs(spark, size):
    pick, values = random.Random(size), list(ODD)
    for g in range(12):
        base = prose(g, 60)
        for _ in range(pick.choice([1, 2, 25])):
            copy = list(base)
            for _ in range(pick.randrange(8)):
                copy[pick.randrange(60)] = f"new{pick.random()}"
            values.append(" ".join(copy))
    values += values[-3:]
    sets = []
    for t in values:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(values)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = near_duplicates.find_near_duplicates(texts(spark, values), size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in range(len(values))}


def test_near_duplicates_of_rows_without_ids_and_of_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (2, "a b c")], "doc_id long, text string")
    got = {r.doc_id: (r.component_id, r.kept) for r in near_duplicates.find_near_duplicates(docs).collect()}
    assert got[1] == (1, True) and got[2] == (1, False) and got[None][1]
    assert near_duplicates.find_near_duplicates(docs.limit(0)).count() == 0


def test_quality_counts_match_plain_python(spark):
    again = " ".join(prose(1, 9))
    values = ODD + [f"{again} x {again}\n\nline\nline\n line", "the cat is on the mat and it was happy with that, as you are in this house of cards today"]
    for r in quality_rules.judge(texts(spark, values)).collect():
        t = values[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        windows = collections.Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        within = {k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(i, i + 8)}
        lines = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(within))
        assert r.kept == (r.doc_id == len(values) - 1)
    good = quality_rules.keep_good(texts(spark, values)).collect()
    assert [tuple(r)[4:] for r in good] == [(7, "own")]


def test_contamination_with_other_numbers_and_names(spark):
    item = "A train leaves at 9 and Anna walks 12 km to meet it while Anna carries 3 heavy bags along the road"
    changed = item.replace("9", "7").replace("12", "40").replace("Anna", "Maria")
    mixed = item.replace("Anna", "Maria", 1)
    docs = texts(spark, ["before it. " + item + ". after", "x " + changed, mixed, " ".join(prose(2, 300)), None, "",
                         changed.replace("Maria carries", "Clara carries"), changed + ". " + item])
    bench = spark.createDataFrame([(5, item), (6, None), (7, "too short"), (None, item)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.exact for r in decontamination.find_contamination(docs, bench).collect()}
    assert got[0, 5] and got[1, 5] is False and got[7, 5]
    assert {d for d, _ in got} <= {0, 1, 2, 7}  # the document that renames one person in two ways isn't among them
    assert decontamination.find_contamination(docs.limit(0), bench).count() == 0


def test_contamination_by_several_changed_copies(spark):
    item = "A train leaves at 9 and Anna walks 12 km to meet it while Anna carries 3 heavy bags along the road"
    copies = [item.replace("9", a).replace("12", b).replace("Anna", c) for a, b, c in [("7", "40", "Maria"), ("5", "31", "Clara")]]
    verse = "then the old man puts 4 red stones into the box"
    repeated = f"{verse} and {verse.replace('4', '6')} and {verse.replace('4', '8')}"
    changed = repeated.replace("4", "1").replace("6", "2").replace("8", "3")
    docs = texts(spark, [". ".join(copies), changed, repeated])
    bench = spark.createDataFrame([(5, item), (6, repeated)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.exact for r in decontamination.find_contamination(docs, bench).collect()}
    assert got == {(0, 5): False, (1, 6): False, (2, 6): True}


def test_contamination_with_names_at_sentence_starts(spark):
    item = "Anna has 3 apples. Ben takes 2. Carl brings 900 more pears. How many fruits do they have now?"
    changed = "Maria has 5 apples. Tom Smith takes 4. Otto brings 1,200 more pears. How many fruits do they have now?"
    docs = texts(spark, [changed, item, "Anna\nBen\nCarl\n" * 9, "x"])
    bench = spark.createDataFrame([(5, item)], "item_id long, text string")
    got = {r.doc_id: r.exact for r in decontamination.find_contamination(docs, bench).collect()}
    assert got == {0: False, 1: True}


def test_packing_is_gapless_and_whole(spark):
    from tokenizers import Tokenizer

    values = ODD + [" ".join(prose(i, 40 * i)) for i in range(1, 30)] + ["It's 12 o'clock, naïve Ünïcode! <b>x</b>"]
    got = packing.pack_documents(texts(spark, values), TOKENIZER, 512).toPandas()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for i, t in enumerate(values):
        ids = np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4")
        pieces = got[got.doc_id == i].sort_values("piece")
        want = [ids[a:a + 512] for a in range(0, len(ids), 512)]
        assert pieces.ids_crc32.tolist() == [zlib.crc32(p.tobytes()) for p in want]
        assert pieces.start.tolist() == list(range(0, len(ids), 512))
    for _, s in got.sort_values("offset").groupby("sequence_id"):
        assert s.offset.tolist() == [0, *np.cumsum(s.length)[:-1]] and s.length.sum() <= 512
    assert got.sequence_id.nunique() <= math.ceil(got.length.sum() / 512) + 1


def test_crossover_keeps_every_item_once():
    random_ = np.random.default_rng(0)
    lengths = random_.integers(1, 60, 200).tolist()
    a = packing.best_fit(lengths, list(range(200)), packing.Bins(100))
    b = packing.best_fit(lengths, list(range(0, 200, 2)), packing.Bins(100))
    b = b + packing.best_fit(lengths, list(range(1, 200, 2)), packing.Bins(100))
    child = packing.crossover(lengths, a, b, 100, random_)
    assert sorted(i for c in child for i in c) == list(range(200)) and max(sum(lengths[i] for i in c) for c in child) <= 100


def test_crossover_needs_fewer_sequences_than_best_fit(monkeypatch):
    def needed(children: int) -> int:
        monkeypatch.setattr(packing, "CHILDREN", children)
        total = 0
        for seed in range(4):  # pieces of a tenth to two fifths of a sequence leave gaps that best-fit can't close
            lengths = sorted(np.random.default_rng(seed).integers(100, 400, 2000).tolist(), reverse=True)
            islands = [packing.evolve(lengths, [], 1000, i) for i in range(packing.ISLANDS)]
            migrated = [packing.evolve(lengths, [a, b], 1000, i) for i, (a, b) in enumerate(zip(islands, islands[1:] + islands[:1]))]
            assert all(sorted(i for b in m for i in b) == list(range(2000)) for m in migrated)
            total += min(map(len, migrated))
        return total

    usual = packing.CHILDREN
    assert needed(usual) < needed(0)


def test_shards_fit_and_hold_every_row(spark):
    docs = spark.createDataFrame([(i, "x" * (i % 50)) for i in range(500)] + [(7, "y" * 90)] * 40 + [(8, "z" * 5000), (None, None)], "doc_id long, text string")
    got = sharding.assign_shards(docs, 1000).toPandas()
    sizes = got.groupby("shard").n_bytes.agg(["sum", "size"])
    assert len(got) == 542 and ((sizes["sum"] <= 1000) | (sizes["size"] == 1)).all()
    names = sorted(sizes.index)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def test_archives_round_trip_and_repeat_exactly(spark, tmp_path):
    long = "<p>é" + "a" * 200
    pages = [(3, "http://a/\r\nx", long), (1, None, "short"), (2, "u", "short"), (9, "u", long), (4, "u", None), (5, "u", long + "b")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    first, second = (warc.write_archives(df, f"file://{tmp_path}/{n}", 300) for n in "ab")
    assert first == second and len(first) > 1 and sum(f["records"] for f in first) == 6
    got = {r.page_id: r for r in warc.read_archives(spark, f"file://{tmp_path}/a", first).collect()}
    for i, _, html in pages:
        data = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (got[i].record_type, got[i].refers_to, got[i].html) == (("revisit", 3, None) if i == 9 else ("response", None, html or ""))
    assert warc.round_trip(df.limit(0)).count() == 0


def test_personal_data_spans(spark):
    # All identifiers below are made up for the test.
    keys = [f"user key = {hashlib.sha1(str(i).encode()).hexdigest()} end" for i in range(9)]
    values = ["é mail a.b@c-d.org, or +1 (555) 010-9999.", "card 4111 1111 1111 1111 or 4111 1111 1111 1112", "at 10.0.0.255 not 10.0.0.256", *keys,
              "user key = AB-77-secret9 end", "9" * 30_000, None, ""]
    docs = texts(spark, values)
    got = {r.doc_id: r for r in personal_data.find_personal_data(docs).select("doc_id", personal_data.written("base_spans").alias("base"), personal_data.written("spans").alias("all")).collect()}
    assert got[0].base == "email:7:18,phone:23:40" and got[1].base == "card:5:24" and got[2].base == "ip:3:13"
    assert got[12].base == "" and got[12].all == "identifier:11:24" and got[13].all == got[14].all == got[15].all == ""
    clean = {r.doc_id: r for r in personal_data.redact(docs).collect()}
    assert clean[12].text == "user key = [identifier] end" and clean[14].text is None and clean[0].kept == "own"
    assert clean[0].text == "é mail [email], or [phone]."


def test_identifiers_after_the_words_before_addresses(spark):
    # All addresses and identifiers below are made up for the test.
    mails = [f"please write to user{i}name99@example.org today" for i in range(9)]
    phones = [f"or call me\t+1 555 010 99{i}0 then" for i in range(10, 19)]
    docs = texts(spark, mails + phones + ["please write to johnsmith99 today", "or call me AB-77-1234", "we sent 12345678 of them"])
    got = [r.s for r in personal_data.find_personal_data(docs).orderBy("doc_id").select(personal_data.written("spans").alias("s")).collect()]
    assert got[0] == "email:16:39" and got[9] == "phone:11:27" and got[-3:] == ["identifier:16:27", "identifier:11:21", ""]


def test_whole_values_in_context(spark):
    # All identifiers below are made up for the test.
    long = "a" * 70 + "1" * 300
    values = ["ids are AB123456 and CD789012\tor  'EF345678'", "GH901234 IJ567890", f"{'w' * 50} is {long}.", "é 漢字 x-1234567"]
    docs = texts(spark, values)
    rows = personal_data.contexts(personal_data.with_base_spans(docs), "doc_id").collect()
    got = {(r.doc_id, r.value): (r.pattern, values[r.doc_id][r.start:r.stop]) for r in rows}
    assert got == {(0, "AB123456"): ("ids are", "AB123456"), (0, "CD789012"): ("ab123456 and", "CD789012"), (0, "EF345678"): ("cd789012 or", "EF345678"),
                   (1, "GH901234"): ("^ ^", "GH901234"), (1, "IJ567890"): ("^ gh901234", "IJ567890"),
                   (2, long): ("w" * 50 + " is", long), (3, "x-1234567"): ("é 漢字", "x-1234567")}


def test_toxicity_reads_clauses(spark):
    count = lambda t: dict(zip(toxicity.FINDINGS, toxicity.findings(t, toxicity.CLASS_OF, frozenset({"idiot", "kill"}))))
    assert count("You are an idiot.")["aimed insult"] == 1
    assert count("Not an idiot. What an IDIOT!") | {"x": 0} == dict.fromkeys(toxicity.FINDINGS, 0) | {"negated insult": 1, "insult": 1, "x": 0}
    assert count("It reported: fine; it said idiot")["reported insult"] == 1
    assert count("kill the lights")["aimed threat"] == 0 and sum(count("idiotic").values()) == 0
    assert count("I will kill you")["aimed threat"] == count("Kill them all!")["aimed threat"] == count("you, I kill you")["aimed threat"] == 1
    assert count("I will not kill you. She said kill them. Kill it; you")["aimed threat"] == 0
    docs = texts(spark, ["you blarg fool", "good day"] * 30 + ["what a blarg", None, ""])
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(60)] + [(None, 1), (61, None)], "doc_id long, toxic int")
    slurs = toxicity.learn_slurs(docs, labels)
    found = toxicity.find(docs, slurs)
    got = {r.doc_id: r for r in toxicity.score(found, toxicity.fit(found, labels)).collect()}
    assert "blarg" in slurs and got[0].predicted == 1 and got[1].predicted == 0 and got[61].predicted == 0 and got[60].score > got[62].score
    assert toxicity.fit(found, labels.limit(0)) == toxicity.DEFAULT


def test_language_of_unseen_texts(spark):
    english = "the house and the garden with their things that they thought were shown".split()
    german = "der garten und das haus mit den schönen dingen die nicht gezeigt wurden".split()
    pick = random.Random(5)
    make = lambda words: " ".join(pick.choice(words) for _ in range(60))
    rows = [(i, make(german if i % 2 else english), "de" if i % 2 else "en") for i in range(80)]
    docs = spark.createDataFrame(rows + [(80, None, "en"), (81, "12 !?", "de"), (82, make(german) * 90, None)], "doc_id long, text string, lang string")
    model = language_id.train(docs.where("doc_id < 40 or doc_id >= 80"))
    got = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert all(got[i].lang_pred == rows[i][2] and 0.5 < got[i].score <= 1 for i in range(80))
    assert got[80].lang_pred == got[81].lang_pred == "und" and got[82].lang_pred == "de"
    empty = language_id.train(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify(docs, empty).collect()} == {"und"}


def test_language_model_likelihood(spark):
    values = [" ".join(prose(i % 5, 50)) for i in range(40)] + ODD
    docs = texts(spark, values)
    table, vocabulary = language_model.count_words(docs)
    model = language_model.train(docs, vocabulary)
    tokens = [(t or "").encode().lower().split() + [None] for t in values]
    counts = collections.Counter(w for t in tokens for w in t)
    assert (vocabulary.tokens, vocabulary.types) == (sum(counts.values()), len(counts))
    new = texts(spark, values + ["never seen words"])
    for r in language_model.score_texts(new, table, vocabulary, model).collect():
        t = (tokens + [[b"never", b"seen", b"words", None]])[r.doc_id]
        assert (r.n_tokens, r.n_known) == (len(t), sum(counts[w] > 0 for w in t))
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (vocabulary.tokens + vocabulary.types + 1)) for w in t), rel_tol=1e-9)
        assert r.score < 0
    # The scaled recursion against the sum over all state paths.
    import itertools

    symbols, k = np.array([0, 1, 0]), range(language_model.STATES)
    total = sum(model.start[a] * model.emits[0, a] * model.moves[a, b] * model.emits[1, b] * model.moves[b, c] * model.emits[0, c] for a, b, c in itertools.product(k, k, k))
    assert math.isclose(language_model.log_likelihood(model, symbols, np.array([3]))[0], math.log(total), rel_tol=1e-9)


def test_language_model_without_training_texts(spark):
    docs = texts(spark, ["a b", None])
    table, vocabulary = language_model.count_words(docs.limit(0))
    got = language_model.score_texts(docs, table, vocabulary, language_model.train(docs.limit(0), vocabulary)).collect()
    assert len(got) == 2 and all(r.n_known == 0 for r in got)
