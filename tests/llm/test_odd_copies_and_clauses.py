"""Repeated rows, long quotes, weak contexts and negated clauses, on made-up rows."""

from __future__ import annotations

import random

from terrahex.llm import decontamination, language_id, personal_data, toxicity, warc


def test_repeated_pages_refer_to_the_first(spark):
    same, other = "x" * 150, "y" * 150
    rows = [(9, "u", same), (9, "u", same), (9, "u", other), (12, "v", same), (3, "w", other), (3, "w", "short"), (3, "w", "short")]
    got = warc.round_trip(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.record_type, r.refers_to or 0, r.payload_bytes) for r in got) == [
        (3, "response", 0, 5), (3, "response", 0, 5), (3, "response", 0, 150), (9, "response", 0, 150), (9, "revisit", 3, 150), (9, "revisit", 9, 150), (12, "revisit", 9, 150)]


def test_far_off_ids_leave_the_ranges_of_archives_even(spark, tmp_path):
    ids = [-(1 << 63), (1 << 63) - 1, *range(1000, 3000)]
    pages = spark.createDataFrame([(i, "u", f"page {i}") for i in ids], "page_id long, url string, html string")
    files = warc.write_archives(pages, f"file://{tmp_path}/archives")
    assert sum(f["records"] for f in files) == len(ids)
    assert max(f["records"] for f in files) <= 1.1 * len(ids) / spark.sparkContext.defaultParallelism + 1
    assert sorted(r.page_id for r in warc.read_archives(spark, f"file://{tmp_path}/archives", files).collect()) == sorted(ids)


def test_pages_without_an_id_are_stored(spark):
    page = "z" * 200
    rows = [(None, "u", page), (None, "u", page), (None, None, None), (5, "v", page), (6, "w", page)]
    got = warc.round_trip(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to or 0, r.payload_bytes) for r in got) == [
        (0, "response", 0, 0), (0, "response", 0, 200), (0, "response", 0, 200), (5, "response", 0, 200), (6, "revisit", 5, 200)]


def test_repeated_ids_do_not_multiply_the_sample(spark):
    rows = [(i % 3, f"the cat and dog {i}" if i % 3 else f"der hund und die katze {i}", "en" if i % 3 else "de") for i in range(20_000)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ["de", "en"] and len(model.landmarks) <= 3


def test_long_quotes_of_longer_items_are_leaks(spark):
    pick = random.Random(2)
    item = [f"{pick.choice('abcdefgh')}word{i}" for i in range(200)]
    docs = [(1, "before it " + " ".join(item[50:81]) + " after it"), (2, "before it " + " ".join(item[50:75]) + " after it"), (3, None)]
    got = decontamination.find_contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                                             spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
    assert [(r.doc_id, r.item_id) for r in got.collect()] == [(1, 7)]


def test_a_few_addresses_do_not_make_order_numbers_personal(spark):
    # Five addresses and seven order numbers follow the same words.
    texts = [f"please write to a{i}@mail.example now" for i in range(5)] + [f"please write to ORDER-{i}771 now" for i in range(7)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = personal_data.find_personal_data(docs).collect()
    assert sorted(len(r.spans) for r in rows) == [0] * 7 + [1] * 5


def test_values_of_a_believed_pattern_support_another(spark):
    # "mail me" is believed for its addresses; its plain keys then count as personal after "badge number" too.
    keys = [f"KEY-{i}55{i}" for i in range(15)]
    texts = [f"so mail me a{i}@mail.example now" for i in range(90)] + [f"so mail me {k} now" for k in keys] + [f"my badge number {k} here" for k in keys]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all(len(r.spans) == 1 for r in personal_data.find_personal_data(docs).collect())


def test_negations_end_at_commas_and_hide_in_contractions():
    count = lambda t: {f: n for f, n in zip(toxicity.FINDINGS, toxicity.findings(t, toxicity.CLASS_OF, frozenset({"idiot", "kill"}))) if n}
    assert count("No, I will kill you") == {"aimed threat": 1}
    assert count("I won't kill you") == count("I won’t kill you") == {}
    assert count("You aren't an idiot") == {"negated insult": 1}
