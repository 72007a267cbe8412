"""Each stage of the corpus pipeline on odd rows, and all of them in a row; every text and address is made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline as stages

COLUMNS = "doc_id long, text string, kept string, n_chars long"


def prose(seed: int, n: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(["the", "and", "of", "to"]) if i % 3 == 0 else "".join(pick.choices("abcdefghijklmnoprstuvw", k=5)) for i in range(n)) + "."


def documents(spark, *rows):
    return spark.createDataFrame([(i, t, "own", None) for i, t in rows], COLUMNS)


def left(df) -> list[tuple]:
    assert df.columns == ["doc_id", "text", "kept", "n_chars"] and all(r.kept == "own" for r in df.collect())
    return sorted(((r.doc_id or 0, r.text or "") for r in df.collect()))


def test_quality_stage_drops_texts_without_words(spark):
    docs = documents(spark, (1, prose(1)), (1, prose(1)), (2, None), (3, ""), (None, prose(2)))
    assert left(stages.keep_good_quality(spark, docs, "")) == [(0, prose(2)), (1, prose(1)), (1, prose(1))]


def test_one_row_stays_of_copies_and_of_repeated_rows(spark):
    a, b = prose(1), prose(2)
    docs = documents(spark, (1, a), (1, a), (2, a), (2, a), (3, a + " more"), (4, b), (5, None), (6, ""), (6, ""), (7, ""), (None, b))
    assert left(stages.drop_near_duplicates(spark, docs, "")) == [(0, b), (1, a), (4, b), (5, ""), (6, ""), (7, "")]
    assert stages.drop_near_duplicates(spark, docs.limit(0), "").count() == 0


def test_personal_data_stage_counts_characters_again(spark):
    docs = documents(spark, (1, "write to someone@mail.example now"), (2, None), (None, ""))
    got = {r.doc_id: (r.text, r.n_chars) for r in stages.redact_personal_data(spark, docs, "").collect()}
    assert got == {1: ("write to [email] now", 20), 2: (None, None), None: ("", 0)}


def test_all_stages_in_a_row(spark, tmp_path):
    item = prose(9, 30)
    spark.createDataFrame([(1, item), (None, "x"), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark, *[(i, prose(i)) for i in range(10, 20)], (20, prose(10)), (21, prose(21) + " " + item), (22, None), (10, prose(10)))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = stages.run(spark, str(tmp_path))
    assert sorted(r.doc_id for r in packed.collect()) == list(range(10, 20))


def test_no_documents_give_no_sequences(spark, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    documents(spark, (1, "x")).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert stages.run(spark, str(tmp_path)).count() == 0
