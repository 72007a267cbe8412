"""Reports and tables over a folder of text corpora, one function for each.

Each function takes ``(spark, root)``, where ``root`` holds ``documents``, ``labels``, ``benchmark`` and
``pages`` as Parquet, and covers all rows and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrahex.llm import decontamination, language_id, language_model, near_duplicates, packing, personal_data, phrases, quality_classifier, quality_rules, sharding, toxicity, warc
from terrahex.session import materialize, prepare


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def remainder(parts: int) -> Column:
    """Deals documents into parts by their id, to hold some back from training."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def language_ids(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a quarter of them teach nothing and test the model."""
    docs = read(spark, root, "documents")
    model = language_id.train(docs.where(remainder(4) != 2))
    return language_id.identify(docs, model).withColumn("held_out", F.coalesce(remainder(4) == 2, F.lit(False)))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents hold, as they are or with other numbers, names and units."""
    return decontamination.find_contamination(read(spark, root, "documents"), read(spark, root, "benchmark"))


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """How likely the language model finds every document; a seventh of them is held out from training."""
    docs = read(spark, root, "documents")
    training = docs.where(F.coalesce(remainder(7) != 2, F.lit(True)))
    table, vocabulary = language_model.count_words(training)
    model = language_model.train(training, vocabulary)
    return language_model.score_texts(docs, table, vocabulary, model).withColumns({
        "held_out": F.coalesce(remainder(7) == 2, F.lit(False)), "train_tokens": F.lit(vocabulary.tokens).cast("long")})


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """How toxic every document is; the labels of a fifth of them are held out."""
    docs, labels = read(spark, root, "documents"), read(spark, root, "labels").where(remainder(5) != 0)
    found = materialize(toxicity.find(docs, toxicity.learn_slurs(docs, labels)))  # read twice, found once
    scored = toxicity.score(found, toxicity.fit(found, labels))
    return scored.select("doc_id", F.coalesce(remainder(5) == 0, F.lit(False)).alias("held_out"), "score", "predicted", "findings")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies of every document, on pairs of words."""
    return near_duplicates.find_near_duplicates(read(spark, root, "documents"), shingle_words=2)


def personal_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where every document has personal data, and a digest of the places that fixed patterns found."""
    found = personal_data.find_personal_data(read(spark, root, "documents"))
    count = lambda i: F.size(F.filter("base_spans", lambda s: s["kind"] == i)).cast("long")
    return found.select("doc_id", *(count(i).alias(f"n_{k}") for i, k in enumerate(personal_data.PATTERNS)),
                        F.sha2(personal_data.written("base_spans"), 256).alias("base_sha256"), personal_data.written("spans").alias("spans"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document, none larger than 64 MB."""
    return sharding.assign_shards(read(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes all pages as WARC archives and lists the records that are read back."""
    return warc.round_trip(read(spark, root, "pages")).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 4096."""
    return packing.pack_documents(read(spark, root, "documents"), tokenizer_file())


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    return quality_rules.judge(read(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_stop_words", "n_shouted_words", "n_lines")


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words keep together most."""
    return phrases.find_phrases(read(spark, root, "documents"))


def document_grades(spark: SparkSession, root: str) -> DataFrame:
    """How good every document is, as far as its passages tell; the labels of a fifth of them are held out."""
    docs, held_out = read(spark, root, "documents"), remainder(5) == 0
    model = quality_classifier.train(docs, read(spark, root, "labels").where(~held_out))
    return quality_classifier.score(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
