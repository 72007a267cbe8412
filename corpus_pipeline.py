"""Turns a table of documents into packed training sequences, stage by stage.

Each stage gets what the one before kept, written as Parquet and read again, so a lost
executor costs no more than the stage at work.  Documents have ``doc_id``, ``text`` and ``n_chars``; any other column
is kept up to packing.  Every stage takes empty tables, NULLs in any column and repeated rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrahex.llm import queries
from terrahex.llm.decontamination import find_contamination
from terrahex.llm.near_duplicates import find_near_duplicates, sendable
from terrahex.llm.packing import pack_documents
from terrahex.llm.personal_data import redact
from terrahex.llm.quality_rules import keep_good
from terrahex.session import ensure_checkpoint_dir, materialize


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without those whose ``doc_id`` is in ``ids``; rows without an id stay."""
    return docs.join(sendable(materialize(ids.distinct())), "doc_id", "left_anti").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject, such as those whose text is NULL, empty or very short."""
    return keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document, that with the smallest id, of each group of near copies.

    Of rows that repeat with the same id and text, one stays.  Texts that are NULL or have no word aren't copies of each
    other, and rows without an id all stay.
    """
    found = find_near_duplicates(docs).where("doc_id is not null").groupBy("doc_id").agg(F.every("kept").alias("kept"), F.count("*").alias("n"))
    marked = materialize(found.where("not kept or n > 1"))
    repeated = docs.join(sendable(marked.where("kept").select("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return without(docs, marked.select("doc_id")).union(repeated.select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark.  Rows without an id or a text stay."""
    return without(docs, find_contamination(docs, queries.read(spark, sf_dir, "benchmark")).select("doc_id"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by its kind, and counts the characters again.  NULL texts stay NULL, and so does their count."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places every row's tokens in training sequences; a NULL or empty text has its end token only."""
    return pack_documents(docs, queries.tokenizer_file())


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; their tables stay in a new folder under the checkpoint folder."""
    docs = queries.read(spark, sf_dir, "documents")
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
