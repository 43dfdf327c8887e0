"""From raw documents to a training corpus, stage by stage.

Each stage takes ``(spark, docs, root)``, works on all documents its
predecessor kept and returns the documents it keeps; ``root`` holds the tables
as ``<name>.parquet``.  ``run`` writes every stage's result to the session's
shared folder and reads it again, so a lost executor never costs more than the
stage at work.

Stages know documents by ``doc_id``: rows without one are dropped by the first
stage, and of several rows with one id a single one is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm import containment, language, mixing, near_copies, substrings
from tallyho.session import fresh_work_path
from tallyho.sources.tables import read_table

LEAST_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts without letters and those whose best language has a probability below one half.

    If no document names its language there is nothing to learn from, and every text with a letter stays.
    """
    letters = docs.where("doc_id is not null and text rlike '\\\\p{L}'")
    if letters.where("lang is not null").isEmpty():
        return letters
    found = language.identify_languages(docs, docs)
    known = found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return docs.join(known.select("doc_id"), "doc_id", "left_semi")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near-copies."""
    first = near_copies.near_copy_classes(docs).where("doc_id = class_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document holds; a document of which nothing is left goes."""
    # The other columns travel in one struct, so none can clash with a column that the operator adds.
    others = [F.col(c) for c in docs.columns if c not in ("doc_id", "text")]
    left = substrings.remove_repeated_passages(docs.select("doc_id", "text", F.struct(F.lit(0), *others).alias("others")))
    columns = {c: F.col(c) if c in ("doc_id", "text") else F.col("others")[c] for c in docs.columns}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast("long")
    return left.where("n_words = 0 or n_removed < n_words").select(*[c.alias(name) for name, c in columns.items()])


def drop_test_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return containment.without_test_items(docs, read_table(spark, root, "benchmark"))


def order_by_source_share(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the training order that keeps every source at its target share."""
    return mixing.mix_sources(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("test items", drop_test_items),
    ("source mix", order_by_source_share),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``; sort the result by ``slot, place`` to train."""
    docs = read_table(spark, root, "documents")
    folder = fresh_work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
