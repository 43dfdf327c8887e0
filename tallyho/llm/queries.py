"""Named corpus queries: each applies one operator to the tables below a folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.functions.joins import bounded_broadcast
from tallyho.llm import (containment, language, markov, mixing, near_copies, quality, resampling, set_joins, substrings,
                          token_counts, topk, toxicity, vector_codes)
from tallyho.llm.sampling import fold
from tallyho.sources.tables import read_table


def _text_digest(text: Column) -> Column:
    """SHA-256 of a text's words joined by single spaces; a null text counts as empty."""
    return F.sha2(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), "[ \\t-\\r]+", " ")), 256)


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, those removed as repeats of earlier documents, and a digest of the rest."""
    left = substrings.remove_repeated_passages(read_table(spark, root, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", _text_digest(F.col("text")).alias("kept_sha256"))


def near_copy_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the class of near-copies it belongs to."""
    return near_copies.near_copy_classes(read_table(spark, root, "documents"))


def test_items_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share of the item they hold."""
    return containment.contained_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Training order of all documents that keeps every source at its target share."""
    docs = read_table(spark, root, "documents").select("doc_id", "source")
    return mixing.mix_sources(docs)


def top_vector_products(spark: SparkSession, root: str) -> DataFrame:
    """The ten best inner products for every hundredth vector."""
    return topk.top_products(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from three folds of four."""
    docs = read_table(spark, root, "documents")
    held_out = fold(4) == 2
    found = language.identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labels of four folds of five."""
    held_out = fold(5) == 0
    labels = read_table(spark, root, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    found = quality.score_quality(read_table(spark, root, "documents"), labels)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from two folds of three."""
    held_out = fold(3) == 1
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    found = toxicity.score_toxicity(docs, docs.where(~held_out), labels)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document, from language models learned on six folds of seven."""
    held_out = fold(7) == 2
    docs = read_table(spark, root, "documents")
    found = markov.score_texts(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document as it is and with its mail addresses and long numbers masked."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("pass tokenizer_dir or set TOKENIZER_DIR to the folder with byte_bpe_50k.tiktoken")
    edited = token_counts.mask_edits(read_table(spark, root, "documents"))
    return token_counts.count_tokens(edited, os.path.join(folder, "byte_bpe_50k.tiktoken"))


def vector_codes_with_errors(spark: SparkSession, root: str) -> DataFrame:
    """Code and coding error of every vector, the error of its label's vectors, and a digest of the codebooks."""
    coded = vector_codes.compress_vectors(read_table(spark, root, "embeddings"), keep=("label",))
    numbers = ",".join(map(str, coded.codebooks.ravel().tolist()))
    per_label = coded.rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.rows.join(bounded_broadcast(per_label), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the component that links of similar texts connect it to."""
    return set_joins.linked_components(read_table(spark, root, "documents"))


def benchmark_like_sample(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's wording, with all documents' weights."""
    return resampling.resample_to_target(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
