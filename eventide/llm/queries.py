"""Corpus jobs over the tables of a data folder.

``documents`` has ``doc_id`` and ``text``; ``labels`` marks some of them for
``quality`` and ``toxic``; ``embeddings`` has ``vec_id`` and ``embedding``.
``tokenizer_dir`` is the folder with vocabulary files and defaults to the
environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (byte_tokens, exact_duplicates, fingerprints, labelled_samples, licenses, near_duplicates,
                          packing, personal_data, quality, repeated_passages, similar_vectors, toxicity, whitening)
from eventide.sources.tables import read_table


def vocabulary(name: str, tokenizer_dir: str | None = None) -> str:
    """Path of a vocabulary file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt without a third of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    fold = labelled_samples.fold(F.col("doc_id"), 3)
    model = quality.learn(docs, read_table(spark, data_dir, "labels"), fold != 1)
    return quality.score_documents(docs, model).select(
        "doc_id", F.coalesce(fold == 1, F.lit(False)).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt without a fifth of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    fold = labelled_samples.fold(F.col("doc_id"), 5)
    model = toxicity.learn(docs, read_table(spark, data_dir, "labels"), fold != 0)
    return toxicity.score_documents(docs, model).select(
        "doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), F.col("toxicity_score").alias("score"),
        (F.col("toxicity_score") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"),
                                  vocabulary("word_bpe_49k.json", tokenizer_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products for every fiftieth vector."""
    return similar_vectors.top_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of documents and of half-edited copies, with their likeness."""
    return fingerprints.compare_with_edited(read_table(spark, data_dir, "documents"))


def byte_token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of their decoding."""
    return byte_tokens.token_digests(read_table(spark, data_dir, "documents"),
                                     vocabulary("byte_bpe_multi_50k.tiktoken", tokenizer_dir))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of checked personal data and all spans of every document."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    counts = [F.size(personal_data.of_kinds(kind)).cast("long").alias(f"n_{kind}")
              for kind in personal_data.CHECKED_KINDS]
    checked = personal_data.of_kinds(*personal_data.CHECKED_KINDS)
    return found.select("doc_id", *counts, F.sha2(personal_data.as_text(checked), 256).alias("base_sha256"),
                        personal_data.as_text(F.col("spans")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates.group_near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing passages of 100 bytes that occur earlier does to each document."""
    return repeated_passages.removal_digests(read_table(spark, data_dir, "documents"), 100)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the four leading components, with unit variance."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"))


def equal_text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stands for each group with the same text but for white space."""
    return exact_duplicates.group_equal_texts(read_table(spark, data_dir, "documents"))
