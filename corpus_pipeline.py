"""Preparing a text corpus for training: filter, deduplicate, redact, pack.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; all but
the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import near_duplicates, packing, personal_data, quality, repeated_passages
from eventide.llm.batches import stored
from eventide.llm.queries import vocabulary
from eventide.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.learn(docs, read_table(spark, data_dir, "labels"), F.lit(True))
    return quality.keep_good(docs, model)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occur earlier in the corpus out of the texts."""
    return _recounted(repeated_passages.remove_repeats(docs))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kind."""
    return _recounted(personal_data.redact(docs))


def _recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with the character count of the changed texts, if they carry one."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the documents out in training sequences."""
    return packing.pack_documents(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_near_duplicate),
    ("repeated passages", remove_repeated_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``, each to the stored result of the one before."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
