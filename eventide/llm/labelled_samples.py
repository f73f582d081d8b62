"""Bounded training samples of documents, and folds that stay held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """A fixed fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def draw(docs: DataFrame, labels: DataFrame, label: str, learnable: Column, most: int) -> tuple[DataFrame, float]:
    """Texts to learn from, and the share of positives.

    Gives ``text`` and ``positive`` for at most ``most`` documents labelled 1
    and for at most ``most`` documents of any kind, which stand for unlabelled
    text. Both are the first by a hash of their id, so a run repeats, and only
    rows where ``learnable`` holds take part. The share of positives is counted
    over all learnable labels.
    """
    known = labels.where(learnable & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    share = known.agg(F.avg((F.col(label) == 1).cast("double"))).first()[0]
    order = F.xxhash64("doc_id")
    trusted = (known.where(F.col(label) == 1).select("doc_id").distinct().orderBy(order).limit(most)
               .withColumn("positive", F.lit(True)))
    anything = (docs.where(learnable & F.col("doc_id").isNotNull()).select("doc_id").orderBy(order).limit(most)
                .withColumn("positive", F.lit(False)))
    chosen = trusted.unionByName(anything)  # at most 2 * most short rows
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").drop("doc_id"), share or 0.0
