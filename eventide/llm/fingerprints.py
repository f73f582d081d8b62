"""Document fingerprints: bottom-k sketches of word-shingle hashes.

A fingerprint keeps the ``k`` smallest hashes of a text's distinct shingles.
Fingerprints of parts merge into the fingerprint of the whole, and two of them
estimate resemblance, containment and the number of distinct shingles. As text,
a fingerprint is the hexadecimal form of its sorted 48-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.batches import slices
from eventide.llm.words import shingle_set, word_hashes

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
# Hashes keep their upper 48 bits: 12 hexadecimal digits each.
_SPACE = 1 << 48
_DROP = np.uint64(16)
_DIGITS = 12


def sketch(text: str, size: int = SKETCH_SIZE, words: int = SHINGLE_WORDS) -> np.ndarray:
    """The smallest shingle hashes of a whole text, ascending."""
    return np.unique(shingle_set(word_hashes(text), words)[:size] >> _DROP)


def merge(a: np.ndarray, b: np.ndarray, size: int = SKETCH_SIZE) -> np.ndarray:
    """The sketch of the union of two shingle sets."""
    return np.union1d(a, b)[:size]


def distinct_shingles(a: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimated number of distinct shingles; exact below ``size``."""
    return float(len(a)) if len(a) < size else (size - 1) * _SPACE / float(a[-1])


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimated share of common shingles in all of both; 1 for two empty sets."""
    union = merge(a, b, size)
    if not len(union):
        return 1.0
    return len(np.intersect1d(np.intersect1d(a, b, True), union, True)) / len(union)


def containment(a: np.ndarray, b: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimated share of the first set that is also in the second; 1 if it is empty."""
    if not len(a):
        return 1.0
    union = distinct_shingles(merge(a, b, size), size)
    return min(1.0, resemblance(a, b, size) * union / distinct_shingles(a, size))


def to_text(a: np.ndarray) -> str:
    return a.astype(">u8").tobytes().hex() if not len(a) else "".join(
        h[-_DIGITS:] for h in _chunks(a.astype(">u8").tobytes().hex(), 16))


def from_text(fingerprint: str) -> np.ndarray:
    return np.array([int(h, 16) for h in _chunks(fingerprint, _DIGITS)], np.uint64)


def _chunks(text: str, size: int) -> Iterator[str]:
    return (text[k:k + size] for k in range(0, len(text), size))


def fingerprint_documents(docs: DataFrame, size: int = SKETCH_SIZE, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and estimated ``n_shingles`` of every document."""
    def run(batches):
        for batch in slices(batches):
            sketches = [sketch(t or "", size, words) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(to_text, sketches), pa.string()),
                 pa.array([distinct_shingles(s, size) for s in sketches], pa.float64())],
                ["doc_id", "fingerprint", "n_shingles"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint string, n_shingles double")


# Documents are compared with their successors in blocks of neighbouring ids.
# Of n documents, about this many times the square root of n start a block, so
# blocks and the list of their first ids, which every task gets, both stay small:
# at 50 billion documents, 7 MB of ids and 56,000 documents a block.
BLOCKS_PER_ROOT = 4


def with_successor_head(docs: DataFrame) -> DataFrame:
    """Blocks of documents in id order, each followed by the first of the next.

    Adds ``block`` and ``borrowed``: rows with ``borrowed`` repeat the document
    that follows the last one of their block. The document after the last of
    all is the first. Only one document per block is repeated. A hash picks the
    ids that start a block, so gaps between ids make no block larger.
    """
    spread = docs.agg(F.min("doc_id").alias("low"), F.count("doc_id").alias("n"), F.count("*").alias("rows")).first()
    every = max(1, round(sqrt(spread.n) / BLOCKS_PER_ROOT))
    starts_block = (F.col("doc_id") == F.lit(spread.low)) | (F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)
    heads = docs.where(starts_block).select("doc_id").distinct().toPandas()["doc_id"]
    bounds = np.sort(heads.to_numpy(np.int64))

    @F.pandas_udf("long")
    def blocks_before(doc_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, doc_id.to_numpy(np.int64), side="right"))

    # rows without an id come before all others, in block 0
    block = F.when(F.col("doc_id").isNull(), F.lit(0)).otherwise(blocks_before(F.coalesce("doc_id", F.lit(0)))).cast("long")
    rows = docs.select("doc_id", "text", block.alias("block"))
    first, last = int(spread.rows == spread.n), len(bounds)
    before = F.when(F.col("block") == first, F.lit(last)).otherwise(F.col("block") - 1).cast("long")
    borrowed = (docs.where(F.col("doc_id").isNull() | starts_block).select("doc_id", "text", block.alias("block"))
                .groupBy(before.alias("before")).agg(F.min(F.struct("doc_id", "text")).alias("row"))
                .select("row.doc_id", "row.text", F.col("before").alias("block"), F.lit(True).alias("borrowed")))
    return rows.withColumn("borrowed", F.lit(False)).unionByName(borrowed)


def compare_with_edited(docs: DataFrame, size: int = SKETCH_SIZE, words: int = SHINGLE_WORDS) -> DataFrame:
    """Fingerprints of documents, of edited copies, and how alike they are.

    The edited copy of a document has the last half of its characters (rounded
    down) replaced by as many from the start of the next document in id order,
    or by all of them if there are fewer; the first document follows the last.
    ``near_edited`` and ``near_next`` estimate the resemblance of the document
    to its edited copy and to the next document. Rows with the same id are
    ordered by text; rows without an id come first. Texts meet in one shuffle,
    by blocks of neighbouring ids.
    """
    def run(batches):
        current = None
        for batch in slices(batches):
            out = []
            for doc_id, text, block, borrowed in zip(*(c.to_pylist() for c in batch.columns)):
                text = text or ""
                following = (doc_id, text, block, sketch(text, size, words))
                if current and current[2] == block:
                    out.append(_compared(current, following, size, words))
                current = None if borrowed else following
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*out), _KINDS)], _COMPARED)

    rows = with_successor_head(docs)
    return (rows.repartition("block").sortWithinPartitions("block", "borrowed", "doc_id", "text")
            .select("doc_id", "text", "block", "borrowed")
            .mapInArrow(run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                             "edited_fingerprint string, near_edited double, near_next double"))


_COMPARED = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
_KINDS = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]


def _compared(row: tuple, following: tuple, size: int, words: int) -> tuple:
    doc_id, text, _, own = row
    half = len(text) // 2
    edited = text[:len(text) - half] + following[1][:half]
    changed = sketch(edited, size, words)
    return (doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), to_text(own), to_text(changed),
            resemblance(own, changed, size), resemblance(own, following[3], size))
