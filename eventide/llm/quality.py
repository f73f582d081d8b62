"""Quality classifier learnt from trusted good documents and unlabelled text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.batches import slices, texts, with_field
from eventide.llm.labelled_samples import draw
from eventide.llm.unlabelled_learning import LinearModel, fit
from eventide.llm.words import word_hashes

# At most so many trusted documents, and as many unlabelled ones, are learnt from.
SAMPLE_DOCS = 10_000

_CODES = np.arange(128)
_LETTER = ((_CODES | 32) >= 97) & ((_CODES | 32) <= 122)
_KINDS = np.stack([
    (_CODES >= 65) & (_CODES <= 90),                                       # capitals
    (_CODES >= 48) & (_CODES <= 57),                                       # digits
    np.isin(_CODES, [ord(c) for c in ".,;:'\"?-()"]),                      # marks of ordinary prose
    (_CODES > 32) & ~_LETTER & ~((_CODES >= 48) & (_CODES <= 57))
    & ~np.isin(_CODES, [ord(c) for c in ".,;:'\"?-()"]),                   # other symbols
    _CODES == 10,                                                          # line ends
]).astype(float)


def describe(text: str) -> np.ndarray:
    """Features of a whole text: kinds of characters, repetition and length."""
    data = np.frombuffer(text.encode(), np.uint8)
    words = word_hashes(text)
    count = max(len(words), 1)
    shares = _KINDS @ np.bincount(data, minlength=256)[:128] / max(len(data), 1)
    repeats = np.count_nonzero(words[1:] == words[:-1]) / count
    distinct = len(np.unique(words)) / count
    return np.concatenate([np.log(shares + 1e-3), [
        np.log(repeats + 1e-2), distinct, np.log(len(data) / count + 1), np.log1p(len(words))]])


FEATURES = len(_KINDS) + 4


def learn(docs: DataFrame, labels: DataFrame, learnable: Column, most: int = SAMPLE_DOCS) -> LinearModel:
    """Fit the classifier on at most ``most`` good and ``most`` unlabelled documents."""
    def run(batches):
        for batch in slices(batches):
            rows = [describe(t) for t in texts(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("positive"), pa.array(rows, pa.list_(pa.float64()))], ["positive", "features"])

    sample, share = draw(docs, labels, "quality", learnable, most)
    rows = sample.mapInArrow(run, "positive boolean, features array<double>").toPandas()
    features = np.array(rows["features"].tolist(), float).reshape(-1, FEATURES)
    good = rows["positive"].to_numpy(bool)
    return fit(features[good], features[~good], share)


def score_documents(docs: DataFrame, model: LinearModel, column: str = "quality_score") -> DataFrame:
    """All columns of ``docs`` and the score in ``column``: near 1 for a good text.

    Null and empty texts are scored as empty ones. A column of that name is replaced.
    """
    def run(batches):
        for batch in slices(batches):
            scores = model.score(np.array([describe(t) for t in texts(batch)]))
            yield batch.append_column(column, pa.array(scores))

    kept = docs.drop(column)
    return kept.mapInArrow(run, with_field(kept, column, "double"))


def keep_good(docs: DataFrame, model: LinearModel, threshold: float = 0.5) -> DataFrame:
    """The documents whose score reaches ``threshold``, with their own columns."""
    return score_documents(docs, model, "__score").where(F.col("__score") >= threshold).drop("__score")
