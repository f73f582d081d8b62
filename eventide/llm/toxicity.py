"""Toxicity classifier learnt from confirmed toxic documents and unlabelled text."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.batches import slices, stored, texts, with_field
from eventide.llm.labelled_samples import draw
from eventide.llm.unlabelled_learning import fit

# At most so many toxic documents, and as many unlabelled ones, are learnt from.
SAMPLE_DOCS = 10_000
# Words that the model may use, and how many standard errors each must stand out.
VOCABULARY = 400
SURE = 2.0

# ASCII characters other than letters and digits separate words.
_SPACED = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def words(text: str) -> list[bytes]:
    return text.lower().encode().translate(_SPACED).split()


def telling_words(sample: DataFrame, most: int = VOCABULARY) -> list[bytes]:
    """Words that stand out in the toxic documents, by how surely they do.

    Compares the share of toxic documents with a word to its share in
    unlabelled text, in standard errors; words of one toxic document are out.
    """
    def count(batches):
        found = {True: Counter(), False: Counter()}
        docs = Counter()
        for batch in slices(batches):
            for text, toxic in zip(texts(batch), batch.column("positive").to_pylist()):
                found[toxic].update(set(words(text)))
                docs[toxic] += 1
        found[True][b""], found[False][b""] = docs[True], docs[False]  # no word is empty
        every = list(found[True].keys() | found[False].keys())
        for start in range(0, len(every), 10_000):
            part = every[start:start + 10_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.binary()), pa.array([found[True][w] for w in part], pa.int64()),
                 pa.array([found[False][w] for w in part], pa.int64())], ["word", "toxic", "other"])

    counts = stored(sample.mapInArrow(count, "word binary, toxic long, other long").groupBy("word")
                    .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
                    .where("toxic > 1 or word = X''"), "toxic-words")
    total = counts.where("word = X''").first()
    if not total or not total.toxic or not total.other:
        return []
    p, u = F.col("toxic") / total.toxic, F.col("other") / total.other
    sure = (p - u) / F.sqrt(p * (1 - p) / total.toxic + (u + 1 / total.other) / total.other)
    best = counts.where("word <> X''").where(sure >= SURE).orderBy(F.desc(sure), "word").limit(most).collect()
    return [bytes(row.word) for row in best]


class ToxicityModel:
    """Scores a text by which of the telling words it holds."""

    def __init__(self, vocabulary: list[bytes], linear):
        self.positions = {word: k for k, word in enumerate(vocabulary)}
        self.linear = linear

    def features(self, batch: list[str]) -> np.ndarray:
        out = np.zeros((len(batch), len(self.positions)))
        for row, text in zip(out, batch):
            for word in self.positions.keys() & words(text):
                row[self.positions[word]] = 1
        return out

    def score(self, batch: list[str]) -> np.ndarray:
        return self.linear.score(self.features(batch))


def learn(docs: DataFrame, labels: DataFrame, learnable: Column, most: int = SAMPLE_DOCS) -> ToxicityModel:
    """Fit the classifier on at most ``most`` toxic and ``most`` unlabelled documents."""
    sample, share = draw(docs, labels, "toxic", learnable, most)
    sample = stored(sample, "toxicity-sample")
    model = ToxicityModel(telling_words(sample), None)

    def run(batches):
        for batch in slices(batches):
            present = [np.flatnonzero(row) for row in model.features(texts(batch))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("positive"), pa.array(present, pa.list_(pa.int64()))], ["positive", "present"])

    rows = sample.mapInArrow(run, "positive boolean, present array<long>").toPandas()
    features = np.zeros((len(rows), len(model.positions)))
    for row, present in zip(features, rows["present"]):
        row[np.asarray(present, int)] = 1
    toxic = rows["positive"].to_numpy(bool)
    model.linear = fit(features[toxic], features[~toxic], share, standardise=False)
    return model


def score_documents(docs: DataFrame, model: ToxicityModel, column: str = "toxicity_score") -> DataFrame:
    """All columns of ``docs`` and the score in ``column``: near 1 for a toxic text.

    Null and empty texts are scored as empty ones. A column of that name is replaced.
    """
    def run(batches):
        for batch in slices(batches):
            yield batch.append_column(column, pa.array(model.score(texts(batch))))

    kept = docs.drop(column)
    return kept.mapInArrow(run, with_field(kept, column, "double"))
