"""Whitening of embeddings: leading components with unit variance.

The components are fitted on each distinct vector once, so a vector with very
many copies does not turn them towards itself. Sums and the centred covariance
are added up in the tasks that hold the vectors; only matrices of the vectors'
own width reach Spark's driver, where their leading eigenvectors are found,
and the small projection is sent back to all tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.batches import stored
from eventide.llm.eigen import leading_pairs

# Components with a smaller share of the largest variance are rounding errors.
NO_VARIANCE = 1e-12


@dataclass
class Whitening:
    """``n`` vectors were fitted, with the exact ``sums``; ``projection`` has a column per component."""

    n: int
    sums: np.ndarray
    projection: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return x - self.sums / self.n


def whole_vectors(vectors: DataFrame, scale: int, vector_column: str) -> DataFrame:
    """Rows with a usable vector, its components x as whole numbers floor(``scale`` * x) in ``x``."""
    x = F.col(vector_column)
    usable = x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return vectors.where(usable).withColumn("x", F.transform(x, lambda v: F.floor(v.cast("double") * scale)))


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows; short ones are filled up with zeros."""
    inside = np.arange(width) < np.diff(column.offsets.to_numpy())[:, None]
    rows = np.zeros(inside.shape, np.int64)
    rows[inside] = column.flatten().to_numpy()
    return rows


def _summed(fit: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part`` over all batches of vectors: within each task first, then over the tasks."""
    def run(batches):
        total = 0
        for batch in batches:
            total = total + part(_matrix(batch.column("x"), width)).ravel()
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    rows = (fit.mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
            .orderBy("place").collect())
    return np.array([row.value for row in rows])


def learn(whole: DataFrame, components: int = 4) -> Whitening | None:
    """Fit up to ``components`` components on the distinct vectors of :func:`whole_vectors`.

    Components without variance are left out. None if there are no vectors.
    """
    fit = stored(whole.select("x").distinct(), "distinct-vectors")
    n, width = fit.agg(F.count("*"), F.max(F.size("x"))).first()
    if not n or not width:
        return None
    sums = _summed(fit, width, lambda x: x.sum(axis=0), "long")

    def products(x: np.ndarray, projection=None) -> np.ndarray:
        y = x - sums / n
        if projection is not None:
            y = y @ projection
        return y.T @ y

    covariance = _summed(fit, width, products, "double").reshape(width, width) / n
    values, vectors = leading_pairs(covariance, min(components, width))
    real = values > NO_VARIANCE * max(values[0], 0)
    projection = vectors[:, real] / np.sqrt(values[real])
    error = 0.0
    if real.any():
        white = _summed(fit, width, lambda x: products(x, projection), "double").reshape(real.sum(), -1) / n
        error = float(np.abs(white - np.eye(len(white))).max())
    return Whitening(n, sums, projection, values[real] / (np.trace(covariance) or 1), error)


def _deviations(model: Whitening, x: np.ndarray) -> pa.Array:
    """The sums of (n * x - sums)^2, exact; null where one does not fit a long."""
    rough = ((model.n * x.astype(float) - model.sums) ** 2).sum(axis=1)
    exact = ((model.n * x - model.sums) ** 2).sum(axis=1)  # wraps around, which the rough sum tells
    return pa.array(exact, pa.int64(), mask=rough >= 2.0 ** 63)


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256, id_column: str = "vec_id",
           vector_column: str = "embedding") -> DataFrame:
    """Every usable vector on the leading components, scaled to unit variance.

    One row per vector and ``component`` (from 1, by falling variance): the id,
    ``n`` (distinct vectors fitted), ``deviation`` (sum over the dimensions of
    (n * x - sum)^2, null where it does not fit a long), ``whitened``,
    ``explained`` (the component's share of the variance) and
    ``identity_error`` (largest difference between the covariance of the
    whitened vectors and the identity).

    Vectors that are null or hold null or non-finite components give no rows;
    vectors shorter than the longest one count as filled up with zeros. Rows
    that repeat an id or a vector, or have no id, each give their own rows. There
    are fewer components where the vectors vary in fewer directions, and none
    where all are equal.
    """
    whole = whole_vectors(vectors, scale, vector_column).select(F.col(id_column).alias("vec_id"), "x")
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    model = learn(whole, components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)

    def run(batches):
        kept = model.projection.shape[1]
        for batch in batches:
            x = _matrix(batch.column("x"), len(model.sums))
            each = np.repeat(np.arange(len(x)), kept)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(each)),
                 pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(each), model.n)), _deviations(model, x).take(pa.array(each)),
                 pa.array((model.centred(x) @ model.projection).ravel()), pa.array(np.tile(model.explained, len(x))),
                 pa.array(np.full(len(each), model.identity_error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return whole.mapInArrow(run, schema)
