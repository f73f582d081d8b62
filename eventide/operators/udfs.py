"""User functions on Spark's vectorized paths.

* :func:`map_values` - a Python function over whole Arrow arrays of some
  columns;
* :func:`map_with_resource` - a function with per-task setup and teardown
  (for example a connection) and access to the task's identity;
* :func:`aggregate_with_finisher` - a mergeable user aggregate
  (create / add / merge / finish). Each task folds its rows into one
  accumulator per key, only those accumulators are shuffled, and each key's
  partials are merged and finished; a key's rows are never gathered in one
  place, so a hot key costs one accumulator per task.

Prefer column functions and built-in aggregates where they can express the
logic: they stay in the JVM and in whole-stage code generation.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def map_values(fn: Callable[..., pa.Array], return_type: str, *cols: Column | str) -> Column:
    """A column computed from ``cols`` by ``fn``, one Arrow batch at a time.

    ``fn`` takes one Arrow array per column and returns an array of the same
    length, for example with :mod:`pyarrow.compute`. Nulls stay nulls and large
    integers stay exact.
    """
    @F.arrow_udf(return_type)
    def apply(*arrays: pa.Array) -> pa.Array:
        return fn(*arrays)

    return apply(*[F.col(c) if isinstance(c, str) else c for c in cols])


def map_with_resource(df: DataFrame, open_resource: Callable[[int, int], object],
                      map_batch: Callable[[object, pd.DataFrame], pd.DataFrame],
                      close_resource: Callable[[object], None], schema: str) -> DataFrame:
    """Apply ``map_batch(resource, batch)`` to every Arrow batch of each task.

    ``open_resource(partition_id, attempt)`` runs once per task before the
    first batch and ``close_resource`` once after the last, even on failure.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        resource = open_resource(ctx.partitionId(), ctx.attemptNumber())
        try:
            for batch in batches:
                yield map_batch(resource, batch)
        finally:
            close_resource(resource)

    return df.mapInPandas(run, schema)


def map_arrow_with_resource(df: DataFrame, open_resource: Callable[[int, int], object],
                            map_batch: Callable[[object, pa.RecordBatch], pa.RecordBatch],
                            close_resource: Callable[[object], None], schema: StructType | str) -> DataFrame:
    """:func:`map_with_resource` on Arrow batches, which keep nulls and large integers as they are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ctx = TaskContext.get()
        resource = open_resource(ctx.partitionId(), ctx.attemptNumber())
        try:
            for batch in batches:
                yield map_batch(resource, batch)
        finally:
            close_resource(resource)

    return df.mapInArrow(run, schema)


def aggregate_with_finisher(df: DataFrame, keys: Sequence[str], create: Callable[[], object],
                            add: Callable[[object, dict], object], merge: Callable[[object, object], object],
                            finish: Callable[[tuple, object], object], result_type: str,
                            out: str = "result") -> DataFrame:
    """Group by ``keys`` with a user aggregate; one row per key: keys and ``out``.

    ``add(acc, row)`` folds a row (a dict of its columns) into an accumulator,
    ``merge(a, b)`` combines two accumulators, ``finish(key, acc)`` turns the
    final accumulator into a value of ``result_type``. Accumulators must be
    picklable.
    """
    keys = list(keys)
    key_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name in keys)

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict = {}
        for batch in batches:
            for row in batch.to_dict("records"):
                k = tuple(row[c] for c in keys)
                accs[k] = add(accs[k] if k in accs else create(), row)
        if accs:
            frame = pd.DataFrame([list(k) for k in accs], columns=keys)
            frame["acc"] = [pickle.dumps(a) for a in accs.values()]
            yield frame

    def combine(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        acc = None
        for blob in group["acc"]:
            part = pickle.loads(blob)
            acc = part if acc is None else merge(acc, part)
        frame = pd.DataFrame([list(key)], columns=keys)
        frame[out] = [finish(tuple(key), acc)]
        return frame

    partial = df.mapInPandas(partials, f"{key_schema}, acc binary")
    return partial.groupBy(*keys).applyInPandas(combine, f"{key_schema}, {out} {result_type}")
