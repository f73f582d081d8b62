"""Helpers for the steps that run Python over Arrow batches inside tasks."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterable, Iterator
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from eventide.session import work_dir

# Rows handed to Python code at a time; bounds the memory of unpacked texts.
SLICE_ROWS = 256


# Costly objects that a Python worker keeps at once; no step needs more.
MOST_KEPT = 2

# Where the steps stored in this run lie.
_STORED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def slices(batches: Iterable[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in small consecutive pieces."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """A text column as Python strings, null as the empty text."""
    return [t or "" for t in batch.column(column).to_pylist()]


def kept_by_worker(name: str, make: Callable[[], Any]) -> Any:
    """An object that a Python worker keeps between its tasks.

    Functions of this package travel to the workers by value, so their module
    globals start afresh with every task; vocabularies and encoders are too
    costly for that and live in a small module of the worker process instead.
    Only the last :data:`MOST_KEPT` stay, as a worker may serve many jobs.
    """
    state = sys.modules.setdefault("eventide_worker_state", types.ModuleType("eventide_worker_state")).__dict__
    if name not in state:
        for old in [key for key in state if not key.startswith("__")][:1 - MOST_KEPT or None]:
            del state[old]
        state[name] = make()
    return state[name]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts the lineage, so a lost executor costs no recomputation of earlier
    steps, and lets several later steps read the rows. Spark deletes the
    shuffle files of finished steps once the JVM has collected their owners,
    which is asked for here: on a large corpus they are most of the disk used.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    spark.sparkContext._jvm.System.gc()
    step = spark.read.schema(df.schema).parquet(path)
    _STORED[step] = path
    return step


def discard(*steps: DataFrame) -> None:
    """Delete what :func:`stored` wrote for ``steps`` that nothing reads any more."""
    for step in steps:
        jvm = step.sparkSession.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(_STORED.pop(step))
        path.getFileSystem(step.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def with_field(df: DataFrame, name: str, kind: str) -> StructType:
    """The schema of ``df`` with one more column at the end."""
    return StructType(list(df.schema.fields)).add(name, kind)
