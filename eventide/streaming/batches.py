"""Results and state that streaming jobs keep per micro-batch.

Work that column functions can do on a whole micro-batch needs no processor per
key: a batch reads the rows that the one before carried over, adds its own, and
carries some on. Each try of a batch writes to a folder of its own, and the
last thing it leaves there is the largest event time so far. A batch that comes
again after a failure therefore changes nothing: readers and the next batch take
one finished try of each.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eventide.functions.timeutil import floor_to

_CLOCK = "clock="


def _hadoop(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path for its calls."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm_path


class BatchFolders:
    """Named outputs of every micro-batch under ``root``, and the clock after it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def write(self, batch_id: int, outputs: dict[str, DataFrame], clock: int | None = None,
              partition_by: dict[str, str] | None = None) -> None:
        """Write all outputs of a batch, then mark this try as finished at ``clock``."""
        path = f"{self.root}/batch={batch_id}/try={uuid.uuid4().hex}"
        for name, rows in outputs.items():
            writer = rows.write
            if partition_by and name in partition_by:
                writer = writer.partitionBy(partition_by[name])
            writer.parquet(f"{path}/{name}")
        filesystem, mark = _hadoop(self.spark, f"{path}/{_CLOCK}{'' if clock is None else clock}")
        filesystem.mkdirs(mark)

    def clock(self, batch_id: int) -> int | None:
        """The largest event time up to and with a finished batch; null before the first."""
        for mark in self._finished(batch_id).values():
            return int(value) if (value := mark.rpartition(_CLOCK)[2]) else None
        return None

    def path(self, name: str, batch_id: int) -> str:
        """The folder of a finished batch's output."""
        return next(f"{mark.rpartition('/')[0]}/{name}" for mark in self._finished(batch_id).values())

    def read(self, name: str, schema: StructType | str, batch_id: int | str = "*") -> DataFrame:
        """An output of one batch, or of all of them; empty where there is none."""
        paths = [f"{mark.rpartition('/')[0]}/{name}" for mark in self._finished(batch_id).values()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _finished(self, batch_id: int | str) -> dict[str, str]:
        """For each batch, the mark of one finished try."""
        filesystem, pattern = _hadoop(self.spark, f"{self.root}/batch={batch_id}/try=*/{_CLOCK}*")
        marks = [status.getPath().toString() for status in filesystem.globStatus(pattern) or []]
        return {mark.split("/")[-3]: mark for mark in sorted(marks, reverse=True)}

    def last(self) -> int | None:
        """The number of the last finished batch."""
        return max((int(batch.partition("=")[2]) for batch in self._finished("*")), default=None)


def latest(rows: DataFrame, time_col: str, before: int | None) -> int | None:
    """The largest event time of ``rows`` and of everything before them."""
    own = rows.agg(F.max(time_col)).first()[0]
    return max((t for t in (own, before) if t is not None), default=None)


def in_order(rows: DataFrame, order_col: str, batches: int) -> Column:
    """A part for :func:`start_replay`: ``batches`` equal ranges of a whole number that rises with arrival."""
    low, high = rows.agg(F.min(order_col), F.max(order_col)).first()
    return floor_to(F.col(order_col) - F.lit(low or 0), ((high or 0) - (low or 0)) // batches + 1)


def start_replay(recorded: DataFrame, part: Column, process: Callable[[DataFrame, int], None], root: str) -> StreamingQuery:
    """Stream recorded rows again, one micro-batch for each value of ``part``, in its order.

    The rows are laid out in a folder per part under ``root``, and a stream of
    small files, one to a micro-batch, sets the pace. ``process`` gets the rows
    and the number of each batch. Started again on the same ``root``, the stream
    goes on after the last batch that was finished.
    """
    spark, layout = recorded.sparkSession, BatchFolders(recorded.sparkSession, f"{root.rstrip('/')}/layout")
    laid_out = recorded.withColumn("part", part)
    if layout.last() is None:
        count = laid_out.select("part").distinct().count()
        layout.write(0, {"rows": laid_out, "ticks": spark.range(0, count, 1, max(1, count))}, partition_by={"rows": "part"})
    parts, ticks = layout.path("rows", 0), layout.path("ticks", 0)
    order = [row.part for row in spark.read.schema(laid_out.schema).parquet(parts).select("part").distinct().orderBy("part").collect()]

    def take(_: DataFrame, batch_id: int) -> None:
        if batch_id < len(order):
            process(spark.read.schema(recorded.schema).parquet(f"{parts}/part={order[batch_id]}"), batch_id)

    return (spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(ticks)
            .writeStream.foreachBatch(take).option("checkpointLocation", f"{root.rstrip('/')}/checkpoint")
            .trigger(availableNow=True).start())
