"""Streaming word counts that survive stops, restarts and snapshot restores.

Lines come from a replayable source (a folder of files, or the ``call_lines``
style connector), tokens are counted with a streaming aggregate in ``update``
mode, and every micro-batch's updated counts are appended, with the batch id,
to a Parquet folder. Counts are absolute, so a reader taking the latest value
per word sees exactly the counts of one uninterrupted run even if a batch is
written twice after a failure. Progress and aggregate state live in the
checkpoint folder; a query restarted on the same folder continues where the
last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.text import space_tokens
from eventide.sources.tables import SCHEMAS, stream_files


def line_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Text lines (``seq, line``) from Parquet files under ``path`` as a stream."""
    return stream_files(spark, path, SCHEMAS["text_lines"], files_per_trigger)


def stream_word_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Running count per word over a stream of lines (an updating aggregate)."""
    words = lines.select(F.explode(space_tokens(F.col(line_col))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def start_word_count(spark: SparkSession, source: str, checkpoint: str, sink: str,
                     once: bool = True, interval: str = "5 seconds",
                     files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the word count from ``source`` into ``sink`` with state at ``checkpoint``.

    ``once`` processes what is available and stops; otherwise the query runs
    on a ``interval`` trigger until stopped.
    """
    counts = stream_word_counts(line_stream(spark, source, files_per_trigger))

    def append_updates(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(sink)

    writer = (counts.writeStream.outputMode("update").foreachBatch(append_updates)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    return writer.start()


def latest_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The latest count per word written to ``sink``."""
    updates = spark.read.parquet(sink)
    return updates.groupBy("word").agg(F.max_by("count", "batch_id").alias("count"))


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` query has read all of its input, however long
    that takes; a query that fails raises its error."""
    query.awaitTermination()
