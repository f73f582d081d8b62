"""Hash-store sink: keep the latest count per word in one hash (``HSET``).

The client comes from a factory the caller supplies (for example a Redis
client for a host and database), created once per partition on the
executors; each partition's updates go out in one pipeline. Counts are
absolute, so replaying a micro-batch after a restart converges to the same
hash contents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

DEFAULT_HASH = "t_wc"


def hash_entries(counts: DataFrame, hash_name: str = DEFAULT_HASH) -> DataFrame:
    """``hash, field, value`` rows: the field is the word, the value its count as text."""
    return counts.select(F.lit(hash_name).alias("hash"), F.col("word").alias("field"),
                         F.col("count").cast("string").alias("value"))


def write_entries(entries: DataFrame, client_factory: Callable[[], object]) -> None:
    """Apply ``HSET hash field value`` for every row, one pipeline per partition.

    ``client_factory()`` must return an object with ``pipeline()``, whose result
    offers ``hset(name, key, value)`` and ``execute()``.
    """
    def write_partition(rows):
        client = client_factory()
        pipe = client.pipeline()
        for row in rows:
            pipe.hset(row["hash"], row["field"], row["value"])
        pipe.execute()

    entries.foreachPartition(write_partition)


def stream_counts(counts: DataFrame, client_factory: Callable[[], object], checkpoint: str,
                  hash_name: str = DEFAULT_HASH) -> StreamingQuery:
    """Upsert each micro-batch's updated counts (``update`` mode)."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_entries(hash_entries(batch, hash_name), client_factory)

    return (counts.writeStream.outputMode("update").foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint).start())
