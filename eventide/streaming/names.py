"""Subscriber names for a live call stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.enrich import replace_numbers_by_names


def start_named_calls(calls: DataFrame, read_directory: Callable[[], DataFrame],
                      write: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    """Replace listed numbers by names in all calls available, then stop.

    ``read_directory`` is called for every micro-batch, so names that were
    added since the last one are found. ``write`` gets each named batch with
    its id; after a failure a batch may come again under the same id.
    """
    def name_batch(batch: DataFrame, batch_id: int) -> None:
        write(replace_numbers_by_names(batch, read_directory()), batch_id)

    return (calls.writeStream.foreachBatch(name_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
