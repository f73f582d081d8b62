"""Relational sink: append calls to a six-column table over JDBC.

The connection URL, table and credentials come from the caller. Rows are
appended with no upsert; each task uses one connection and batched inserts.
A retried task may insert its rows again, as any plain insert would.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.calls import CALL_COLUMNS

DEFAULT_TABLE = "t_station_log"


def station_log_rows(calls: DataFrame) -> DataFrame:
    """The six columns written to the table, in table order."""
    return calls.select(*CALL_COLUMNS)


def append_calls(calls: DataFrame, url: str, table: str = DEFAULT_TABLE,
                 properties: Mapping[str, str] | None = None, batch_size: int = 1000) -> None:
    """Append the calls' six columns to ``table``."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    station_log_rows(calls).write.jdbc(url, table, mode="append", properties=props)


def stream_calls(calls: DataFrame, url: str, checkpoint: str, table: str = DEFAULT_TABLE,
                 properties: Mapping[str, str] | None = None) -> StreamingQuery:
    """Streaming form: each micro-batch is appended through ``foreachBatch``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append_calls(batch, url, table, properties)

    return (calls.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint).start())
