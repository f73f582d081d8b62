"""Jobs joining calls to the phone directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import enrich
from eventide.operators.enrich import replace_numbers_by_names
from eventide.session import work_dir
from eventide.sources.tables import read_table, stream_table
from eventide.streaming.batches import BatchFolders
from eventide.streaming.names import start_named_calls
from eventide.streaming.word_count import run_to_end


def lookup_caller_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful calls with listed numbers replaced by subscriber names.

    The calls are streamed, and every micro-batch reads the directory afresh.
    """
    root = work_dir(spark, "named-calls")
    named = BatchFolders(spark, f"{root}/calls")
    calls = stream_table(spark, data_dir, "call_log")
    run_to_end(start_named_calls(calls, lambda: read_table(spark, data_dir, "phone_book"),
                                 lambda rows, batch_id: named.write(batch_id, {"named": rows}), f"{root}/checkpoint"))
    return named.read("named", replace_numbers_by_names(calls, read_table(spark, data_dir, "phone_book")).schema)


def enriched_call_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful calls with caller and callee names and UTC start and end text."""
    calls = read_table(spark, data_dir, "call_log")
    return enrich.call_detail(calls, read_table(spark, data_dir, "phone_book"))


_DIRECTORY = "d AS (SELECT phone_number, min(name) AS name FROM phone_book GROUP BY phone_number)"

# Successful calls with listed numbers replaced by directory names.
NAMES_FOR_NUMBERS_SQL = f"""
WITH {_DIRECTORY}
SELECT c.seq, c.sid,
       CASE WHEN d1.phone_number IS NOT NULL THEN d1.name ELSE c.call_out END AS call_out,
       CASE WHEN d2.phone_number IS NOT NULL THEN d2.name ELSE c.call_in END AS call_in,
       c.call_type, c.call_time, c.duration
FROM call_log c LEFT JOIN d d1 ON c.call_out = d1.phone_number LEFT JOIN d d2 ON c.call_in = d2.phone_number
WHERE c.call_type = 'success'
"""

# Successful calls with both names and UTC start and end text.
CALL_DETAIL_SQL = f"""
WITH {_DIRECTORY}
SELECT c.seq, c.sid, c.call_out, d1.name AS caller_name, c.call_in, d2.name AS callee_name,
       strftime(make_timestamp(c.call_time * 1000), '%Y-%m-%d %H:%M:%S') AS start_time,
       strftime(make_timestamp((c.call_time + c.duration * 1000) * 1000), '%Y-%m-%d %H:%M:%S') AS end_time,
       c.duration
FROM call_log c LEFT JOIN d d1 ON c.call_out = d1.phone_number LEFT JOIN d d2 ON c.call_in = d2.phone_number
WHERE c.call_type = 'success'
"""
