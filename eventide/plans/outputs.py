"""Jobs that write their results and return what a reader of the output sees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.calls import CALL_COLUMNS
from eventide.operators.tokens import word_counts
from eventide.plans.ingest import PARSED_FEED_CTE
from eventide.plans.text import TOKENS_CTE
from eventide.session import work_dir
from eventide.sinks import files, hash_store, jdbc, merge, topics
from eventide.sources import connector
from eventide.sources.csv_table import register_csv_table, write_csv
from eventide.sources.tables import read_table, table_path


def csv_call_table(spark: SparkSession, data_dir: str, name: str = "station_csv") -> DataFrame:
    """Write the calls as a headerless CSV, register it under ``name`` with the
    declared schema, print the schema and return the scan."""
    path = work_dir(spark, "csv-calls")
    write_csv(read_table(spark, data_dir, "call_log").select(*CALL_COLUMNS), path)
    table = register_csv_table(spark, path, name)
    table.printSchema()
    return table


def custom_source_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed calls read through the partitioned ``call_lines`` connector."""
    return connector.read_call_lines(spark, table_path(data_dir, "call_feed"))


def calls_to_hourly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each call as a text line into hourly arrival folders; read them back."""
    path = work_dir(spark, "hourly-calls")
    files.write_hourly_text(files.call_text_lines(read_table(spark, data_dir, "call_log")), path)
    return files.read_hourly_text(spark, path)


def calls_to_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows the JDBC sink appends to ``t_station_log`` (see :mod:`eventide.sinks.jdbc`)."""
    return jdbc.station_log_rows(read_table(spark, data_dir, "call_log"))


def words_to_kafka(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unkeyed token messages the topic sink publishes, by line and position."""
    msgs = topics.token_messages(read_table(spark, data_dir, "text_lines"))
    return msgs.select("seq", "pos", "value")


def word_counts_to_kafka(spark: SparkSession, data_dir: str, topic: str = "word-counts") -> DataFrame:
    """The latest keyed count message per word, as a reader of the topic keeps it."""
    counts = word_counts(read_table(spark, data_dir, "text_lines"))
    return topics.count_messages(counts, topic)


def word_counts_to_hash_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hash entries (``t_wc``) the hash-store sink converges to."""
    counts = word_counts(read_table(spark, data_dir, "text_lines"))
    return hash_store.hash_entries(counts)


def merge_station_totals(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Merge the calls into a daily totals table in arrival batches (split by
    ``seq`` range), re-applying the last batch to show that a rerun changes
    nothing, and return the table."""
    calls = read_table(spark, data_dir, "call_log").select("seq", "sid", "call_type", "call_time", "duration")
    bounds = calls.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
    target = work_dir(spark, "station-totals")
    if bounds["lo"] is None:
        return merge.daily_totals(calls).select("sid", "day", "calls", "success_seconds")
    lo, hi = bounds["lo"], bounds["hi"]
    step = (hi - lo) // batches + 1
    edges = [lo + i * step for i in range(batches)] + [hi + 1]
    for i in range(batches):
        part = calls.where((F.col("seq") >= edges[i]) & (F.col("seq") < edges[i + 1]))
        merge.merge_daily_totals(spark, part, target, f"seq-{edges[i]}-{edges[i + 1]}")
    last = calls.where((F.col("seq") >= edges[-2]) & (F.col("seq") < edges[-1]))
    merge.merge_daily_totals(spark, last, target, f"seq-{edges[-2]}-{edges[-1]}")
    return merge.read_totals(spark, target)


# ---------------------------------------------------------------------------
# SQL (DuckDB, tables as views under their names) stating what the jobs return.
# ---------------------------------------------------------------------------

# The calls' six columns under the CSV table's field names.
CSV_CALL_FIELDS_SQL = """
SELECT sid AS f1, call_out AS f2, call_in AS f3, call_type AS f4, call_time AS f5, duration AS f6 FROM call_log
"""

# Feed lines that parse, as typed calls.
VALID_FEED_CALLS_SQL = f"""WITH {PARSED_FEED_CTE}
SELECT seq, f1 AS sid, f2 AS call_out, f3 AS call_in, f4 AS call_type,
       CAST(f5 AS BIGINT) AS call_time, CAST(f6 AS BIGINT) AS duration
FROM v WHERE valid"""

# Each call as a comma-joined line in its UTC arrival-hour bucket.
HOURLY_CALL_LINES_SQL = """
SELECT strftime(make_timestamp(epoch_us(arrival_ts)), '%Y-%m-%d--%H') AS bucket,
       concat_ws(',', coalesce(sid, ''), coalesce(call_out, ''), coalesce(call_in, ''), coalesce(call_type, ''),
                 coalesce(CAST(call_time AS VARCHAR), ''), coalesce(CAST(duration AS VARCHAR), '')) AS line
FROM call_log
"""

# The six columns appended to the relational table.
STATION_LOG_ROWS_SQL = "SELECT sid, call_out, call_in, call_type, call_time, duration FROM call_log"

# One message per token.
TOKEN_MESSAGES_SQL = f"WITH {TOKENS_CTE} SELECT seq, pos, word AS value FROM tok"

# Latest count message per word.
WORD_COUNT_MESSAGES_SQL = f"""WITH {TOKENS_CTE}
SELECT 'word-counts' AS topic, word AS key, CAST(count(*) AS VARCHAR) AS value FROM tok GROUP BY word"""

# Hash entries of the word counts.
WORD_COUNT_HASH_SQL = f"""WITH {TOKENS_CTE}
SELECT 't_wc' AS hash, word AS field, CAST(count(*) AS VARCHAR) AS value FROM tok GROUP BY word"""

# Calls and successful seconds per station and UTC day.
STATION_DAY_TOTALS_SQL = """
SELECT sid, DATE '1970-01-01' + CAST(floor(call_time / 86400000.0) AS INTEGER) AS day, count(*) AS calls,
       CAST(coalesce(sum(CASE WHEN call_type = 'success' THEN duration END), 0) AS BIGINT) AS success_seconds
FROM call_log GROUP BY ALL
"""
