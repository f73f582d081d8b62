"""Ingest jobs: raw lines to typed calls, merged streams, topic reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.calls import CALL_COLUMNS
from eventide.operators import routing
from eventide.operators.parse import parse_calls, valid_calls
from eventide.sources import topics
from eventide.sources.tables import read_table


def parse_call_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line as a typed call with a ``valid`` flag."""
    return parse_calls(read_table(spark, data_dir, "call_feed"))


def union_call_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed calls from the call log and from the parsable feed lines, duplicates kept."""
    logged = read_table(spark, data_dir, "call_log").select(
        F.lit("call_log").alias("source"), "seq", *CALL_COLUMNS)
    fed = valid_calls(read_table(spark, data_dir, "call_feed")).select(
        F.lit("call_feed").alias("source"), "seq", *CALL_COLUMNS)
    return routing.union_streams([logged, fed])


def connect_pairs_and_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed pairs merged with text lines turned into ``(line, 0)`` pairs."""
    pairs = read_table(spark, data_dir, "pair_feed")
    lines = read_table(spark, data_dir, "text_lines")
    merged = routing.connect_streams(pairs, lines)
    return merged.select("source", "seq", "key", "value")


def stream_as_table(spark: SparkSession, data_dir: str, name: str = "station_log") -> DataFrame:
    """Register the calls under ``name`` and select them with an event-time column."""
    read_table(spark, data_dir, "call_log").createOrReplaceTempView(name)
    return spark.sql(
        f"SELECT seq, sid, call_out, call_in, call_type, call_time, duration, "
        f"timestamp_millis(call_time) AS ts FROM {name}")


def kafka_read_values(spark: SparkSession, data_dir: str, topic: str = "words") -> DataFrame:
    """Values of one topic's records as UTF-8 text, each record once."""
    return topics.topic_values(read_table(spark, data_dir, "topic_records"), topic)


def kafka_read_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and values of all records as text; a missing side becomes ``null``."""
    return topics.topic_pairs(read_table(spark, data_dir, "topic_records"))


def topic_word_count(spark: SparkSession, data_dir: str, topic: str = "words") -> DataFrame:
    """Count the words of a topic where each message is one word."""
    return topics.topic_word_counts(read_table(spark, data_dir, "topic_records"), topic)


# ---------------------------------------------------------------------------
# SQL (DuckDB, tables as views under their names) stating what the jobs return.
# ---------------------------------------------------------------------------

PARSED_FEED_CTE = r"""f AS (SELECT seq, string_split(line, ',') AS parts FROM call_feed),
g AS (SELECT seq, len(parts) AS n,
             regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
             regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2,
             regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3,
             regexp_replace(parts[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f4,
             regexp_replace(parts[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f5,
             regexp_replace(parts[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f6
      FROM f),
v AS (SELECT *, coalesce(n >= 6 AND regexp_full_match(f5, '[+-]?[0-9]+') AND regexp_full_match(f6, '[+-]?[0-9]+')
                         AND TRY_CAST(f5 AS BIGINT) IS NOT NULL AND TRY_CAST(f6 AS BIGINT) IS NOT NULL, false) AS valid
      FROM g)"""

# Every feed line parsed, with a validity flag.
PARSED_CALL_LINES_SQL = f"""WITH {PARSED_FEED_CTE}
SELECT seq, valid,
       CASE WHEN valid THEN f1 END AS sid, CASE WHEN valid THEN f2 END AS call_out,
       CASE WHEN valid THEN f3 END AS call_in, CASE WHEN valid THEN f4 END AS call_type,
       CASE WHEN valid THEN CAST(f5 AS BIGINT) END AS call_time,
       CASE WHEN valid THEN CAST(f6 AS BIGINT) END AS duration
FROM v"""

# Logged calls plus parsable feed lines, duplicates kept.
MERGED_CALL_SOURCES_SQL = f"""WITH {PARSED_FEED_CTE}
SELECT 'call_log' AS source, seq, sid, call_out, call_in, call_type, call_time, duration FROM call_log
UNION ALL
SELECT 'call_feed' AS source, seq, f1, f2, f3, f4, CAST(f5 AS BIGINT), CAST(f6 AS BIGINT) FROM v WHERE valid"""

# Pairs plus lines as (line, 0) pairs.
PAIRS_AND_LINES_SQL = """
SELECT 'pairs' AS source, seq, key, value FROM pair_feed
UNION ALL
SELECT 'strings' AS source, seq, line AS key, 0 AS value FROM text_lines
"""

# The calls with an event-time timestamp column.
CALLS_WITH_EVENT_TIME_SQL = """
SELECT seq, sid, call_out, call_in, call_type, call_time, duration, make_timestamp(call_time * 1000) AS ts
FROM call_log
"""
