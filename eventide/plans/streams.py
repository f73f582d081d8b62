"""Streaming jobs over the recorded tables, run to completion.

Each job reads its table as a stream (the table's files are the replayable
source), processes everything available, stops, and is started once more on
the same checkpoint to show that a restart neither loses nor repeats input.
The returned DataFrame is what a reader of the job's output sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timeutil import MS_PER_HOUR, floor_to, timestamp_ms
from eventide.operators import trends
from eventide.plans.ingest import PARSED_FEED_CTE
from eventide.plans.text import WORD_COUNTS_SQL
from eventide.session import work_dir
from eventide.sources.tables import read_table, table_path
from eventide.streaming import checkpoints, ingest, lateness, word_count
from eventide.streaming.batches import BatchFolders, start_replay


def _word_count_runs(spark: SparkSession, data_dir: str, runs: int) -> tuple[str, str]:
    source = table_path(data_dir, "text_lines")
    root = work_dir(spark, "word-count")
    checkpoint, sink = f"{root}/checkpoint", f"{root}/updates"
    for _ in range(runs):
        word_count.run_to_end(word_count.start_word_count(spark, source, checkpoint, sink))
    return checkpoint, sink


def streaming_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts updated as lines stream in; the final counts."""
    _, sink = _word_count_runs(spark, data_dir, 1)
    return word_count.latest_counts(spark, sink)


def resumable_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over a stream stopped and restarted on the same checkpoint."""
    _, sink = _word_count_runs(spark, data_dir, 2)
    return word_count.latest_counts(spark, sink)


def snapshot_restore_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts resumed from a copied checkpoint (a snapshot of the state)."""
    checkpoint, sink = _word_count_runs(spark, data_dir, 1)
    copy = f"{checkpoint}-snapshot"
    checkpoints.copy_checkpoint(spark, checkpoint, copy)
    source = table_path(data_dir, "text_lines")
    word_count.run_to_end(word_count.start_word_count(spark, source, copy, sink))
    return word_count.latest_counts(spark, sink)


def snapshot_word_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Per word, the count held in a checkpoint's aggregate state."""
    state = checkpoints.read_state(spark, checkpoint)
    return state.selectExpr("key.word AS word", "value.count AS count")


def ingest_call_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw call lines into the hourly call table (bad lines quarantined)."""
    root = work_dir(spark, "line-ingest")
    table, quarantine = f"{root}/calls", f"{root}/quarantine"
    for _ in range(2):
        lines = ingest.feed_stream(spark, table_path(data_dir, "call_feed"))
        for q in ingest.start_line_ingest(lines, table, quarantine, f"{root}/checkpoints"):
            word_count.run_to_end(q)
    return ingest.read_call_table(spark, table)


def kafka_call_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume call lines of the recorded topic into a typed call table."""
    root = work_dir(spark, "topic-ingest")
    table, quarantine = f"{root}/calls", f"{root}/quarantine"
    for _ in range(2):
        records = ingest.topic_stream(spark, table_path(data_dir, "topic_records"))
        for q in ingest.start_topic_ingest(records, table, quarantine, f"{root}/checkpoints"):
            word_count.run_to_end(q)
    return spark.read.parquet(table).select("partition", "offset", "sid", "call_out", "call_in",
                                            "call_type", "call_time", "duration")


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words of each hour that rise most on a topic: its messages stream into a table of words."""
    root = work_dir(spark, "topic-words")
    for _ in range(2):
        records = ingest.topic_stream(spark, table_path(data_dir, "topic_records"))
        word_count.run_to_end(ingest.start_topic_words(records, f"{root}/words", f"{root}/checkpoint"))
    return trends.trending(ingest.read_topic_words(spark, f"{root}/words"))


def live_allowed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding call counts that fire again for late calls, and those that came too late.

    The recorded calls stream again, one micro-batch per hour of arrival, and the
    watermark moves once per micro-batch. Late calls have an output of their own
    and are the rows of kind ``late`` here.
    """
    calls = read_table(spark, data_dir, "call_log").select("seq", "sid", "call_time", "arrival_ts")
    root = work_dir(spark, "allowed-lateness")
    counted = BatchFolders(spark, f"{root}/counted")
    word_count.run_to_end(start_replay(calls, floor_to(timestamp_ms(F.col("arrival_ts")), MS_PER_HOUR),
                                       lambda rows, batch: lateness.count_batch(counted, rows, batch), root))
    late = lateness.late_rows(counted).withColumn("kind", F.lit("late"))
    return lateness.firings(counted).unionByName(late, allowMissingColumns=True)


# ---------------------------------------------------------------------------
# SQL (DuckDB, tables as views under their names) stating what the jobs return.
# ---------------------------------------------------------------------------

# Final word counts of the streamed lines.
STREAMED_WORD_COUNTS_SQL = WORD_COUNTS_SQL

# Valid feed lines with their UTC hour bucket.
INGESTED_CALLS_SQL = f"""WITH {PARSED_FEED_CTE}
SELECT seq, f1 AS sid, f2 AS call_out, f3 AS call_in, f4 AS call_type,
       CAST(f5 AS BIGINT) AS call_time, CAST(f6 AS BIGINT) AS duration,
       strftime(make_timestamp(CAST(f5 AS BIGINT) * 1000), '%Y-%m-%d--%H') AS hour
FROM v WHERE valid"""

# Window firings and late calls where the watermark moves once per hour of arrival.
HOURLY_LATENESS_SQL = """
WITH c AS (SELECT sid, seq, call_time, epoch_ms(arrival_ts) // 3600000 AS batch FROM call_log),
m AS (SELECT batch, max(max(call_time)) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm
      FROM c GROUP BY batch),
p AS (SELECT c.*, wm, call_time - ((call_time % 5000) + 5000) % 5000 - unnest([0, 5000]) AS s FROM c JOIN m USING (batch)),
k AS (SELECT *, CASE WHEN wm IS NULL OR wm < s + 9999 THEN 'on_time' WHEN wm < s + 14999 THEN 'refire' ELSE 'late' END AS kind
      FROM p),
n AS (SELECT *, count_if(kind = 'on_time') OVER (PARTITION BY sid, s) AS in_time,
             count_if(kind = 'refire') OVER (PARTITION BY sid, s ORDER BY seq) AS again FROM k)
SELECT sid, s AS window_start, s + 10000 AS window_end, kind, NULL AS seq, count(*) AS log_count
FROM n WHERE kind = 'on_time' GROUP BY ALL
UNION ALL SELECT sid, s, s + 10000, kind, seq, in_time + again FROM n WHERE kind = 'refire'
UNION ALL SELECT sid, NULL, NULL, 'late', seq, NULL FROM n GROUP BY sid, seq HAVING count_if(kind <> 'late') = 0
"""
