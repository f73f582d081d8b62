"""Windowed call jobs: longest call, window counts and sums, failure-rate monitor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.calls import is_success
from eventide.operators import windows as W
from eventide.operators.lateness import counted_rows
from eventide.sources.tables import read_table


def longest_call(spark: SparkSession, data_dir: str, size_ms: int = 10_000,
                 slide_ms: int = 5_000) -> DataFrame:
    """Longest successful call per station in sliding event-time windows."""
    calls = read_table(spark, data_dir, "call_log")
    return W.longest_per_window(calls, size_ms, slide_ms)


def longest_call_out_of_order(spark: SparkSession, data_dir: str, delay_ms: int = 3000,
                              size_ms: int = 10_000, slide_ms: int = 5_000) -> DataFrame:
    """Longest successful call per station and window, ignoring rows that
    arrived after their window had closed under a bounded-delay watermark.
    The watermark is advanced by every row, whatever its outcome."""
    calls = read_table(spark, data_dir, "call_log").select(
        "seq", "sid", "call_out", "call_in", "call_type", "call_time", "duration")
    counted = counted_rows(calls, delay_ms, size_ms, slide_ms)
    ok = counted.where(is_success(F.col("call_type")) & F.col("duration").isNotNull())
    payload = F.struct("call_time", "call_out", "call_in", "duration", "seq")
    best = (ok.groupBy("sid", "window_start", "window_end")
            .agg(F.max_by(payload, F.struct("duration", "seq")).alias("best")))
    return best.select("sid", "window_start", "window_end", "best.call_time", "best.call_out",
                       "best.call_in", "best.duration", "best.seq")


def _watermarked_count(spark, data_dir, size_ms, slide_ms, delay_ms):
    calls = read_table(spark, data_dir, "call_log").select("seq", "sid", "call_time")
    counted = counted_rows(calls, delay_ms, size_ms, slide_ms)
    return (counted.groupBy("sid", "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("log_count")))


def tumbling_call_count(spark: SparkSession, data_dir: str, size_ms: int = 5000,
                        delay_ms: int = 3000) -> DataFrame:
    """Calls per station per tumbling event-time window, late rows dropped."""
    return _watermarked_count(spark, data_dir, size_ms, size_ms, delay_ms)


def sliding_call_count(spark: SparkSession, data_dir: str, size_ms: int = 10_000,
                       slide_ms: int = 5000, delay_ms: int = 3000) -> DataFrame:
    """Calls per station per sliding event-time window, late rows dropped."""
    return _watermarked_count(spark, data_dir, size_ms, slide_ms, delay_ms)


def _watermarked_success_sum(spark, data_dir, size_ms, slide_ms, delay_ms, out):
    calls = read_table(spark, data_dir, "call_log").select(
        "seq", "sid", "call_type", "call_time", "duration")
    counted = counted_rows(calls, delay_ms, size_ms, slide_ms)
    ok = counted.where(is_success(F.col("call_type")))
    return ok.groupBy("sid", "window_start", "window_end").agg(F.sum("duration").alias(out))


def tumbling_success_duration(spark: SparkSession, data_dir: str, size_ms: int = 5000,
                              delay_ms: int = 3000) -> DataFrame:
    """Successful call seconds per station per tumbling window (as ``sd``)."""
    return _watermarked_success_sum(spark, data_dir, size_ms, size_ms, delay_ms, "sd")


def sliding_success_duration(spark: SparkSession, data_dir: str, size_ms: int = 10_000,
                             slide_ms: int = 5000, delay_ms: int = 3000) -> DataFrame:
    """Successful call seconds per station per sliding window (as ``total``)."""
    return _watermarked_success_sum(spark, data_dir, size_ms, slide_ms, delay_ms, "total")


def station_failure_rate_sliding(spark: SparkSession, data_dir: str, size_ms: int = 3_600_000,
                                 slide_ms: int = 900_000) -> DataFrame:
    """Share of failed calls per station in sliding one-hour windows."""
    calls = read_table(spark, data_dir, "call_log").select("sid", "call_type", "call_time")
    fail = F.coalesce(F.col("call_type") == F.lit("fail"), F.lit(False))
    w = W.assign_windows(calls.withColumn("is_fail", fail), "call_time", size_ms, slide_ms)
    agg = (w.groupBy("sid", "window_start", "window_end")
           .agg(F.count(F.lit(1)).alias("calls"), F.count_if("is_fail").alias("failures")))
    return agg.withColumn("fail_ratio", F.col("failures") / F.col("calls"))


def arrival_tumbling_count(spark: SparkSession, data_dir: str, size: str = "5 seconds") -> DataFrame:
    """Calls per station per tumbling window of arrival time."""
    calls = read_table(spark, data_dir, "call_log").select("sid", "arrival_ts")
    return W.arrival_window_counts(calls, ["sid"], "arrival_ts", size)


def arrival_sliding_count(spark: SparkSession, data_dir: str, size: str = "10 seconds",
                          slide: str = "5 seconds") -> DataFrame:
    """Calls per station per sliding window of arrival time."""
    calls = read_table(spark, data_dir, "call_log").select("sid", "arrival_ts")
    return W.arrival_window_counts(calls, ["sid"], "arrival_ts", size, slide)


# ---------------------------------------------------------------------------
# SQL (DuckDB, tables as views under their names) stating what each
# job above returns; the tests compare the jobs with these.
# ---------------------------------------------------------------------------

# Longest successful call per station in 10 s windows every 5 s.
LONGEST_SUCCESS_PER_WINDOW_SQL = """
WITH ok AS (SELECT * FROM call_log WHERE call_type = 'success' AND duration IS NOT NULL),
w AS (SELECT sid, call_time, call_out, call_in, duration, seq,
             call_time - ((call_time % 5000) + 5000) % 5000 - k * 5000 AS window_start
      FROM ok, (VALUES (0), (1)) AS t(k))
SELECT sid, window_start, window_start + 10000 AS window_end, call_time, call_out, call_in, duration, seq
FROM w
QUALIFY row_number() OVER (PARTITION BY sid, window_start ORDER BY duration DESC, seq DESC) = 1
"""

# The same, counting a row in a window only while the 3 s watermark is below its end.
LONGEST_SUCCESS_ON_TIME_SQL = """
WITH m AS (SELECT *, max(call_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS wm
           FROM call_log),
w AS (SELECT sid, call_type, call_time, call_out, call_in, duration, seq, wm,
             call_time - ((call_time % 5000) + 5000) % 5000 - k * 5000 AS window_start
      FROM m, (VALUES (0), (1)) AS t(k)),
ok AS (SELECT * FROM w WHERE call_type = 'success' AND duration IS NOT NULL
       AND (wm IS NULL OR wm < window_start + 10000 - 1))
SELECT sid, window_start, window_start + 10000 AS window_end, call_time, call_out, call_in, duration, seq
FROM ok
QUALIFY row_number() OVER (PARTITION BY sid, window_start ORDER BY duration DESC, seq DESC) = 1
"""

_WM3 = """m AS (SELECT *, max(call_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS wm
           FROM call_log)"""

# Calls per station per 5 s window, rows behind a 3 s watermark dropped.
TUMBLING_COUNT_ON_TIME_SQL = f"""
WITH {_WM3},
w AS (SELECT sid, wm, call_time - ((call_time % 5000) + 5000) % 5000 AS window_start FROM m)
SELECT sid, window_start, window_start + 5000 AS window_end, count(*) AS log_count
FROM w WHERE wm IS NULL OR wm < window_start + 5000 - 1
GROUP BY sid, window_start
"""

# Calls per station per 10 s window every 5 s, rows behind a 3 s watermark dropped.
SLIDING_COUNT_ON_TIME_SQL = f"""
WITH {_WM3},
w AS (SELECT sid, wm, call_time - ((call_time % 5000) + 5000) % 5000 - k * 5000 AS window_start
      FROM m, (VALUES (0), (1)) AS t(k))
SELECT sid, window_start, window_start + 10000 AS window_end, count(*) AS log_count
FROM w WHERE wm IS NULL OR wm < window_start + 10000 - 1
GROUP BY sid, window_start
"""

# Successful seconds per station per 5 s window, 3 s watermark.
TUMBLING_SUCCESS_SECONDS_SQL = f"""
WITH {_WM3},
w AS (SELECT sid, call_type, duration, wm, call_time - ((call_time % 5000) + 5000) % 5000 AS window_start FROM m)
SELECT sid, window_start, window_start + 5000 AS window_end, CAST(sum(duration) AS BIGINT) AS sd
FROM w WHERE call_type = 'success' AND (wm IS NULL OR wm < window_start + 5000 - 1)
GROUP BY sid, window_start
"""

# Successful seconds per station per 10 s window every 5 s, 3 s watermark.
SLIDING_SUCCESS_SECONDS_SQL = f"""
WITH {_WM3},
w AS (SELECT sid, call_type, duration, wm,
             call_time - ((call_time % 5000) + 5000) % 5000 - k * 5000 AS window_start
      FROM m, (VALUES (0), (1)) AS t(k))
SELECT sid, window_start, window_start + 10000 AS window_end, CAST(sum(duration) AS BIGINT) AS total
FROM w WHERE call_type = 'success' AND (wm IS NULL OR wm < window_start + 10000 - 1)
GROUP BY sid, window_start
"""

# Failure share per station in one-hour windows every 15 minutes.
FAILURE_SHARE_SLIDING_SQL = """
WITH w AS (SELECT sid, call_type,
                  call_time - ((call_time % 900000) + 900000) % 900000 - k * 900000 AS window_start
           FROM call_log, (VALUES (0), (1), (2), (3)) AS t(k))
SELECT sid, window_start, window_start + 3600000 AS window_end, count(*) AS calls,
       count_if(coalesce(call_type = 'fail', false)) AS failures,
       count_if(coalesce(call_type = 'fail', false)) / count(*) AS fail_ratio
FROM w GROUP BY sid, window_start
"""

# Calls per station per 5 s of arrival time.
ARRIVAL_TUMBLING_COUNT_SQL = """
WITH w AS (SELECT sid, epoch_us(arrival_ts) - ((epoch_us(arrival_ts) % 5000000) + 5000000) % 5000000 AS s
           FROM call_log)
SELECT sid, make_timestamp(s) AS window_start, make_timestamp(s + 5000000) AS window_end, count(*) AS calls
FROM w GROUP BY sid, s
"""

# Calls per station in 10 s of arrival time, every 5 s.
ARRIVAL_SLIDING_COUNT_SQL = """
WITH w AS (SELECT sid, epoch_us(arrival_ts) - ((epoch_us(arrival_ts) % 5000000) + 5000000) % 5000000
                  - k * 5000000 AS s
           FROM call_log, (VALUES (0), (1)) AS t(k))
SELECT sid, make_timestamp(s) AS window_start, make_timestamp(s + 10000000) AS window_end, count(*) AS calls
FROM w GROUP BY sid, s
"""
