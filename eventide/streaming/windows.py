"""Windowed aggregates of live call streams with event-time watermarks.

Call times (epoch ms) become an event-time column, the watermark trails the
largest time seen by a delay, and windows are emitted in ``append`` mode once
the watermark passes their end; rows arriving for a closed window are
dropped. Outcome conditions are applied inside the aggregate (``count_if``,
conditional ``sum``) instead of as a filter, because rows removed by a filter
would not move the watermark; windows with no qualifying row are then
removed from the output. Spark treats a row as late against the watermark of
the previous micro-batch, so late-row dropping lags one batch behind the
watermark that closes windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.calls import is_success


def with_event_time(df: DataFrame, time_col: str = "call_time", unit: str = "ms",
                    delay: str = "3 seconds", out: str = "ts") -> DataFrame:
    """Add the event-time column ``out`` and a bounded-delay watermark on it.

    Use a delay of ``1 millisecond`` for input whose times never decrease.
    """
    to_ts = F.timestamp_millis if unit == "ms" else F.timestamp_seconds
    return df.withColumn(out, to_ts(F.col(time_col))).withWatermark(out, delay)


def _bounds(win: Column):
    return (F.unix_millis(win.start).alias("window_start"), F.unix_millis(win.end).alias("window_end"))


def stream_window_counts(calls: DataFrame, size: str, slide: str | None = None,
                         delay: str = "3 seconds") -> DataFrame:
    """Calls per station and event-time window, emitted when the window closes."""
    timed = with_event_time(calls, delay=delay)
    win = F.window("ts", size, slide) if slide else F.window("ts", size)
    agg = timed.groupBy("sid", win.alias("w")).agg(F.count(F.lit(1)).alias("log_count"))
    return agg.select("sid", *_bounds(F.col("w")), "log_count")


def stream_success_seconds(calls: DataFrame, size: str, slide: str | None = None,
                           delay: str = "3 seconds", out: str = "total") -> DataFrame:
    """Successful call seconds per station and window; windows without a success are left out."""
    timed = with_event_time(calls, delay=delay)
    win = F.window("ts", size, slide) if slide else F.window("ts", size)
    ok = is_success(F.col("call_type"))
    agg = timed.groupBy("sid", win.alias("w")).agg(
        F.count_if(ok).alias("__n"), F.sum(F.when(ok, F.col("duration"))).alias(out))
    return agg.where(F.col("__n") > 0).select("sid", *_bounds(F.col("w")), out)


def stream_longest_calls(calls: DataFrame, size: str = "10 seconds", slide: str = "5 seconds",
                         delay: str = "3 seconds") -> DataFrame:
    """Longest successful call per station and window (ties to the later arrival)."""
    timed = with_event_time(calls, delay=delay)
    ok = is_success(F.col("call_type")) & F.col("duration").isNotNull()
    payload = F.struct("call_time", "call_out", "call_in", "duration", "seq")
    rank = F.when(ok, F.struct("duration", "seq"))
    agg = timed.groupBy("sid", F.window("ts", size, slide).alias("w")).agg(
        F.count_if(ok).alias("__n"), F.max_by(payload, rank).alias("best"))
    return agg.where(F.col("__n") > 0).select(
        "sid", *_bounds(F.col("w")), "best.call_time", "best.call_out", "best.call_in", "best.duration",
        "best.seq")
