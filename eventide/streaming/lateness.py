"""Allowed lateness on a live call stream, with an output of its own for late rows.

The watermark moves once per micro-batch: it is the largest call time of all
earlier batches minus a delay. Each batch therefore counts its calls per window
with column functions, on top of the open windows that the batch before carried
over (:mod:`eventide.streaming.batches`). For a window with ``last =
window_end - 1``, a row is on time while the watermark is below ``last``; then,
for ``lateness_ms``, it makes the window fire again with its updated count; and
after that it has expired. Rows that expired in all of their windows are late.

Only windows that can still change are carried on, so the state does not grow
with the stream, and a busy station is counted within each task first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.timeutil import floor_to
from eventide.operators.windows import assign_windows
from eventide.streaming.batches import BatchFolders, latest

WINDOWS = ("sid string, window_start bigint, kind string, seq bigint, log_count bigint, "
           "on_time bigint, again bigint, fired boolean")
LATE = "sid string, seq bigint"
_ENTRY = "array<struct<kind:string,seq:bigint,log_count:bigint>>"


def _windows(calls: DataFrame, carried: DataFrame, watermark: Column, size: int, slide: int, lateness: int) -> DataFrame:
    """Windows that fire in a batch, and under the kind ``open`` those to carry on.

    The watermark alone decides whether all calls of a window are on time in
    this batch, make it fire again or have expired. Nearly all windows are on
    time, which takes a plain count, or expired, which takes none; only those of
    the few seconds between list their calls.
    """
    last = F.col("window_start") + size - 1
    on_time = watermark.isNull() | (watermark < last)
    expired = watermark.isNotNull() & (watermark >= last + lateness)
    counted = assign_windows(calls.select("sid", "seq", "call_time"), "call_time", size, slide)
    nothing = F.lit(None).cast("long")

    waiting = (carried.where(on_time).select("sid", "window_start", "on_time")
               .unionByName(counted.where(on_time).select("sid", "window_start", F.lit(1).alias("on_time")))
               .groupBy("sid", "window_start").agg(F.sum("on_time").alias("on_time"))
               .select("sid", "window_start", F.lit("open").alias("kind"), nothing.alias("seq"), nothing.alias("log_count"),
                       "on_time", F.lit(0).cast("long").alias("again"), F.lit(False).alias("fired")))
    closing = carried.where(expired & ~F.col("fired") & (F.col("on_time") > 0)).select(
        "sid", "window_start", F.lit("on_time").alias("kind"), nothing.alias("seq"), F.col("on_time").alias("log_count"),
        "on_time", "again", F.lit(True).alias("fired"))
    between = ~on_time & ~expired
    return waiting.unionByName(closing).unionByName(_firing_again(carried.where(between), counted.where(between)))


def _firing_again(carried: DataFrame, calls: DataFrame) -> DataFrame:
    """Windows past their end that still take late calls: each fires once, then once for every such call."""
    late = calls.select("sid", "window_start", F.lit(0).alias("on_time"), F.lit(0).alias("again"),
                        F.lit(False).alias("fired"), F.col("seq").alias("refire"))
    windows = (carried.select("sid", "window_start", "on_time", "again", "fired", F.lit(None).cast("long").alias("refire"))
               .unionByName(late).groupBy("sid", "window_start")
               .agg(F.sum("on_time").alias("on_time"), F.sum("again").alias("before"), F.max("fired").alias("fired"),
                    F.array_sort(F.collect_list("refire")).alias("refires")))

    def entry(kind: str, seq, count) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.lit(seq).cast("long").alias("seq"), F.lit(count).cast("long").alias("log_count"))

    first = F.when(~F.col("fired") & (F.col("on_time") > 0), F.array(entry("on_time", None, F.col("on_time"))))
    again = F.transform("refires", lambda seq, at: entry("refire", seq, F.col("on_time") + F.col("before") + at + 1))
    entries = F.concat(first.otherwise(F.array().cast(_ENTRY)), again, F.array(entry("open", None, None)))
    return windows.select("sid", "window_start", F.explode(entries).alias("e"), "on_time",
                          (F.col("before") + F.size("refires")).alias("again"), F.lit(True).alias("fired")).select(
        "sid", "window_start", "e.*", "on_time", "again", "fired")


def count_batch(folders: BatchFolders, calls: DataFrame, batch_id: int, delay_ms: int = 2000, lateness_ms: int = 5000,
                size_ms: int = 10_000, slide_ms: int = 5000) -> None:
    """Count one micro-batch of calls (``sid``, ``seq``, ``call_time``); for ``foreachBatch``."""
    clock = folders.clock(batch_id - 1)
    watermark = F.lit(None if clock is None else clock - delay_ms).cast("long")
    carried = folders.read("windows", WINDOWS, batch_id - 1).where("kind = 'open'")
    expires = floor_to(F.col("call_time"), slide_ms) + (size_ms - 1 + lateness_ms)
    folders.write(batch_id, {"windows": _windows(calls, carried, watermark, size_ms, slide_ms, lateness_ms),
                             "late": calls.where(watermark >= expires).select("sid", "seq")},
                  latest(calls, "call_time", clock))


def firings(folders: BatchFolders, size_ms: int = 10_000) -> DataFrame:
    """All windows that fired, those still open included, as at the end of the stream.

    ``sid, window_start, window_end, kind, seq, log_count``: one ``on_time`` row
    per window with its rows in time, and one ``refire`` row per later row.
    """
    fired = folders.read("windows", WINDOWS).where("kind <> 'open'")
    waiting = folders.read("windows", WINDOWS, folders.last() or 0).where("kind = 'open' and not fired and on_time > 0")
    rows = fired.unionByName(waiting.withColumn("kind", F.lit("on_time")).withColumn("log_count", F.col("on_time")))
    return rows.select("sid", "window_start", (F.col("window_start") + size_ms).alias("window_end"), "kind", "seq", "log_count")


def late_rows(folders: BatchFolders) -> DataFrame:
    """``sid, seq`` of the rows that came too late for all of their windows."""
    return folders.read("late", LATE)
