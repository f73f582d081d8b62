"""Late data on event-time windows, decided by a replayed watermark.

For each (row, window) with ``last = window_end - 1`` and ``wm`` the
watermark in force when the row arrived:

* on time  - ``wm`` is null or ``wm < last``: counted in the window's firing;
* refire   - ``last <= wm < last + lateness``: counted, and the window fires
             again at once with its updated count;
* expired  - otherwise: not counted in this window.

A row whose windows have all expired goes to the late output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.timeutil import floor_to
from eventide.operators.watermark import with_watermark_column
from eventide.operators.windows import assign_windows


def counted_rows(calls: DataFrame, delay_ms: int, size_ms: int, slide_ms: int,
                 time_col: str = "call_time", order_col: str = "seq") -> DataFrame:
    """(row, window) pairs whose window was still open when the row arrived.

    ``calls`` must hold every arriving row (all keys and outcomes), because
    each of them advances the watermark; filter on outcome afterwards.
    """
    marked = with_watermark_column(calls, delay_ms, time_col, order_col, "wm")
    pairs = assign_windows(marked, time_col, size_ms, slide_ms)
    open_ = F.col("wm").isNull() | (F.col("wm") < F.col("window_end") - F.lit(1))
    return pairs.where(open_).drop("wm")


def classify_lateness(calls: DataFrame, delay_ms: int = 2000, lateness_ms: int = 5000,
                      size_ms: int = 10_000, slide_ms: int = 5000, time_col: str = "call_time",
                      order_col: str = "seq") -> DataFrame:
    """Every (row, window) pair with its ``kind``: on_time, refire or expired."""
    marked = with_watermark_column(calls, delay_ms, time_col, order_col, "wm")
    pairs = assign_windows(marked, time_col, size_ms, slide_ms)
    last = F.col("window_end") - F.lit(1)
    kind = (F.when(F.col("wm").isNull() | (F.col("wm") < last), F.lit("on_time"))
            .when(F.col("wm") < last + F.lit(lateness_ms), F.lit("refire"))
            .otherwise(F.lit("expired")))
    return pairs.withColumn("kind", kind)


def lateness_firings(calls: DataFrame, keys=("sid",), delay_ms: int = 2000,
                     lateness_ms: int = 5000, size_ms: int = 10_000,
                     slide_ms: int = 5000) -> DataFrame:
    """Window firings with allowed lateness.

    Per key and window: one ``on_time`` row with the on-time count (when there
    is one), and one ``refire`` row per late-but-allowed row, carrying that
    row's ``seq`` and the cumulative count up to it. One aggregate per window
    counts the on-time rows (combined map-side) and gathers only the arrival
    positions of refiring rows, from which the firings are expanded; the
    watermark is computed once.
    """
    keys = list(keys)
    pairs = classify_lateness(calls.select(*keys, "seq", "call_time"), delay_ms, lateness_ms,
                              size_ms, slide_ms).where(F.col("kind") != "expired")
    win = [*keys, "window_start", "window_end"]
    agg = pairs.groupBy(*win).agg(
        F.count_if(F.col("kind") == "on_time").alias("on_time_count"),
        F.collect_list(F.when(F.col("kind") == "refire", F.col("seq"))).alias("refires"))
    firing = "struct<kind:string,seq:bigint,log_count:bigint>"
    on_time = F.when(F.col("on_time_count") > 0, F.array(F.struct(
        F.lit("on_time").alias("kind"), F.lit(None).cast("bigint").alias("seq"),
        F.col("on_time_count").alias("log_count")))).otherwise(F.array().cast(f"array<{firing}>"))
    refire = F.transform(F.array_sort("refires"), lambda s, i: F.struct(
        F.lit("refire").alias("kind"), s.alias("seq"),
        (F.col("on_time_count") + i + 1).cast("bigint").alias("log_count")))
    out = agg.select(*win, F.explode(F.concat(on_time, refire)).alias("f"))
    return out.select(*win, "f.kind", "f.seq", "f.log_count")


def late_rows(calls: DataFrame, delay_ms: int = 2000, lateness_ms: int = 5000,
              size_ms: int = 10_000, slide_ms: int = 5000, time_col: str = "call_time",
              order_col: str = "seq") -> DataFrame:
    """Rows that every one of their windows rejects (the late side output).

    The last window of a row starts at ``floor(time / slide) * slide``; when
    even that one has expired, all have.
    """
    marked = with_watermark_column(calls, delay_ms, time_col, order_col, "wm")
    last_end = floor_to(F.col(time_col), slide_ms) + F.lit(size_ms)
    late = F.col("wm") >= last_end - F.lit(1) + F.lit(lateness_ms)
    return marked.where(late).drop("wm")
