"""Event-time and arrival-time windows.

Event times are epoch milliseconds (bigint). Windows are epoch-aligned and
half-open ``[window_start, window_end)``; a sliding window of ``size`` every
``slide`` gives each row ``size / slide`` windows. Empty windows are never
produced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.calls import is_success
from eventide.functions.timeutil import floor_to


def window_starts(time: Column, size: int, slide: int | None = None) -> Column:
    """Array of the starts of all windows containing ``time``."""
    slide = slide or size
    if slide <= 0 or size <= 0 or slide > size:
        raise ValueError("need 0 < slide <= size")
    last = floor_to(time, slide)
    steps = ((F.lit(size - 1) - F.pmod(time, F.lit(slide))) / F.lit(slide)).cast("bigint")
    first = last - steps * F.lit(slide)
    return F.sequence(first, last, F.lit(slide).cast("bigint"))


def assign_windows(df: DataFrame, time_col: str, size: int, slide: int | None = None) -> DataFrame:
    """One row per (row, window) with ``window_start`` and ``window_end``."""
    out = df.withColumn("window_start", F.explode(window_starts(F.col(time_col), size, slide)))
    return out.withColumn("window_end", F.col("window_start") + F.lit(size))


def window_counts(df: DataFrame, keys: Sequence[str], time_col: str, size: int,
                  slide: int | None = None, out: str = "log_count") -> DataFrame:
    """Rows per key and event-time window."""
    w = assign_windows(df.select(*keys, time_col), time_col, size, slide)
    return w.groupBy(*keys, "window_start", "window_end").agg(F.count(F.lit(1)).alias(out))


def window_sums(df: DataFrame, keys: Sequence[str], time_col: str, value: str, size: int,
                slide: int | None = None, out: str = "total") -> DataFrame:
    """Sum of ``value`` per key and window (nulls skipped, null if all null)."""
    w = assign_windows(df.select(*keys, time_col, value), time_col, size, slide)
    return w.groupBy(*keys, "window_start", "window_end").agg(F.sum(value).alias(out))


def longest_per_window(calls: DataFrame, size: int = 10_000, slide: int = 5_000,
                       keys: Sequence[str] = ("sid",)) -> DataFrame:
    """Longest successful call per key and window; a tie goes to the later arrival.

    Only rows whose ``call_type`` is exactly ``success`` and whose duration is
    known take part. ``max_by`` over ``(duration, seq)`` is a mergeable
    aggregate, so each task combines its rows before the shuffle.
    """
    keys = list(keys)
    ok = calls.where(is_success(F.col("call_type")) & F.col("duration").isNotNull())
    return winners_per_window(ok, size, slide, keys)


def winners_per_window(rows: DataFrame, size: int, slide: int, keys: Sequence[str]) -> DataFrame:
    """Per key and window, the row with the largest (duration, seq)."""
    keys = list(keys)
    w = assign_windows(rows.select(*keys, "call_time", "call_out", "call_in", "duration", "seq"),
                       "call_time", size, slide)
    payload = F.struct("call_time", "call_out", "call_in", "duration", "seq")
    best = (w.groupBy(*keys, "window_start", "window_end")
            .agg(F.max_by(payload, F.struct("duration", "seq")).alias("best")))
    return best.select(*keys, "window_start", "window_end", "best.call_time", "best.call_out",
                       "best.call_in", "best.duration", "best.seq")


def arrival_window_counts(df: DataFrame, keys: Sequence[str], ts_col: str, size: str,
                          slide: str | None = None, out: str = "calls") -> DataFrame:
    """Rows per key per processing-time (arrival) window, using Spark's ``window``."""
    win = F.window(ts_col, size, slide) if slide else F.window(ts_col, size)
    agg = df.groupBy(*keys, win.alias("w")).agg(F.count(F.lit(1)).alias(out))
    return agg.select(*keys, F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), out)


def process_windows(df: DataFrame, keys: Sequence[str], ts_col: str, size: str, fn, return_type: str = "bigint",
                    slide: str | None = None, payload: Sequence[str] | None = None,
                    out: str = "result") -> DataFrame:
    """Hand all rows of each key's processing-time window to ``fn``.

    ``fn(key, window_start, window_end, rows)`` gets the key tuple, the window
    bounds and the window's rows as a mapping from each ``payload`` column to
    a NumPy array (one entry per row, in one consistent order), and returns
    one value of ``return_type``. Rows are gathered per window with
    ``collect_list``, so a window must fit in one task's memory; the windows
    then reach Python as Arrow batches (``mapInArrow``) and each window's
    columns are zero-copy slices. Where the logic is expressible with column
    functions, aggregate directly instead.
    """
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_type

    keys = list(keys)
    payload = list(payload) if payload is not None else [c for c in df.columns]
    win = F.window(ts_col, size, slide) if slide else F.window(ts_col, size)
    grouped = df.groupBy(*keys, win.alias("w")).agg(F.collect_list(F.struct(*payload)).alias("__rows"))
    flat = grouped.select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "__rows")
    result_type = to_arrow_type(df.sparkSession.createDataFrame([], f"v {return_type}").schema["v"].dataType)
    key_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in flat.schema.fields if f.name in keys)
    schema = f"{key_schema}, window_start timestamp, window_end timestamp, `{out}` {return_type}"

    def run(batches):
        for rb in batches:
            lists = rb.column("__rows")
            offsets = lists.offsets.to_numpy()
            values = lists.values
            cols = {name: values.field(i).to_numpy(zero_copy_only=False) for i, name in enumerate(payload)}
            key_values = [rb.column(k).to_pylist() for k in keys]
            starts, ends = rb.column("window_start").to_pylist(), rb.column("window_end").to_pylist()
            results = []
            for i in range(rb.num_rows):
                lo, hi = offsets[i], offsets[i + 1]
                rows = {name: col[lo:hi] for name, col in cols.items()}
                results.append(fn(tuple(kv[i] for kv in key_values), starts[i], ends[i], rows))
            arrays = [rb.column(k) for k in keys] + [rb.column("window_start"), rb.column("window_end"),
                                                     pa.array(results, type=result_type)]
            yield pa.RecordBatch.from_arrays(arrays, names=[*keys, "window_start", "window_end", out])

    return flat.mapInArrow(run, schema)
