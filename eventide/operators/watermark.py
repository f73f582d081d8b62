"""Replayed event-time watermarks for recorded streams.

A live stream's watermark is the largest event time seen so far minus a
delay. On recorded data the deterministic equivalent is, for every row, the
largest event time among rows that arrived before it (all keys and all
outcomes) minus the delay, null for the first row. The prefix maximum is
computed bucket by bucket (see :mod:`eventide.operators.running`), never
through a single-partition window over all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.running import DEFAULT_WIDTH, max_before

SEEN = "max_seen"


def with_max_seen(df: DataFrame, time_col: str = "call_time", order_col: str = "seq",
                  out: str = SEEN, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``out`` = largest ``time_col`` among rows with a smaller ``order_col``."""
    return max_before(df, [], [order_col], time_col, out, width)


def with_watermark_column(df: DataFrame, delay_ms: int, time_col: str = "call_time",
                          order_col: str = "seq", out: str = "wm",
                          width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``out`` = bounded-delay watermark in force when each row arrived."""
    seen = with_max_seen(df, time_col, order_col, "__seen", width)
    return seen.withColumn(out, F.col("__seen") - F.lit(delay_ms)).drop("__seen")


def replayed_watermarks(df: DataFrame, delay_ms: int = 3000, time_col: str = "call_time",
                        order_col: str = "seq", width: int = DEFAULT_WIDTH) -> DataFrame:
    """Bounded and ascending watermarks per row, and whether the row is behind.

    ``wm_bounded`` = seen - delay, ``wm_ascending`` = seen - 1 (input assumed in
    order, so only a strictly older time is late), ``behind`` = the row's time
    is below ``wm_bounded``.
    """
    seen = with_max_seen(df, time_col, order_col, "__seen", width)
    return (seen.select(
        order_col, time_col,
        (F.col("__seen") - F.lit(delay_ms)).alias("wm_bounded"),
        (F.col("__seen") - F.lit(1)).alias("wm_ascending"),
        F.coalesce(F.col(time_col) < F.col("__seen") - F.lit(delay_ms), F.lit(False)).alias("behind")))
