"""Time expressions on epoch numbers, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def floor_to(col: Column, step: int) -> Column:
    """Largest multiple of ``step`` not above ``col`` (exact on bigints)."""
    return col - F.pmod(col, F.lit(step))


def epoch_day(epoch_ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond value; null where a date cannot hold it."""
    days = ((epoch_ms - F.pmod(epoch_ms, F.lit(MS_PER_DAY))) / F.lit(MS_PER_DAY)).try_cast("int")
    return F.date_from_unix_date(days)


def _two(col: Column) -> Column:
    return F.lpad(col.cast("string"), 2, "0")


def utc_text(epoch_ms: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC; milliseconds are dropped, not rounded."""
    ms_of_day = F.pmod(epoch_ms, F.lit(MS_PER_DAY))
    secs = ((ms_of_day - F.pmod(ms_of_day, F.lit(1000))) / F.lit(1000)).cast("int")
    hh = (secs / 3600).cast("int")
    mm = ((secs - hh * 3600) / 60).cast("int")
    ss = secs - hh * 3600 - mm * 60
    return F.concat(F.date_format(epoch_day(epoch_ms), "yyyy-MM-dd"), F.lit(" "),
                    _two(hh), F.lit(":"), _two(mm), F.lit(":"), _two(ss))


def utc_hour_bucket(epoch_ms: Column) -> Column:
    """UTC hour as ``yyyy-MM-dd--HH``, the folder name of hourly buckets."""
    ms_of_day = F.pmod(epoch_ms, F.lit(MS_PER_DAY))
    hh = ((ms_of_day - F.pmod(ms_of_day, F.lit(MS_PER_HOUR))) / F.lit(MS_PER_HOUR)).cast("int")
    return F.concat(F.date_format(epoch_day(epoch_ms), "yyyy-MM-dd"), F.lit("--"), _two(hh))


def timestamp_ms(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp (truncating microseconds)."""
    return F.unix_millis(ts)
