"""Daily and hourly summaries of calls and logins, and top-k reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.calls import is_success
from eventide.functions.timeutil import epoch_day, floor_to
from eventide.operators.watermark import with_max_seen

HOUR_MS = 3_600_000


def _is(value: str):
    return F.coalesce(F.col("call_type") == F.lit(value), F.lit(False))


def station_daily_summary(calls: DataFrame) -> DataFrame:
    """Per station and UTC day: calls by outcome, successful seconds, success ratio."""
    rows = calls.select("sid", epoch_day(F.col("call_time")).alias("day"), "call_type", "duration")
    known = _is("success") | _is("fail") | _is("busy") | _is("barring")
    agg = rows.groupBy("sid", "day").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(_is("success")).alias("successes"),
        F.count_if(_is("fail")).alias("fails"),
        F.count_if(_is("busy")).alias("busy"),
        F.count_if(_is("barring")).alias("barring"),
        F.count_if(~known).alias("other"),
        F.coalesce(F.sum(F.when(_is("success"), F.col("duration"))), F.lit(0)).cast("bigint")
        .alias("success_seconds"))
    return agg.withColumn("success_ratio", F.col("successes") / F.col("calls"))


def caller_daily_usage(calls: DataFrame) -> DataFrame:
    """Per caller and UTC day: successful calls and their total seconds."""
    ok = calls.where(is_success(F.col("call_type"))).select(
        "call_out", epoch_day(F.col("call_time")).alias("day"), "duration")
    return ok.groupBy("call_out", "day").agg(
        F.count(F.lit(1)).alias("calls"),
        F.coalesce(F.sum("duration"), F.lit(0)).cast("bigint").alias("seconds"))


def top_stations_per_hour(calls: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest stations of each UTC hour (ties by station id)."""
    counts = (calls.select(floor_to(F.col("call_time"), HOUR_MS).alias("hour"), "sid")
              .groupBy("hour", "sid").agg(F.count(F.lit(1)).alias("calls")))
    w = Window.partitionBy("hour").orderBy(F.col("calls").desc(), F.col("sid").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("hour", "rank", "sid", "calls")


def login_failures_per_user_hour(logins: DataFrame) -> DataFrame:
    """Per user and UTC hour: login attempts and exact ``fail`` events."""
    events = logins.dropDuplicates(["id"]).where(F.col("user_name").isNotNull())
    rows = events.select("user_name", floor_to(F.col("event_time"), 3600).alias("hour"),
                         F.coalesce(F.col("event_type") == F.lit("fail"), F.lit(False)).alias("f"))
    return rows.groupBy("user_name", "hour").agg(F.count(F.lit(1)).alias("attempts"),
                                                 F.count_if("f").alias("failures"))


def late_data_report(calls: DataFrame, delay_ms: int = 3000) -> DataFrame:
    """Per station and UTC day: rows, rows behind the watermark and the worst lag."""
    seen = with_max_seen(calls.select("seq", "sid", "call_time"), "call_time", "seq", "m")
    late = F.col("m").isNotNull() & (F.col("call_time") < F.col("m") - F.lit(delay_ms))
    rows = seen.select("sid", epoch_day(F.col("call_time")).alias("day"), late.alias("late"),
                       F.when(late, F.col("m") - F.col("call_time")).alias("lag"))
    return rows.groupBy("sid", "day").agg(F.count(F.lit(1)).alias("rows"),
                                          F.count_if("late").alias("late_rows"),
                                          F.max("lag").alias("max_lateness"))
