"""Silences of base stations, weighed by the calls that usually come at that time.

A station's usual traffic is one rate per hour of the day. The calls expected
up to a moment are a running total of these rates, so those expected during a
silence are the difference of two totals, however long it lasts. Totals are
whole numbers (calls times milliseconds), so equal silences tie exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.timeutil import MS_PER_DAY, MS_PER_HOUR, epoch_day, floor_to

_TOTAL = "decimal(38,0)"


def _hour_of_day(at: Column) -> Column:
    return (F.pmod(at, F.lit(MS_PER_DAY)) / MS_PER_HOUR).cast("int")


def _expected_until(at: Column) -> Column:
    """Calls on all dates in the hours up to ``at``, times milliseconds; ``until`` has the total before each hour."""
    hour = _hour_of_day(at)
    before, after = F.get("until", hour).cast(_TOTAL), F.get("until", hour + 1).cast(_TOTAL)
    days = (floor_to(at, MS_PER_DAY) / MS_PER_DAY).cast("long")
    return (F.get("until", F.lit(24)).cast(_TOTAL) * days * MS_PER_HOUR + before * MS_PER_HOUR
            + (after - before) * F.pmod(at, F.lit(MS_PER_HOUR))).cast(_TOTAL)


def unlikeliest_silences(calls: DataFrame) -> DataFrame:
    """Per station and UTC day, the silence that began then with the most expected calls.

    ``sid, day, silent_from, silent_to, expected_calls``. A silence lasts until
    the station's next call; after its last one, until the latest call of all
    stations, and ``silent_to`` is null. Ties go to the earliest. Calls of a
    broken clock (time 0) are left out.
    """
    timed = calls.where("call_time <> 0").select("sid", F.col("call_time").alias("at"))
    span = timed.agg(F.min("at").alias("first"), F.max("at").alias("latest")).first()
    first, latest = span.first or 0, span.latest or 0
    dates = latest // MS_PER_DAY - first // MS_PER_DAY + 1

    by_hour = timed.groupBy("sid", _hour_of_day(F.col("at")).alias("hour")).agg(F.count("*").alias("calls"))
    until = F.array(*(F.coalesce(F.sum(F.when(F.col("hour") < hour, F.col("calls"))), F.lit(0)) for hour in range(25)))
    usual = by_hour.groupBy("sid").agg(until.alias("until"))

    # a day's last call is followed by the first one of the station's next day with calls
    moments = timed.distinct().withColumn("day", floor_to(F.col("at"), MS_PER_DAY))
    next_day = F.lead("at").over(Window.partitionBy("sid").orderBy("day"))
    following = (moments.groupBy("sid", "day").agg(F.min("at").alias("at"))
                 .select("sid", "day", next_day.alias("at"), F.lit(False).alias("own")).where("at IS NOT NULL"))
    silent_to = F.lead("at").over(Window.partitionBy("sid", "day").orderBy("at"))
    silences = (moments.withColumn("own", F.lit(True)).unionByName(following).withColumn("silent_to", silent_to)
                .where(F.col("own") & (F.col("silent_to").isNotNull() | (F.col("at") < latest))))
    weighed = silences.join(usual, "sid").select(
        "sid", "day", F.struct((_expected_until(F.coalesce("silent_to", F.lit(latest))) - _expected_until(F.col("at"))).alias("weight"),
                               (-F.col("at")).alias("earliest"), "silent_to").alias("silence"))
    return weighed.groupBy("sid", "day").agg(F.max("silence").alias("silence")).select(
        "sid", epoch_day(F.col("day")).alias("day"), (-F.col("silence.earliest")).alias("silent_from"),
        F.col("silence.silent_to").alias("silent_to"),
        (F.col("silence.weight").cast("double") / (dates * MS_PER_HOUR)).alias("expected_calls"))
