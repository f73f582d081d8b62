"""Traffic that stations carry per hour: busy time and calls at once.

Every call is a step up at its start and a step down at its end. Steps at one
instant add up before they count, so a call ending there frees its channel for
one that starts. The steps of an hour give its traffic relative to the calls in
progress when it began, and these are the sum of all steps of earlier hours. So
a call that lasts for days costs two steps, and no hour reads another's calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.timeutil import MS_PER_HOUR, floor_to
from eventide.operators.overlaps import connected_calls


def hourly_traffic(calls: DataFrame) -> DataFrame:
    """``sid, hour, busy_ms, erlangs, peak_calls`` for hours with a call in progress.

    Successful calls that lasted count, repeated content once. ``busy_ms`` sums
    the time of all calls within the hour, ``erlangs`` is its share of an hour.
    """
    distinct = connected_calls(calls)
    start, end = F.col("call_time"), F.col("call_time") + F.col("duration") * 1000
    steps = (distinct.select("sid", F.explode(F.array(F.struct(start.alias("at"), F.lit(1).alias("step")),
                                                      F.struct(end.alias("at"), F.lit(-1).alias("step")))).alias("s"))
             .groupBy("sid", F.col("s.at").alias("at")).agg(F.sum("s.step").alias("step"))
             .withColumn("hour", floor_to(F.col("at"), MS_PER_HOUR)))
    level = F.sum("step").over(Window.partitionBy("sid", "hour").orderBy("at"))
    left = F.col("hour") + MS_PER_HOUR - F.col("at")
    hours = steps.withColumn("level", level).groupBy("sid", "hour").agg(
        F.sum("step").alias("step"), F.sum(F.col("step") * left).alias("area"), F.max("level").alias("level"),
        F.min("at").alias("first"))

    by_hour = Window.partitionBy("sid").orderBy("hour")
    hours = (hours.withColumn("after", F.sum("step").over(by_hour)).withColumn("before", F.col("after") - F.col("step"))
             .withColumn("next", F.lead("hour").over(by_hour)))
    # the calls from before count at once with others unless a step comes at the very start
    highest = F.when(F.col("first") > F.col("hour"), F.greatest("level", F.lit(0))).otherwise(F.col("level"))
    stepped = hours.select("sid", "hour", (F.col("before") * MS_PER_HOUR + F.col("area")).alias("busy_ms"),
                           (F.col("before") + highest).alias("peak_calls")).where("peak_calls > 0")
    # hours without a step, in which earlier calls go on
    steady = hours.where((F.col("after") > 0) & (F.col("next") > F.col("hour") + MS_PER_HOUR)).select(
        "sid", F.explode(F.sequence(F.col("hour") + MS_PER_HOUR, F.col("next") - MS_PER_HOUR, F.lit(MS_PER_HOUR))).alias("hour"),
        (F.col("after") * MS_PER_HOUR).alias("busy_ms"), F.col("after").alias("peak_calls"))
    return stepped.unionByName(steady).select(
        "sid", "hour", "busy_ms", (F.col("busy_ms") / MS_PER_HOUR).alias("erlangs"), "peak_calls")
