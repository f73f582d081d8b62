"""Trips of subscribers between base stations, seen from their successive calls.

To split a busy caller, calls are cut into time buckets as long as a trip may
take. The call before a trip's end is then in the same bucket or the last one
of the bucket before, which is handed on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.timeutil import MS_PER_HOUR, floor_to


def station_trips(calls: DataFrame, within_ms: int = MS_PER_HOUR) -> DataFrame:
    """``from_sid, to_sid, trips, callers, median_ms`` of every pair of stations with a trip.

    A trip is two successive calls of a number at different stations, the
    second less than ``within_ms`` after the first. Calls of every outcome
    show where the caller is; those of a broken clock (time 0) are left out,
    and repeated ones count once.
    """
    seen = (calls.where("call_time <> 0").groupBy("call_out", "sid", "call_time").agg(F.min("seq").alias("seq"))
            .select("call_out", floor_to(F.col("call_time"), within_ms).alias("bucket"),
                    F.struct("call_time", "seq", "sid").alias("call"), F.lit(True).alias("own")))
    handed_on = (seen.groupBy("call_out", "bucket").agg(F.max("call").alias("call"))
                 .select("call_out", (F.col("bucket") + within_ms).alias("bucket"), "call", F.lit(False).alias("own")))
    before = F.lag("call").over(Window.partitionBy("call_out", "bucket").orderBy("call"))
    steps = (seen.unionByName(handed_on).withColumn("before", before).where("own")
             .select("call_out", F.col("before.sid").alias("from_sid"), F.col("call.sid").alias("to_sid"),
                     (F.col("call.call_time") - F.col("before.call_time")).alias("ms")))
    return (steps.where((F.col("from_sid") != F.col("to_sid")) & (F.col("ms") < within_ms))
            .groupBy("from_sid", "to_sid")
            .agg(F.count("*").alias("trips"), F.countDistinct("call_out").alias("callers"), F.median("ms").alias("median_ms")))
