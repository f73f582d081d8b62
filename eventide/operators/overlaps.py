"""Calls that begin while the same number still talks through another station.

For each call the earlier call at another station that ends last is wanted. It
is one of two: the latest-ending of all earlier calls, or, if that one has the
same station, the latest-ending among the other stations. Both are running
maxima. To split a busy caller, calls are cut into time buckets, and the two
calls are carried into each bucket from the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.calls import is_success
from eventide.functions.timeutil import floor_to

BUCKET_MS = 600_000


def connected_calls(calls: DataFrame) -> DataFrame:
    """Successful calls that lasted, each content once with its smallest ``seq``."""
    return (calls.where(is_success(F.col("call_type")) & (F.col("duration") > 0))
            .groupBy("sid", "call_out", "call_in", "call_time", "duration").agg(F.min("seq").alias("seq")))


def _with_latest_ending(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Add ``latest``, the largest ``call`` of the rows before, and ``other``, the largest at another station.

    While the station of ``latest`` stays the same, ``other`` is the largest of
    the calls elsewhere since then and of the call that was the latest before.
    """
    ahead = Window.partitionBy(*keys).orderBy(*order)
    before = ahead.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("latest", F.max("call").over(before))
    rows = rows.withColumn("replaced", F.lag("latest").over(ahead))
    changed = ~F.col("latest.sid").eqNullSafe(F.col("replaced.sid"))
    rows = rows.withColumn("reign", F.count_if(changed).over(ahead))
    elsewhere = F.when(~F.col("call.sid").eqNullSafe(F.col("latest.sid")), F.col("call"))
    reign = Window.partitionBy(*keys, "reign").orderBy(*order)
    since = F.max(elsewhere).over(reign.rowsBetween(Window.unboundedPreceding, -1))
    return rows.withColumn("other", F.greatest(since, F.first("replaced").over(reign))).drop("replaced", "reign")


def overlapping_calls(calls: DataFrame, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """One row per call that began during an earlier call of its caller at another station.

    ``seq, call_out, sid, call_time`` of the call, ``other_seq`` and
    ``other_sid`` of the earlier call that ends last (ties to the smallest
    ``seq``), and ``overlap_ms`` until the first of both ends. Earlier means a
    smaller (``call_time``, ``seq``), however long ago.
    """
    end = F.col("call_time") + F.col("duration") * 1000
    rows = connected_calls(calls).select(
        "call_out", floor_to(F.col("call_time"), bucket_ms).alias("bucket"), "call_time", "seq",
        F.struct(end.alias("end"), (-F.col("seq")).alias("first"), "sid").alias("call"))

    # the two latest-ending calls of each bucket at different stations, then those of all earlier buckets
    ranked = Window.partitionBy("call_out", "bucket").orderBy(F.desc("call"))
    summary = (rows.groupBy("call_out", "bucket", "call.sid").agg(F.max("call").alias("call"))
               .withColumn("rank", F.row_number().over(ranked)).where("rank <= 2"))
    carried = (_with_latest_ending(summary, ["call_out"], ["bucket", "rank"]).where("rank = 1")
               .select("call_out", "bucket", F.explode(F.array("latest", "other")).alias("call"))
               .where(F.col("call.end") > F.col("bucket")))

    own = rows.withColumn("carried", F.lit(0))
    both = own.unionByName(carried.withColumn("carried", F.lit(1)), allowMissingColumns=True)
    found = (_with_latest_ending(both, ["call_out", "bucket"], ["call_time", "seq", "call"]).where("carried = 0")
             .withColumn("during", F.when(F.col("latest.sid") != F.col("call.sid"), F.col("latest")).otherwise(F.col("other"))))
    return found.where(F.col("during.end") > F.col("call_time")).select(
        "seq", "call_out", F.col("call.sid").alias("sid"), "call_time", (-F.col("during.first")).alias("other_seq"),
        F.col("during.sid").alias("other_sid"),
        (F.least("during.end", "call.end") - F.col("call_time")).alias("overlap_ms"))
