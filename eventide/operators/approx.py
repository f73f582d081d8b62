"""Approximate aggregates with bounded error and small, mergeable state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.calls import is_success
from eventide.functions.timeutil import epoch_day


def distinct_callers(calls: DataFrame, lg_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct callers per station and UTC day.

    Uses the DataSketches HLL aggregate: each task keeps one sketch per group
    (at most about ``2**lg_k`` half-byte registers, 8 KiB at the default) and
    sketches merge in the shuffle, so state does not grow with the number of
    callers. Small groups stay in the sketch's exact list mode, so they are
    counted without register collisions; large ones have a relative standard
    error of about ``1.04 / sqrt(2**lg_k)`` (0.8 % at the default).
    """
    rows = calls.select("sid", epoch_day(F.col("call_time")).alias("day"), "call_out")
    # the sketch leaves out empty text, so every number gets a character in front
    sketch = F.hll_sketch_agg(F.concat(F.lit("#"), F.col("call_out")), lg_k)
    return (rows.groupBy("sid", "day")
            .agg(F.hll_sketch_estimate(sketch).cast("double").alias("callers")))


def duration_quantiles(calls: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per station: exact count and approximate p50, p95, p99 of successful durations.

    ``percentile_approx`` keeps a mergeable quantile summary per group; its
    rank error is at most ``n / accuracy``.
    """
    ok = calls.where(is_success(F.col("call_type")) & F.col("duration").isNotNull())
    q = F.percentile_approx("duration", [0.5, 0.95, 0.99], accuracy)
    agg = ok.groupBy("sid").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("sid", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                      F.col("q")[2].alias("p99"))


def heavy_callees(calls: DataFrame, share: float = 0.005) -> DataFrame:
    """Callees receiving at least ``share`` of a UTC day's calls, with their counts.

    Counts are combined map-side before the shuffle, so the exchange carries at
    most one row per (day, callee) per task; the per-day totals are a tiny
    aggregate joined back. Counts are exact, which meets any error bound.
    """
    rows = calls.where(F.col("call_in").isNotNull()).select(
        epoch_day(F.col("call_time")).alias("day"), "call_in")
    per_callee = rows.groupBy("day", "call_in").agg(F.count(F.lit(1)).alias("calls"))
    per_day = per_callee.groupBy("day").agg(F.sum("calls").alias("n_day"))
    joined = per_callee.join(per_day, "day")
    return (joined.where(F.col("calls") >= F.lit(share) * F.col("n_day"))
            .select("day", "call_in", "calls"))
