"""Next-hour call volume per station, for capacity planning.

The forecast blends two baselines computed from hourly call counts:

* seasonal - the mean count in the same hour of the day over the previous
  ``days`` days (hours without calls count as zero);
* recent   - the mean count over the last ``recent_hours`` hours.

``forecast = weight * seasonal + (1 - weight) * recent``. The target hour
is the same for all stations: the hour after the last one in which any had calls. Rows with a zero call
time (a broken clock) carry no time information and are left out.
Everything is an aggregate over ``(station, hour)`` counts joined on the
station, so work grows with stations times hours, never with calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.timeutil import floor_to

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS


def hourly_counts(calls: DataFrame) -> DataFrame:
    """Calls per station and UTC hour (epoch ms), broken clocks left out."""
    rows = calls.where(F.col("call_time") != 0).select("sid", floor_to(F.col("call_time"), HOUR_MS).alias("hour"))
    return rows.groupBy("sid", "hour").agg(F.count(F.lit(1)).alias("calls"))


def dense_hourly_counts(calls: DataFrame) -> DataFrame:
    """``sid, hour, calls`` for every station and every hour from the first to the
    last with calls at any station, silent hours included as zero."""
    counts = hourly_counts(calls)
    span = calls.select("sid").distinct().withColumn("first", counts.agg(F.min("hour")).scalar())
    return _on_grid(counts, span)


def _on_grid(counts: DataFrame, span: DataFrame) -> DataFrame:
    """``counts`` with zeros for the hours between each station's ``first`` in ``span`` and the last of all."""
    last = counts.agg(F.max("hour")).scalar()
    grid = span.withColumn("last", last).select("sid", F.explode(F.sequence("first", "last", F.lit(HOUR_MS))).alias("hour"))
    found = counts.select(F.col("sid").alias("of"), F.col("hour").alias("at"), "calls")
    return (grid.join(found, F.col("sid").eqNullSafe(F.col("of")) & (F.col("hour") == F.col("at")), "left")
            .select("sid", "hour", F.coalesce("calls", F.lit(0)).alias("calls")))


def next_hour_forecast(calls: DataFrame, days: int = 7, recent_hours: int = 3,
                       weight: float = 0.5) -> DataFrame:
    """``sid, forecast_hour, seasonal, recent, forecast_calls`` per station."""
    counts = hourly_counts(calls)
    end = counts.agg(F.max("hour")).scalar()
    joined = counts.withColumn("forecast_hour", end + F.lit(HOUR_MS))
    back = F.col("forecast_hour") - F.col("hour")
    same_hour = (F.pmod(back, F.lit(DAY_MS)) == 0) & (back <= F.lit(days * DAY_MS))
    recent = back <= F.lit(recent_hours * HOUR_MS)
    span_days = F.least(F.lit(days), F.floor((F.col("forecast_hour") - F.col("first_hour")) / F.lit(DAY_MS)))
    agg = joined.groupBy("sid", "forecast_hour").agg(
        F.sum(F.when(same_hour, F.col("calls")).otherwise(0)).alias("same_hour_calls"),
        F.sum(F.when(recent, F.col("calls")).otherwise(0)).alias("recent_calls"),
        F.min("hour").alias("first_hour"))
    seasonal = F.when(span_days > 0, F.col("same_hour_calls") / span_days).otherwise(F.lit(None).cast("double"))
    recent_mean = F.col("recent_calls") / F.lit(float(recent_hours))
    out = agg.select("sid", "forecast_hour", seasonal.alias("seasonal"), recent_mean.alias("recent"))
    forecast = F.when(F.col("seasonal").isNull(), F.col("recent")).otherwise(
        F.lit(weight) * F.col("seasonal") + F.lit(1 - weight) * F.col("recent"))
    return out.withColumn("forecast_calls", forecast)


def backtest(calls: DataFrame, days: int = 7, recent_hours: int = 3, weight: float = 0.5) -> DataFrame:
    """Held-out accuracy of the forecast, per station.

    For every hour of a station's history after its first full day, the
    forecast is made from the counts before that hour only and compared with
    the actual count (hours without calls count as zero). Returns ``sid,
    hours, mae_forecast, mae_last_hour`` where the last-hour baseline predicts
    the previous hour's count. Work grows with stations times hours.
    """
    counts = hourly_counts(calls)
    dense = _on_grid(counts, counts.groupBy("sid").agg(F.min("hour").alias("first")))
    dense = dense.withColumn("first", F.min("hour").over(Window.partitionBy("sid")))
    w = Window.partitionBy("sid").orderBy("hour")
    same = [F.lag("calls", 24 * d).over(w) for d in range(1, days + 1)]
    have_days = F.least(F.lit(days), F.floor((F.col("hour") - F.col("first")) / F.lit(DAY_MS)))
    seasonal_sum = sum(F.coalesce(c, F.lit(0)) for c in same)
    recent = sum(F.coalesce(F.lag("calls", h).over(w), F.lit(0)) for h in range(1, recent_hours + 1))
    scored = dense.select(
        "sid", "calls", have_days.alias("have_days"), seasonal_sum.alias("s_sum"),
        (recent / F.lit(float(recent_hours))).alias("recent"), F.lag("calls", 1).over(w).alias("last_hour"))
    scored = scored.where(F.col("have_days") >= 1).withColumn(
        "forecast", F.lit(weight) * F.col("s_sum") / F.col("have_days") + F.lit(1 - weight) * F.col("recent"))
    return scored.groupBy("sid").agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg(F.abs(F.col("forecast") - F.col("calls"))).alias("mae_forecast"),
        F.avg(F.abs(F.col("last_hour") - F.col("calls"))).alias("mae_last_hour"))
