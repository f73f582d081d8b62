"""Failure alerts: a callee that fails and shows no other outcome before a deadline.

Per key, rows are taken in (time, order) order. The state is idle or armed
with a deadline. Before a row at time ``t`` is applied, an armed deadline
``<= t`` fires an alert and the state goes idle (the alert wins a tie). Then
a failure arms ``t + horizon`` when idle and changes nothing when armed; any
other outcome disarms silently. A deadline still armed after the key's last
row fires too.

The key's rows are cut into runs: failures less than the horizon apart,
together with the other outcome that ends them in time. The state is idle at
the start of a run, so runs are independent and the unit of parallelism; a key
that holds a large share of the data, even one that only ever fails, is spread
over its runs instead of landing in one task. Run numbers come from a
bucketed running count (:mod:`eventide.operators.running`), and each run's
sorted rows are folded by a streaming ``mapInPandas`` step that keeps only
the current run's state in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.timeutil import floor_to
from eventide.operators.running import max_before, running_sum

# Default width of the time buckets that split a callee's rows (one hour).
BUCKET_MS = 3_600_000


def _fold_runs(horizon: int, key_col: str):
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cur = None
        deadline = None
        for pdf in batches:
            keys = pdf[key_col].to_numpy(dtype=object)
            runs = pdf["run_id"].to_numpy(dtype=np.int64)
            times = pdf["t"].to_numpy(dtype=np.int64)
            fails = pdf["is_fail"].to_numpy(dtype=bool)
            out_keys, out_times = [], []
            for k, r, t, f in zip(keys, runs, times, fails):
                if cur != (k, r):
                    if deadline is not None:
                        out_keys.append(cur[0])
                        out_times.append(deadline)
                    cur, deadline = (k, r), None
                if deadline is not None and t >= deadline:
                    out_keys.append(k)
                    out_times.append(deadline)
                    deadline = None
                if f:
                    if deadline is None:
                        deadline = int(t) + horizon
                else:
                    deadline = None
            if out_keys:
                yield pd.DataFrame({key_col: out_keys, "alert_time": np.array(out_times, dtype=np.int64)})
        if deadline is not None:
            yield pd.DataFrame({key_col: [cur[0]], "alert_time": np.array([deadline], dtype=np.int64)})
    return fold


def _run_rows(rows: DataFrame, key: str, horizon: int, width: int) -> DataFrame:
    """The rows that matter to alerts, with ``__start`` = 1 where a run begins.

    Only rows less than ``horizon`` earlier can matter to a row, so each time
    bucket also gets the last rows of the one before and no row has to look
    further. Other outcomes that end no run are left out.
    """
    bucket = floor_to(F.col("t"), width)
    own = rows.withColumn("__b", bucket).withColumn("__copy", F.lit(False))
    earlier = (rows.where(F.col("t") >= bucket + F.lit(width - horizon))
               .withColumn("__b", bucket + F.lit(width)).withColumn("__copy", F.lit(True)))
    previous = F.lag(F.struct("t", "is_fail")).over(Window.partitionBy(key, "__b").orderBy("t", "o"))
    goes_on = F.coalesce(F.col("__prev.is_fail") & (F.col("t") - F.col("__prev.t") < F.lit(horizon)), F.lit(False))
    return (own.unionByName(earlier).withColumn("__prev", previous)
            .where(~F.col("__copy") & (F.col("is_fail") | goes_on))
            .select(key, "t", "o", "is_fail", F.when(goes_on, 0).otherwise(1).alias("__start")))


def failure_alerts(calls: DataFrame, horizon_ms: int = 8000, key: str = "call_in",
                   time_col: str = "call_time", order_col: str = "seq",
                   is_failure: Column | None = None, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """One row per alert: the key and the deadline at which it fired."""
    fail = is_failure if is_failure is not None else (F.col("call_type") == F.lit("fail"))
    rows = (calls.where(F.col(key).isNotNull())
            .select(key, F.col(time_col).alias("t"), F.col(order_col).alias("o"),
                    F.coalesce(fail, F.lit(False)).alias("is_fail")))
    numbered = running_sum(_run_rows(rows, key, horizon_ms, max(bucket_ms, horizon_ms)),
                           [key], ["t", "o"], "__start", "run_id", bucket_ms)
    staged = (numbered.select(key, "run_id", "t", "o", "is_fail")
              .repartition(key, "run_id").sortWithinPartitions(key, "run_id", "t", "o"))
    schema = f"{key} string, alert_time bigint"
    return staged.mapInPandas(_fold_runs(horizon_ms, key), schema)


def live_failure_alerts(calls: DataFrame, delay_ms: int = 3000, horizon_ms: int = 8000) -> DataFrame:
    """Replayed form of the live alert stream: rows behind a ``delay_ms``
    watermark (by arrival order) are dropped before the alert automaton."""
    from eventide.operators.sequences import drop_behind_watermark

    rows = calls.select("seq", "call_in", "call_type", "call_time")
    return failure_alerts(drop_behind_watermark(rows, delay_ms, "call_time", "seq"), horizon_ms)


def _numbered_runs(calls: DataFrame, key: str, time_col: str, order_col: str, columns: list[str],
                   bucket_ms: int) -> DataFrame:
    """Rows with the number of their run of failures in ``run_id``; the outcome that ends a run has its number too."""
    fail = F.coalesce(F.col("call_type") == F.lit("fail"), F.lit(False))
    rows = (calls.where(F.col(key).isNotNull())
            .select(key, F.col(time_col).alias("t"), F.col(order_col).alias("o"), *columns,
                    fail.alias("is_fail"), F.when(fail, 0).otherwise(1).alias("__other")))
    numbered = running_sum(rows, [key], ["t", "o"], "__other", "__ends", bucket_ms)
    return numbered.withColumn("run_id", F.col("__ends") - F.col("__other"))


def failure_runs(calls: DataFrame, key: str = "call_in", time_col: str = "call_time",
                 order_col: str = "seq", bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Runs of consecutive failed calls per key, in (time, order) order.

    One row per run: ``key, run_start, run_end`` (times of its first and last
    failure), ``failures`` and ``ended_by`` (the outcome of the row that ended
    the run; null when the key has no later row). Runs are numbered with the
    bucketed running count and summarized by a mergeable aggregate, so a busy
    key is spread over many tasks.
    """
    agg = _numbered_runs(calls, key, time_col, order_col, ["call_type"], bucket_ms).groupBy(key, "run_id").agg(
        F.count_if("is_fail").alias("failures"),
        F.min(F.when(F.col("is_fail"), F.col("t"))).alias("run_start"),
        F.max(F.when(F.col("is_fail"), F.col("t"))).alias("run_end"),
        F.max_by(F.when(~F.col("is_fail"), F.struct(F.col("call_type").alias("v"))),
                 F.when(~F.col("is_fail"), F.struct("t", "o"))).alias("__end"))
    return (agg.where(F.col("failures") > 0)
            .select(key, "run_start", "run_end", "failures", F.col("__end.v").alias("ended_by")))


def alert_latency(calls: DataFrame, horizon_ms: int = 8000, key: str = "call_in", bucket_ms: int = BUCKET_MS) -> DataFrame:
    """How long after the first failure of its run each alert of :func:`failure_alerts` came.

    ``key, alert_time``, ``sid`` and ``first_failure`` (time) of the first row
    of the run, and ``latency_ms`` between the two. A run ends only at another
    outcome, so it may alert several times. The run of an alert is the last one
    that began by the time of the row that armed it, ``horizon_ms`` earlier: of
    several runs at that instant, all but the last ended unalerted.
    """
    runs = _numbered_runs(calls, key, "call_time", "seq", ["sid"], bucket_ms).where("is_fail")
    begun = (runs.groupBy(key, "run_id").agg(F.min(F.struct("t", "o", "sid")).alias("begun"))
             .select(key, F.col("begun.t").alias("t"), F.lit(0).alias("alert"), "begun"))
    armed = failure_alerts(calls, horizon_ms, key, bucket_ms=bucket_ms).select(
        key, (F.col("alert_time") - horizon_ms).alias("t"), F.lit(1).alias("alert"))
    traced = max_before(begun.unionByName(armed, allowMissingColumns=True), [key], ["t", "alert"], "begun", "run", bucket_ms)
    alert_time = F.col("t") + horizon_ms
    return traced.where("alert = 1").select(
        key, alert_time.alias("alert_time"), "run.sid", F.col("run.t").alias("first_failure"),
        (alert_time - F.col("run.t")).alias("latency_ms"))
