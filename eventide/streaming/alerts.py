"""Live detectors: bursts of failed logins, and callees that only fail.

Both take a stream in order of arrival. A row is late, and dropped, if its time
is below the watermark: the largest time among all rows before it minus a delay.
Once the watermark has passed a time, nothing can come before it any more, so
each micro-batch applies the batch operators to the rows that have become final
and carries the others on (:mod:`eventide.streaming.batches`). The operators cut
busy users and callees into time buckets, and the state is a few minutes of rows.
How the rows are split into micro-batches does not change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.alerts import failure_alerts
from eventide.operators.sequences import consecutive_failures
from eventide.operators.watermark import with_watermark_column
from eventide.streaming.batches import BatchFolders, latest

LOGINS = "id bigint, user_name string, event_type string, event_time bigint"
LOGIN_ATTACKS = "id1 bigint, user_name string, id2 bigint, id3 bigint, t1 bigint, t2 bigint, t3 bigint"
CALLS = "seq bigint, call_in string, call_type string, call_time bigint"
CALLEE_ALERTS = "call_in string, alert_time bigint, armed boolean"


def _in_time(rows: DataFrame, clock: int | None, delay: int, time_col: str, order_col: str) -> DataFrame:
    """Rows of a batch that are not behind the watermark at their own arrival."""
    before = F.lit(None if clock is None else clock - delay).cast("long")
    watermark = F.greatest(F.col("__wm"), before)
    marked = with_watermark_column(rows, delay, time_col, order_col, "__wm")
    return marked.where(watermark.isNull() | (F.col(time_col) >= watermark)).drop("__wm")


def detect_login_attacks(folders: BatchFolders, logins: DataFrame, batch_id: int, delay_s: int = 60, within_s: int = 10) -> None:
    """Find three adjacent failures of a user in one micro-batch of logins; for ``foreachBatch``.

    A match is written once the watermark has passed it. A repeated id is one event.
    """
    clock = folders.clock(batch_id - 1)
    after = latest(logins, "event_time", clock)
    events = logins.select("id", "user_name", "event_type", "event_time").dropDuplicates(["id"])
    events = (folders.read("waiting", LOGINS, batch_id - 1)
              .unionByName(_in_time(events, clock, delay_s, "event_time", "id")).dropDuplicates(["id"]))
    final = F.lit(None if after is None else after - delay_s).cast("long")
    found = consecutive_failures(events.where(F.col("event_time") < final), 3, within_s)
    if clock is not None:
        found = found.where(F.col("t3") >= clock - delay_s)  # earlier ones were written before
    folders.write(batch_id, {"matches": found, "waiting": events.where(F.col("event_time") >= final - within_s)}, after)


def login_attacks(folders: BatchFolders, delay_s: int = 60, within_s: int = 10) -> DataFrame:
    """All matches, those of rows still waiting included, as at the end of the stream."""
    end = folders.last() or 0
    final = F.lit(folders.clock(end)) - delay_s
    rest = consecutive_failures(folders.read("waiting", LOGINS, end), 3, within_s).where(F.col("t3") >= final)
    return folders.read("matches", LOGIN_ATTACKS).unionByName(rest)


def _with_armed(folders: BatchFolders, batch_id: int, horizon_ms: int) -> DataFrame:
    """The rows that a batch left waiting; an alert that was not due yet stands as the failure that armed it."""
    armed = folders.read("alerts", CALLEE_ALERTS, batch_id).where("armed").select(
        F.lit(-1).cast("long").alias("seq"), "call_in", F.lit("fail").alias("call_type"),
        (F.col("alert_time") - horizon_ms).alias("call_time"))
    return folders.read("waiting", CALLS, batch_id).unionByName(armed)


def detect_failing_callees(folders: BatchFolders, calls: DataFrame, batch_id: int, delay_ms: int = 3000,
                           horizon_ms: int = 8000) -> None:
    """Raise failure alerts in one micro-batch of calls, with call time as the clock; for ``foreachBatch``."""
    clock = folders.clock(batch_id - 1)
    after = latest(calls, "call_time", clock)
    rows = _with_armed(folders, batch_id - 1, horizon_ms).unionByName(
        _in_time(calls.select("seq", "call_in", "call_type", "call_time"), clock, delay_ms, "call_time", "seq"))
    final = F.lit(None if after is None else after - delay_ms).cast("long")
    found = failure_alerts(rows.where(F.col("call_time") < final), horizon_ms)
    folders.write(batch_id, {"alerts": found.withColumn("armed", F.col("alert_time") > final),
                             "waiting": rows.where(F.col("call_time") >= final)}, after)


def failing_callees(folders: BatchFolders, horizon_ms: int = 8000) -> DataFrame:
    """All alerts, those of rows still waiting included, as at the end of the stream."""
    rest = failure_alerts(_with_armed(folders, folders.last() or 0, horizon_ms), horizon_ms)
    return folders.read("alerts", CALLEE_ALERTS).where("not armed").drop("armed").unionByName(rest)
