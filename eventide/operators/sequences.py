"""Sequence matching: adjacent events of one key that satisfy step predicates.

A match is ``len(steps)`` adjacent events of one key in (time, id) order,
event ``j`` satisfying ``steps[j]``, with the last within ``within`` (strict)
of the first. Matches may overlap, and non-matching events break adjacency.

To keep a busy key from filling one task, events are partitioned by key and
time bucket. A bucket also receives copies of the next bucket's events that
lie less than ``within`` after its end, so every match starting in the
bucket, and every event between its steps, is present; only matches whose
first event belongs to the bucket are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.timeutil import floor_to


def adjacent_matches(events: DataFrame, key: str, time_col: str, id_col: str,
                     steps: Sequence[Column], within: int, bucket: int = 300) -> DataFrame:
    """Rows ``key, id1..idN, t1..tN`` for every match; times in ``time_col`` units."""
    if bucket <= within:
        raise ValueError("bucket must be wider than the match limit")
    n = len(steps)
    flagged = events.select(key, time_col, id_col,
                            *[F.coalesce(p, F.lit(False)).alias(f"__s{j}") for j, p in enumerate(steps)])
    own = flagged.withColumn("__b", floor_to(F.col(time_col), bucket)).withColumn("__copy", F.lit(False))
    borrowed = (flagged.where(F.pmod(F.col(time_col), F.lit(bucket)) < F.lit(within))
                .withColumn("__b", floor_to(F.col(time_col), bucket) - F.lit(bucket))
                .withColumn("__copy", F.lit(True)))
    rows = own.unionByName(borrowed)
    w = Window.partitionBy(key, "__b").orderBy(time_col, id_col)
    step = F.struct(F.col(id_col).alias("i"), F.col(time_col).alias("t"),
                    *[F.col(f"__s{j}").alias(f"s{j}") for j in range(n)])
    for j in range(1, n):
        rows = rows.withColumn(f"__n{j}", F.lead(step, j).over(w))
    cond = ~F.col("__copy") & F.col("__s0")
    for j in range(1, n):
        cond = cond & F.coalesce(F.col(f"__n{j}.s{j}"), F.lit(False))
    cond = cond & (F.col(f"__n{n - 1}.t") - F.col(time_col) < F.lit(within))
    ids = [F.col(id_col).alias("id1")] + [F.col(f"__n{j}.i").alias(f"id{j + 1}") for j in range(1, n)]
    times = [F.col(time_col).alias("t1")] + [F.col(f"__n{j}.t").alias(f"t{j + 1}") for j in range(1, n)]
    return rows.where(cond).select(ids[0], key, *ids[1:], *times)


def consecutive_failures(logins: DataFrame, count: int = 3, within_s: int = 10,
                         bucket_s: int = 300) -> DataFrame:
    """``count`` adjacent failed logins of one user within ``within_s`` seconds.

    Rows repeating an event id are one event; rows without a user are ignored.
    """
    events = logins.dropDuplicates(["id"]).where(F.col("user_name").isNotNull())
    fail = F.col("event_type") == F.lit("fail")
    return adjacent_matches(events, "user_name", "event_time", "id", [fail] * count, within_s, bucket_s)


def drop_behind_watermark(events: DataFrame, delay: int, time_col: str, order_col: str) -> DataFrame:
    """Remove rows whose time is below the replayed watermark at their arrival."""
    from eventide.operators.watermark import with_watermark_column

    marked = with_watermark_column(events, delay, time_col, order_col, "__wm")
    on_time = F.col("__wm").isNull() | (F.col(time_col) >= F.col("__wm"))
    return marked.where(on_time).drop("__wm")


def live_login_attacks(logins: DataFrame, delay_s: int = 60, within_s: int = 10,
                       bucket_s: int = 300) -> DataFrame:
    """Replayed form of the live detector: events behind a ``delay_s`` watermark
    (by id order) are dropped, then three adjacent failures within ``within_s``."""
    events = logins.dropDuplicates(["id"])
    on_time = drop_behind_watermark(events, delay_s, "event_time", "id")
    return consecutive_failures(on_time, 3, within_s, bucket_s)


def failure_sessions(logins: DataFrame, gap_s: int = 60, width: int = 3600) -> DataFrame:
    """Sessions of failed logins per user: failures less than ``gap_s`` seconds
    apart (in (time, id) order over the user's failures) form one session.

    One row per session: ``user_name, session_start, session_end, failures``.
    Session starts come from the bucketed previous-row operator and session
    numbers from the bucketed running count. Buckets are ``width`` seconds wide
    (an hour), so a user with a large share of the events is spread over many
    tasks, unlike a per-user session window.
    """
    from eventide.operators.running import previous_value, running_sum

    events = (logins.dropDuplicates(["id"])
              .where(F.col("user_name").isNotNull() & (F.col("event_type") == F.lit("fail")))
              .select("user_name", "event_time", "id"))
    prev = previous_value(events, ["user_name"], ["event_time", "id"], "event_time", "__prev", width)
    starts = prev.withColumn("__start", F.when(
        F.col("__prev").isNull() | (F.col("event_time") - F.col("__prev") >= F.lit(gap_s)), 1).otherwise(0))
    numbered = running_sum(starts, ["user_name"], ["event_time", "id"], "__start", "session", width)
    return (numbered.groupBy("user_name", "session")
            .agg(F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
                 F.count(F.lit(1)).alias("failures"))
            .select("user_name", "session_start", "session_end", "failures"))


def break_ins(logins: DataFrame, count: int = 3, within_s: int = 10, width: int = 3600) -> DataFrame:
    """Successful logins straight after ``count`` or more failures, the last of them within ``within_s`` seconds.

    One row per break-in: ``id, user_name, event_time`` of the success, the
    number of ``failures`` in the whole unbroken row before it, and the time of
    the ``first_failure``. Any event other than a failure ends a row. Rows get
    numbers from the bucketed running count, so an attack that lasts for days is
    spread over many tasks, and its failures are combined before they move.
    """
    from eventide.operators.running import running_sum

    fail = F.coalesce(F.col("event_type") == F.lit("fail"), F.lit(False))
    events = (logins.dropDuplicates(["id"]).where(F.col("user_name").isNotNull())
              .select("id", "user_name", "event_time", "event_type", F.when(fail, 0).otherwise(1).alias("ends")))
    numbered = running_sum(events, ["user_name"], ["event_time", "id"], "ends", "row", width)
    entered = numbered.where(F.col("event_type") == F.lit("success")).select(
        "id", "user_name", "event_time", (F.col("row") - 1).alias("row"))
    failed = numbered.where("ends = 0").select("user_name", "row", F.col("event_time").alias("failed_at"))
    recent = F.col("event_time") - F.col("failed_at") < F.lit(within_s)
    return (entered.join(failed, ["user_name", "row"]).groupBy("id", "user_name", "event_time")
            .agg(F.count("*").alias("failures"), F.min("failed_at").alias("first_failure"), F.count_if(recent).alias("recent"))
            .where(F.col("recent") >= count).drop("recent"))
