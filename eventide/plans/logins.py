"""Jobs over login events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import sequences, summaries
from eventide.session import work_dir
from eventide.sources.tables import read_table
from eventide.streaming import alerts
from eventide.streaming.batches import BatchFolders, in_order, start_replay
from eventide.streaming.word_count import run_to_end


def consecutive_login_failures(spark: SparkSession, data_dir: str, within_s: int = 10) -> DataFrame:
    """Three adjacent failed logins of one user within ``within_s`` seconds."""
    return sequences.consecutive_failures(read_table(spark, data_dir, "login_events"), 3, within_s)


def login_failures_per_user_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and UTC hour: login attempts and exact failures."""
    return summaries.login_failures_per_user_hour(read_table(spark, data_dir, "login_events"))


def login_break_ins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful logins straight after a burst of failures: accounts that an attack may have opened."""
    return sequences.break_ins(read_table(spark, data_dir, "login_events"))


# Three adjacent exact failures per user within 10 s (events deduplicated by id).
THREE_FAILURES_WITHIN_10S_SQL = """
WITH e AS (SELECT DISTINCT * FROM login_events WHERE user_name IS NOT NULL),
s AS (SELECT *, lead(id, 1) OVER w AS id2, lead(id, 2) OVER w AS id3,
             lead(event_time, 1) OVER w AS t2, lead(event_time, 2) OVER w AS t3,
             lead(event_type, 1) OVER w AS e2, lead(event_type, 2) OVER w AS e3
      FROM e WINDOW w AS (PARTITION BY user_name ORDER BY event_time, id))
SELECT id AS id1, user_name, id2, id3, event_time AS t1, t2, t3 FROM s
WHERE event_type = 'fail' AND e2 = 'fail' AND e3 = 'fail' AND t3 - event_time < 10
"""

# Attempts and exact failures per user and UTC hour.
LOGIN_FAILURES_PER_USER_HOUR_SQL = """
WITH e AS (SELECT DISTINCT * FROM login_events WHERE user_name IS NOT NULL)
SELECT user_name, event_time - ((event_time % 3600) + 3600) % 3600 AS hour, count(*) AS attempts,
       count_if(coalesce(event_type = 'fail', false)) AS failures
FROM e GROUP BY ALL
"""


def login_attack_alerts_stream(spark: SparkSession, data_dir: str, delay_s: int = 60, within_s: int = 10,
                               batches: int = 4) -> DataFrame:
    """Login bursts found on a live stream with a one-minute watermark: the
    recorded events stream in id order, in some micro-batches."""
    logins = read_table(spark, data_dir, "login_events")
    root = work_dir(spark, "login-attacks")
    found = BatchFolders(spark, f"{root}/found")
    run_to_end(start_replay(logins, in_order(logins, "id", batches),
                            lambda rows, batch: alerts.detect_login_attacks(found, rows, batch, delay_s, within_s), root))
    return alerts.login_attacks(found, delay_s, within_s)


# Matches among events not behind a 60 s watermark in id order.
THREE_FAILURES_ON_TIME_SQL = """
WITH d AS (SELECT DISTINCT * FROM login_events),
m AS (SELECT *, max(event_time) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 60 AS wm FROM d),
e AS (SELECT * FROM m WHERE (wm IS NULL OR event_time >= wm) AND user_name IS NOT NULL),
s AS (SELECT *, lead(id, 1) OVER w AS id2, lead(id, 2) OVER w AS id3,
             lead(event_time, 1) OVER w AS t2, lead(event_time, 2) OVER w AS t3,
             lead(event_type, 1) OVER w AS e2, lead(event_type, 2) OVER w AS e3
      FROM e WINDOW w AS (PARTITION BY user_name ORDER BY event_time, id))
SELECT id AS id1, user_name, id2, id3, event_time AS t1, t2, t3 FROM s
WHERE event_type = 'fail' AND e2 = 'fail' AND e3 = 'fail' AND t3 - event_time < 10
"""


def login_failure_sessions(spark: SparkSession, data_dir: str, gap_s: int = 60) -> DataFrame:
    """Bursts of failed logins per user separated by at least ``gap_s`` seconds."""
    return sequences.failure_sessions(read_table(spark, data_dir, "login_events"), gap_s)


# Failed-login sessions per user with a 60 s gap.
FAILURE_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM login_events WHERE user_name IS NOT NULL AND event_type = 'fail'),
p AS (SELECT *, lag(event_time) OVER (PARTITION BY user_name ORDER BY event_time, id) AS prev FROM e),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_time - prev >= 60 THEN 1 ELSE 0 END) OVER (
          PARTITION BY user_name ORDER BY event_time, id ROWS UNBOUNDED PRECEDING) AS sess FROM p)
SELECT user_name, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS failures
FROM s GROUP BY user_name, sess
"""

# Successes after three failures within 10 s, with the whole row of failures before them.
BREAK_INS_SQL = """
WITH e AS (SELECT DISTINCT * FROM login_events WHERE user_name IS NOT NULL),
s AS (SELECT *, coalesce(event_type = 'fail', false) AS failed, lag(event_time, 3) OVER w AS third,
             count_if(NOT coalesce(event_type = 'fail', false)) OVER (w ROWS UNBOUNDED PRECEDING) AS ends
      FROM e WINDOW w AS (PARTITION BY user_name ORDER BY event_time, id)),
f AS (SELECT user_name, ends, count(*) AS failures, min(event_time) AS first_failure FROM s WHERE failed GROUP BY ALL)
SELECT s.id, s.user_name, s.event_time, f.failures, f.first_failure
FROM s JOIN f ON s.user_name = f.user_name AND s.ends - 1 = f.ends
WHERE s.event_type = 'success' AND f.failures >= 3 AND s.event_time - s.third < 10
"""
