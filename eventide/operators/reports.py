"""Human-readable report lines for window results, alerts and login matches.

Every line is built with ``format_string`` on the JVM, one row per result,
with the report ``kind``, the ``subject`` it is about and the event time
``at`` (epoch ms) it refers to, so reports can be sorted or filtered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.timeutil import utc_text


def window_lines(longest: DataFrame) -> DataFrame:
    """Lines for longest-call window results."""
    line = F.format_string("station %s, window %s to %s: longest call %s -> %s, %d s, started %s (seq %d)",
                           "sid", utc_text(F.col("window_start")), utc_text(F.col("window_end")),
                           "call_out", F.coalesce("call_in", F.lit("unknown")), "duration",
                           utc_text(F.col("call_time")), "seq")
    return longest.select(F.lit("longest_call").alias("kind"), F.col("sid").alias("subject"),
                          F.col("window_start").alias("at"), line.alias("line"))


def alert_lines(alerts: DataFrame) -> DataFrame:
    """Lines for callee failure alerts."""
    line = F.format_string("callee %s: a failed call had no other outcome before %s",
                           "call_in", utc_text(F.col("alert_time")))
    return alerts.select(F.lit("failure_alert").alias("kind"), F.col("call_in").alias("subject"),
                         F.col("alert_time").alias("at"), line.alias("line"))


def match_lines(matches: DataFrame) -> DataFrame:
    """Lines for three-failed-login matches (times in epoch seconds)."""
    line = F.format_string("user %s: failed logins at %s, %s and %s (events %d, %d, %d)",
                           "user_name", utc_text(F.col("t1") * 1000), utc_text(F.col("t2") * 1000),
                           utc_text(F.col("t3") * 1000), "id1", "id2", "id3")
    return matches.select(F.lit("login_failures").alias("kind"), F.col("user_name").alias("subject"),
                          (F.col("t1") * 1000).alias("at"), line.alias("line"))


def report(longest: DataFrame, alerts: DataFrame, matches: DataFrame) -> DataFrame:
    """All report lines: ``kind, subject, at, line``."""
    return window_lines(longest).unionByName(alert_lines(alerts)).unionByName(match_lines(matches))
