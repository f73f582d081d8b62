"""Reporting and planning jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import alerts, forecast, reports, sequences, silences, traffic, windows
from eventide.plans.subscribers import CONNECTED_CALLS_CTE
from eventide.sources.tables import read_table


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lines for the longest calls per window, failure alerts and login bursts."""
    calls = read_table(spark, data_dir, "call_log")
    logins = read_table(spark, data_dir, "login_events")
    return reports.report(windows.longest_per_window(calls), alerts.failure_alerts(calls),
                          sequences.consecutive_failures(logins))


def station_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-hour call volume forecast per station."""
    return forecast.next_hour_forecast(read_table(spark, data_dir, "call_log"))


def station_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per station and UTC hour without gaps, the input of capacity planning."""
    return forecast.dense_hourly_counts(read_table(spark, data_dir, "call_log"))


def arrival_window_process(spark: SparkSession, data_dir: str, size: str = "5 seconds") -> DataFrame:
    """Each station's 5 s arrival windows handed whole to a function that
    returns their number of calls."""
    calls = read_table(spark, data_dir, "call_log").select(
        "seq", "sid", "call_out", "call_in", "call_type", "call_time", "duration", "arrival_ts")
    return windows.process_windows(calls, ["sid"], "arrival_ts", size, count_rows, "bigint", out="calls")


def count_rows(key, window_start, window_end, rows) -> int:
    """The window function of :func:`arrival_window_process`: the number of rows."""
    return len(rows["seq"])


def station_load_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, the forecast's mean absolute error on held-out hours,
    next to a last-hour baseline."""
    return forecast.backtest(read_table(spark, data_dir, "call_log"))


def station_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic per station and hour in erlangs, and its peak of calls at once, to size channels."""
    return traffic.hourly_traffic(read_table(spark, data_dir, "call_log"))


def station_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and day, the silence least expected at that time of day, to spot outages."""
    return silences.unlikeliest_silences(read_table(spark, data_dir, "call_log"))


# Calls per station for every hour (epoch ms) from the first to the last of all stations.
HOURLY_LOAD_SQL = """
WITH c AS (SELECT sid, call_time - ((call_time % 3600000) + 3600000) % 3600000 AS hour, count(*) AS calls
           FROM call_log WHERE call_time <> 0 GROUP BY ALL),
g AS (SELECT sid, hour FROM (SELECT DISTINCT sid FROM call_log),
             (SELECT unnest(generate_series(min(hour), max(hour), 3600000)) AS hour FROM c))
SELECT g.sid, g.hour, coalesce(c.calls, 0) AS calls
FROM g LEFT JOIN c ON g.sid IS NOT DISTINCT FROM c.sid AND g.hour = c.hour
"""

# Held-out error of the next-hour forecast per station, and of a last-hour baseline.
FORECAST_BACKTEST_SQL = """
WITH c AS (SELECT sid, call_time - ((call_time % 3600000) + 3600000) % 3600000 AS hour, count(*) AS calls
           FROM call_log WHERE call_time <> 0 GROUP BY ALL),
sp AS (SELECT sid, min(hour) AS f, (SELECT max(hour) FROM c) AS l FROM c GROUP BY sid),
g AS (SELECT sid, f, unnest(generate_series(f, l, 3600000)) AS hour FROM sp),
d AS (SELECT g.sid, g.f, g.hour, coalesce(c.calls, 0) AS calls FROM g LEFT JOIN c ON g.sid IS NOT DISTINCT FROM c.sid AND g.hour = c.hour),
s AS (SELECT sid, calls, least(7, floor((hour - f) / 86400000)) AS have_days,
             coalesce(lag(calls, 24) OVER w, 0) + coalesce(lag(calls, 48) OVER w, 0) + coalesce(lag(calls, 72) OVER w, 0) + coalesce(lag(calls, 96) OVER w, 0) + coalesce(lag(calls, 120) OVER w, 0) + coalesce(lag(calls, 144) OVER w, 0) + coalesce(lag(calls, 168) OVER w, 0) AS s_sum,
             (coalesce(lag(calls, 1) OVER w, 0) + coalesce(lag(calls, 2) OVER w, 0)
              + coalesce(lag(calls, 3) OVER w, 0)) / 3.0 AS recent,
             lag(calls, 1) OVER w AS last_hour
      FROM d WINDOW w AS (PARTITION BY sid ORDER BY hour))
SELECT sid, count(*) AS hours, avg(abs(0.5 * s_sum / have_days + 0.5 * recent - calls)) AS mae_forecast,
       avg(abs(last_hour - calls)) AS mae_last_hour
FROM s WHERE have_days >= 1 GROUP BY sid
"""

# Busy time per station and hour, and the most calls at once at the hour's start or at a call's.
HOURLY_TRAFFIC_SQL = f"""
WITH {CONNECTED_CALLS_CTE},
h AS (SELECT *, unnest(range(call_time - ((call_time % 3600000) + 3600000) % 3600000, ends, 3600000)) AS hour FROM c),
b AS (SELECT sid, hour, sum(least(ends, hour + 3600000) - greatest(call_time, hour)) AS busy_ms FROM h GROUP BY ALL),
i AS (SELECT DISTINCT sid, hour, greatest(call_time, hour) AS at FROM h),
n AS (SELECT i.sid, i.hour, i.at, count(*) AS calls FROM i JOIN h ON h.sid = i.sid AND h.hour = i.hour
        AND h.call_time <= i.at AND h.ends > i.at GROUP BY ALL),
p AS (SELECT sid, hour, max(calls) AS peak_calls FROM n GROUP BY ALL)
SELECT sid, hour, CAST(busy_ms AS BIGINT) AS busy_ms, busy_ms / 3600000.0 AS erlangs, peak_calls FROM b JOIN p USING (sid, hour)
"""

# Every silence with the calls usual in each hour it touches; the heaviest per station and day.
UNLIKELIEST_SILENCES_SQL = """
WITH c AS (SELECT sid, call_time AS ms, CAST(floor(call_time / 3600000.0) AS BIGINT) AS h FROM call_log WHERE call_time <> 0),
l AS (SELECT max(ms) AS latest, floor(max(ms) / 86400000.0) - floor(min(ms) / 86400000.0) + 1 AS dates FROM c),
u AS (SELECT sid, (h % 24 + 24) % 24 AS hour, count(*) AS calls FROM c GROUP BY ALL),
s AS (SELECT sid, ms AS silent_from, h, lead(ms) OVER (PARTITION BY sid ORDER BY ms) AS silent_to FROM (SELECT DISTINCT * FROM c)),
e AS (SELECT s.*, dates, coalesce(silent_to, latest) AS until, unnest(range(h * 3600000, coalesce(silent_to, latest), 3600000)) AS start
      FROM s, l WHERE silent_to IS NOT NULL OR silent_from < latest),
w AS (SELECT e.sid, silent_from, silent_to, dates,
             sum(coalesce(calls, 0) * (least(until, start + 3600000) - greatest(silent_from, start))) AS weight
      FROM e LEFT JOIN u ON u.sid = e.sid AND u.hour = (start // 3600000 % 24 + 24) % 24 GROUP BY ALL)
SELECT sid, CAST(make_timestamp(silent_from * 1000) AS DATE) AS day, silent_from, silent_to,
       weight / (dates * 3600000.0) AS expected_calls
FROM w QUALIFY row_number() OVER (PARTITION BY sid, day ORDER BY weight DESC, silent_from) = 1
"""
