"""Jobs over the call log: routing, aggregates, summaries, gaps, alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.calls import CALL_COLUMNS, is_success
from eventide.functions.timeutil import utc_text
from eventide.operators import aggregates, alerts, approx, dedup, gaps, lateness, routing, summaries
from eventide.operators.watermark import replayed_watermarks
from eventide.session import work_dir
from eventide.sinks import files
from eventide.sources.tables import read_table
from eventide.streaming import alerts as live_alerts
from eventide.streaming.batches import BatchFolders, in_order, start_replay
from eventide.streaming.word_count import run_to_end

CALL_FIELDS = ["seq", *CALL_COLUMNS]


def _calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "call_log")


def side_output_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful calls to the ``main`` route, all others to ``not_success``.

    One pass writes both outputs; the result is what readers of the two see.
    """
    routed = routing.route_by_success(_calls(spark, data_dir).select(*CALL_FIELDS))
    path = work_dir(spark, "call-routes")
    files.write_routes(routed, path)
    main, other = (files.read_route(spark, path, route, schema=routed.schema).withColumn("route", F.lit(route))
                   for route in (routing.MAIN, routing.NOT_SUCCESS))
    return main.unionByName(other).select("seq", "route", *CALL_COLUMNS)


# Branch rules of the split/select job: tag name -> predicate.
def branch_rules():
    success = is_success(F.col("call_type"))
    return {"Success": success, "NO Success": ~success}


def split_select_calls(spark: SparkSession, data_dir: str,
                       wanted: tuple[str, ...] = ("Success", "NO Success")) -> DataFrame:
    """Tag calls with branch names and select the wanted branches."""
    rules = branch_rules()
    tagged = routing.tag_rows(_calls(spark, data_dir).select("seq", "call_type"), rules)
    return routing.select_branches(tagged, rules, wanted).select("seq", "tag")


def station_call_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per station, every outcome, as ``log_count``."""
    return aggregates.station_counts(_calls(spark, data_dir).select("sid"))


def aggregate_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-station count as add and retract rows, one change per call."""
    return aggregates.count_changelog(_calls(spark, data_dir))


def sql_success_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful seconds per station through SQL, as ``d_c``."""
    return aggregates.sql_success_duration(spark, _calls(spark, data_dir))


def running_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per successful call, its station's running total of seconds."""
    return aggregates.running_success_duration(_calls(spark, data_dir))


def call_start_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful calls with start and end as UTC text."""
    ok = _calls(spark, data_dir).where(is_success(F.col("call_type")))
    end_ms = F.col("call_time") + F.col("duration") * F.lit(1000)
    return ok.select("seq", "call_out", "call_in", utc_text(F.col("call_time")).alias("start_time"),
                     utc_text(end_ms).alias("end_time"))


def dedup_redelivered_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct call content once, at its first arrival."""
    return dedup.first_arrivals(_calls(spark, data_dir).select(*CALL_FIELDS))


def station_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and UTC day: calls by outcome, successful seconds and success ratio."""
    return summaries.station_daily_summary(_calls(spark, data_dir))


def caller_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per caller and UTC day: successful calls and their total seconds."""
    return summaries.caller_daily_usage(_calls(spark, data_dir))


def top_stations_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five busiest stations of each UTC hour of call time."""
    return summaries.top_stations_per_hour(_calls(spark, data_dir))


def late_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and UTC day: calls behind a 3 s watermark and the worst lag."""
    return summaries.late_data_report(_calls(spark, data_dir))


def approx_distinct_callers_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct callers per station and UTC day (HLL sketch)."""
    return approx.distinct_callers(_calls(spark, data_dir))


def approx_call_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: successful calls and approximate p50, p95, p99 of their duration."""
    return approx.duration_quantiles(_calls(spark, data_dir))


def approx_top_callees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Callees receiving at least 0.5 % of a UTC day's calls, with their counts."""
    return approx.heavy_callees(_calls(spark, data_dir))


def replayed_watermark(spark: SparkSession, data_dir: str, delay_ms: int = 3000) -> DataFrame:
    """Each call's bounded and ascending watermark at arrival."""
    return replayed_watermarks(_calls(spark, data_dir).select("seq", "call_time"), delay_ms)


def allowed_lateness_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding counts per station with 5 s allowed lateness and refirings."""
    return lateness.lateness_firings(_calls(spark, data_dir))


def late_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls too late for all of their windows, even with allowed lateness."""
    calls = _calls(spark, data_dir).select(*CALL_FIELDS)
    return lateness.late_rows(calls)


def gap_since_first_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per caller, the gap from the first stored call time to every later call."""
    return gaps.gap_since_first(_calls(spark, data_dir))


def gap_since_previous_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per caller, the non-zero gap to the previous call in arrival order."""
    return gaps.gap_since_previous(_calls(spark, data_dir))


def callee_alert_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time from the first failure of a run to each of its alerts, to tune the alert horizon."""
    return alerts.alert_latency(_calls(spark, data_dir))


def failure_alerts(spark: SparkSession, data_dir: str, horizon_ms: int = 8000) -> DataFrame:
    """Alerts for callees with a failure and no other outcome within the horizon."""
    return alerts.failure_alerts(_calls(spark, data_dir), horizon_ms)


# ---------------------------------------------------------------------------
# SQL (DuckDB, tables as views under their names) stating what each
# job above returns; the tests compare the jobs with these.
# ---------------------------------------------------------------------------

# Route of every call: main for exact success, otherwise not_success.
SUCCESS_ROUTES_SQL = """
SELECT seq, CASE WHEN call_type = 'success' THEN 'main' ELSE 'not_success' END AS route,
       sid, call_out, call_in, call_type, call_time, duration
FROM call_log
"""

# Branch tag of every call.
SUCCESS_BRANCH_TAGS_SQL = """
SELECT seq, CASE WHEN call_type = 'success' THEN 'Success' ELSE 'NO Success' END AS tag FROM call_log
"""

# Calls per station.
CALLS_PER_STATION_SQL = "SELECT sid, count(*) AS log_count FROM call_log GROUP BY sid"

# The per-station count as a changelog of retractions and additions.
STATION_COUNT_CHANGELOG_SQL = """
WITH c AS (SELECT seq, sid, row_number() OVER (PARTITION BY sid ORDER BY seq) AS c FROM call_log)
SELECT seq, true AS is_add, sid, c AS log_count FROM c
UNION ALL
SELECT seq, false AS is_add, sid, c - 1 AS log_count FROM c WHERE c > 1
"""

# Successful seconds per station.
SUCCESS_SECONDS_PER_STATION_SQL = """
SELECT sid, CAST(sum(duration) AS BIGINT) AS d_c FROM call_log WHERE call_type = 'success' GROUP BY sid
"""

# Running successful seconds per station in arrival order.
RUNNING_SUCCESS_SECONDS_SQL = """
SELECT seq, sid, CAST(sum(coalesce(duration, 0)) OVER (PARTITION BY sid ORDER BY seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total
FROM call_log WHERE call_type = 'success'
"""

# Start and end of successful calls as UTC text.
CALL_START_END_TEXT_SQL = """
SELECT seq, call_out, call_in,
       strftime(make_timestamp(call_time * 1000), '%Y-%m-%d %H:%M:%S') AS start_time,
       strftime(make_timestamp((call_time + duration * 1000) * 1000), '%Y-%m-%d %H:%M:%S') AS end_time
FROM call_log WHERE call_type = 'success'
"""

# First arrival of every distinct call content.
FIRST_ARRIVAL_PER_CONTENT_SQL = """
SELECT seq, sid, call_out, call_in, call_type, call_time, duration FROM call_log
QUALIFY row_number() OVER (PARTITION BY sid, call_out, call_in, call_type, call_time, duration ORDER BY seq) = 1
"""

_DAY = "(DATE '1970-01-01' + CAST(floor(call_time / 86400000.0) AS INTEGER))"

# Per station and UTC day: calls by outcome, successful seconds, success ratio.
STATION_DAY_SUMMARY_SQL = f"""
SELECT sid, {_DAY} AS day, count(*) AS calls,
       count_if(coalesce(call_type = 'success', false)) AS successes, count_if(coalesce(call_type = 'fail', false)) AS fails,
       count_if(coalesce(call_type = 'busy', false)) AS busy, count_if(coalesce(call_type = 'barring', false)) AS barring,
       count_if(call_type IS NULL OR call_type NOT IN ('success', 'fail', 'busy', 'barring')) AS other,
       CAST(coalesce(sum(CASE WHEN call_type = 'success' THEN duration END), 0) AS BIGINT) AS success_seconds,
       count_if(coalesce(call_type = 'success', false)) / count(*) AS success_ratio
FROM call_log GROUP BY ALL
"""

# Per caller and UTC day: successful calls and seconds.
CALLER_DAY_USAGE_SQL = f"""
SELECT call_out, {_DAY} AS day, count(*) AS calls, CAST(coalesce(sum(duration), 0) AS BIGINT) AS seconds
FROM call_log WHERE call_type = 'success' GROUP BY ALL
"""

# Five busiest stations per UTC hour.
TOP_STATIONS_PER_HOUR_SQL = """
WITH c AS (SELECT call_time - ((call_time % 3600000) + 3600000) % 3600000 AS hour, sid, count(*) AS calls
           FROM call_log GROUP BY ALL),
r AS (SELECT hour, CAST(row_number() OVER (PARTITION BY hour ORDER BY calls DESC, sid ASC) AS INTEGER) AS rank,
             sid, calls FROM c)
SELECT * FROM r WHERE rank <= 5
"""

# Rows behind a 3 s watermark per station and UTC day.
LATE_ROWS_PER_STATION_DAY_SQL = f"""
WITH m AS (SELECT *, max(call_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
           FROM call_log),
l AS (SELECT *, coalesce(call_time < m - 3000, false) AS late FROM m)
SELECT sid, {_DAY} AS day, count(*) AS rows, count_if(late) AS late_rows,
       max(CASE WHEN late THEN m - call_time END) AS max_lateness
FROM l GROUP BY ALL
"""

# Bounded (3 s) and ascending watermarks per call.
REPLAYED_WATERMARKS_SQL = """
WITH m AS (SELECT seq, call_time,
                  max(call_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
           FROM call_log)
SELECT seq, call_time, m - 3000 AS wm_bounded, m - 1 AS wm_ascending,
       coalesce(call_time < m - 3000, false) AS behind
FROM m
"""

# Firings of 10 s / 5 s windows with a 2 s watermark and 5 s allowed lateness.
LATENESS_FIRINGS_SQL = """
WITH m AS (SELECT sid, seq, call_time,
                  max(call_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm
           FROM call_log),
p AS (SELECT sid, seq, wm, call_time - ((call_time % 5000) + 5000) % 5000 - k * 5000 AS window_start
      FROM m, (VALUES (0), (1)) AS t(k)),
c AS (SELECT *, window_start + 10000 AS window_end,
             CASE WHEN wm IS NULL OR wm < window_start + 9999 THEN 'on_time'
                  WHEN wm < window_start + 9999 + 5000 THEN 'refire' ELSE 'expired' END AS kind
      FROM p),
o AS (SELECT sid, window_start, window_end, count(*) AS n FROM c WHERE kind = 'on_time' GROUP BY ALL)
SELECT sid, window_start, window_end, 'on_time' AS kind, CAST(NULL AS BIGINT) AS seq, n AS log_count FROM o
UNION ALL
SELECT r.sid, r.window_start, r.window_end, 'refire' AS kind, r.seq,
       coalesce(o.n, 0) + row_number() OVER (PARTITION BY r.sid, r.window_start ORDER BY r.seq) AS log_count
FROM c AS r LEFT JOIN o ON r.sid = o.sid AND r.window_start = o.window_start
WHERE r.kind = 'refire'
"""

# Calls expired in both of their windows (2 s watermark, 5 s lateness).
EXPIRED_CALLS_SQL = """
WITH m AS (SELECT *, max(call_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm
           FROM call_log)
SELECT seq, sid, call_out, call_in, call_type, call_time, duration FROM m
WHERE wm >= call_time - ((call_time % 5000) + 5000) % 5000 + 10000 - 1 + 5000
"""

# Gap from each caller's first stored (non-zero) time, in arrival order.
GAP_FROM_FIRST_CALL_SQL = """
WITH f AS (SELECT seq, call_out, call_time,
                  first_value(CASE WHEN call_time <> 0 THEN call_time END IGNORE NULLS) OVER (
                      PARTITION BY call_out ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS f
           FROM call_log)
SELECT seq, call_out, abs(call_time - f) AS gap FROM f WHERE f IS NOT NULL
"""

# Non-zero gap to each caller's previous call in arrival order.
GAP_FROM_PREVIOUS_CALL_SQL = """
WITH p AS (SELECT seq, call_out, call_time, lag(call_time) OVER (PARTITION BY call_out ORDER BY seq) AS p
           FROM call_log)
SELECT seq, call_out, abs(call_time - p) AS gap FROM p WHERE p IS NOT NULL AND call_time <> p
"""


def callee_failure_alerts_stream(spark: SparkSession, data_dir: str, delay_ms: int = 3000, horizon_ms: int = 8000,
                                 batches: int = 4) -> DataFrame:
    """Failure alerts raised on a live stream with a 3 s watermark: the recorded
    calls stream in order of arrival, in some micro-batches."""
    recorded = _calls(spark, data_dir).select("seq", "call_in", "call_type", "call_time")
    root = work_dir(spark, "failing-callees")
    found = BatchFolders(spark, f"{root}/found")
    run_to_end(start_replay(recorded, in_order(recorded, "seq", batches),
                            lambda rows, batch: live_alerts.detect_failing_callees(found, rows, batch, delay_ms, horizon_ms),
                            root))
    return live_alerts.failing_callees(found, horizon_ms)


def callee_failure_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive failed calls per callee, to size the alert horizon."""
    return alerts.failure_runs(_calls(spark, data_dir))


# Runs of consecutive failed calls per callee, in (call_time, seq) order.
FAILURE_RUNS_SQL = """
WITH r AS (SELECT call_in, call_time, call_type, coalesce(call_type = 'fail', false) AS f,
                  sum(CASE WHEN coalesce(call_type = 'fail', false) THEN 0 ELSE 1 END) OVER (
                      PARTITION BY call_in ORDER BY call_time, seq ROWS UNBOUNDED PRECEDING)
                  - CASE WHEN coalesce(call_type = 'fail', false) THEN 0 ELSE 1 END AS run_id
           FROM call_log WHERE call_in IS NOT NULL)
SELECT call_in, min(call_time) FILTER (WHERE f) AS run_start, max(call_time) FILTER (WHERE f) AS run_end,
       count_if(f) AS failures, max(call_type) FILTER (WHERE NOT f) AS ended_by
FROM r GROUP BY call_in, run_id HAVING count_if(f) > 0
"""
