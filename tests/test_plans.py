"""Physical plans: native jobs stay in the JVM, single-partition steps only see
aggregated rows, and scans read only the columns a job needs."""

from __future__ import annotations

import re

import pytest

from eventide.plans import calls, enrich, ingest, logins, text, windows

NATIVE_JOBS = [
    windows.longest_call, windows.longest_call_out_of_order, windows.tumbling_call_count,
    windows.sliding_call_count, windows.tumbling_success_duration, windows.sliding_success_duration,
    windows.station_failure_rate_sliding, windows.arrival_tumbling_count, windows.arrival_sliding_count,
    calls.side_output_calls, calls.split_select_calls, calls.station_call_count, calls.aggregate_changelog,
    calls.sql_success_duration, calls.running_duration, calls.call_start_end, calls.dedup_redelivered_calls,
    calls.station_daily_summary, calls.caller_daily_usage, calls.top_stations_per_hour, calls.late_data_report,
    calls.approx_distinct_callers_per_station, calls.approx_call_duration_quantiles, calls.approx_top_callees,
    calls.replayed_watermark, calls.allowed_lateness_count, calls.late_calls, calls.gap_since_first_call,
    calls.gap_since_previous_call, logins.consecutive_login_failures, logins.login_failures_per_user_hour,
    logins.login_attack_alerts_stream, enrich.lookup_caller_names, enrich.enriched_call_detail,
    text.tokenize_lines, text.batch_word_count, text.running_word_count, text.top_words,
    ingest.parse_call_lines, ingest.union_call_streams, ingest.connect_pairs_and_lines,
    ingest.stream_as_table, ingest.kafka_read_values, ingest.kafka_read_pairs, ingest.topic_word_count,
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDTF", "BatchEvalPythonUDTF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _single_partition_inputs(plan: str):
    """For each single-partition exchange, the lines of the subtree under it."""
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            depth = len(line) - len(line.lstrip(" :+-"))
            sub = []
            for nxt in lines[i + 1:]:
                if len(nxt) - len(nxt.lstrip(" :+-")) <= depth:
                    break
                sub.append(nxt)
            yield line, sub


@pytest.mark.parametrize("job", NATIVE_JOBS, ids=[j.__name__ for j in NATIVE_JOBS])
def test_native_job_plan(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan
    for line, sub in _single_partition_inputs(plan):
        assert any(re.search(r"Aggregate|TakeOrderedAndProject|Limit", s) for s in sub), (line, plan)


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(calls.station_call_count(spark, sf001))
    assert "ReadSchema: struct<sid:string>" in plan
    plan = _plan(windows.longest_call(spark, sf001))
    assert "IsNotNull(duration)" in plan and "arrival_ts" not in plan
    plan = _plan(calls.replayed_watermark(spark, sf001))
    assert all(s == "struct<seq:bigint,call_time:bigint>" for s in re.findall(r"ReadSchema: (\S+)", plan))
