"""Random small inputs: stateful operators against row-by-row models."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventide.operators import alerts, gaps, lateness, sequences
from eventide.operators.running import running_sum

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
CALLS = "seq bigint, sid string, call_out string, call_in string, call_type string, call_time bigint, duration bigint"

call_rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.sampled_from(["fail", "busy", "success", "FAIL", None]),
              st.integers(0, 40)),
    min_size=1, max_size=25)

def _calls(spark, rows, scale=1000):
    data = [(i * 7, "s", k, k, t, c * scale, 1) for i, (k, t, c) in enumerate(rows)]
    return spark.createDataFrame(data, CALLS), data

@SETTINGS
@given(rows=call_rows, width=st.sampled_from([7, 14, 50, 1 << 20]))
def test_gaps_match_state_model(spark, rows, width):
    df, data = _calls(spark, rows)
    first, prev, expect_first, expect_prev = {}, {}, [], []
    for seq, _, key, _, _, t, _ in data:
        if first.get(key):
            expect_first.append((seq, abs(t - first[key])))
        elif t != 0:
            first[key] = t
        if key in prev and abs(t - prev[key]) != 0:
            expect_prev.append((seq, abs(t - prev[key])))
        prev[key] = t
    assert sorted((r.seq, r.gap) for r in gaps.gap_since_first(df).collect()) == sorted(expect_first)
    got = gaps.gap_since_previous(df, width=width).collect()
    assert sorted((r.seq, r.gap) for r in got) == sorted(expect_prev)

@SETTINGS
@given(rows=call_rows, horizon=st.sampled_from([3000, 8000]), bucket=st.sampled_from([2000, 5000, 60_000]))
def test_alerts_match_state_model(spark, rows, horizon, bucket):
    df, data = _calls(spark, rows)
    by_key = defaultdict(list)
    for seq, _, _, key, kind, t, _ in data:
        by_key[key].append((t, seq, kind))
    expected = []
    for key, items in by_key.items():
        deadline = None
        for t, _, kind in sorted(items):
            if deadline is not None and t >= deadline:
                expected.append((key, deadline))
                deadline = None
            if kind == "fail":
                deadline = t + horizon if deadline is None else deadline
            else:
                deadline = None
        if deadline is not None:
            expected.append((key, deadline))
    got = alerts.failure_alerts(df, horizon, bucket_ms=bucket).collect()
    assert sorted((r.call_in, r.alert_time) for r in got) == sorted(expected)

login_rows = st.lists(st.tuples(st.sampled_from(["u", "v"]), st.sampled_from(["fail", "success", "Fail"]),
                                st.integers(0, 60)), min_size=1, max_size=25)

@SETTINGS
@given(rows=login_rows, bucket=st.sampled_from([11, 13, 25, 3600]))
def test_login_matches_follow_adjacency(spark, rows, bucket):
    data = [(i, u, kind, t) for i, (u, kind, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "id bigint, user_name string, event_type string, event_time bigint")
    per_user = defaultdict(list)
    for i, u, kind, t in data:
        per_user[u].append((t, i, kind))
    expected = []
    for u, events in per_user.items():
        events.sort()
        for j in range(len(events) - 2):
            trio = events[j:j + 3]
            if all(e[2] == "fail" for e in trio) and trio[2][0] - trio[0][0] < 10:
                expected.append(tuple(e[1] for e in trio))
    got = sequences.consecutive_failures(df, bucket_s=bucket).collect()
    assert sorted((r.id1, r.id2, r.id3) for r in got) == sorted(expected)

@SETTINGS
@given(times=st.lists(st.integers(0, 60), min_size=1, max_size=25))
def test_lateness_matches_replay_model(spark, times):
    data = [(i, "s", "a", "b", "busy", t * 1000, 0) for i, t in enumerate(times)]
    df = spark.createDataFrame(data, CALLS)
    seen, on_time, refires, late = None, defaultdict(int), defaultdict(list), []
    for seq, *_, t, _ in data:
        wm = None if seen is None else seen - 2000
        last_start = t - t % 5000
        kinds = []
        for start in (last_start - 5000, last_start):
            last = start + 10_000 - 1
            if wm is None or wm < last:
                on_time[start] += 1
                kinds.append("on")
            elif wm < last + 5000:
                refires[start].append(seq)
                kinds.append("re")
            else:
                kinds.append("ex")
        if kinds == ["ex", "ex"]:
            late.append(seq)
        seen = t if seen is None else max(seen, t)
    expected = [(s, "on_time", None, n) for s, n in on_time.items()]
    for s, seqs in refires.items():
        expected += [(s, "refire", q, on_time.get(s, 0) + k + 1) for k, q in enumerate(sorted(seqs))]
    got = lateness.lateness_firings(df).collect()
    key = lambda r: (r[0], r[1], -1 if r[2] is None else r[2], r[3])
    assert sorted(((r.window_start, r.kind, r.seq, r.log_count) for r in got), key=key) == sorted(expected, key=key)
    assert sorted(r.seq for r in lateness.late_rows(df).collect()) == late

@SETTINGS
@given(values=st.lists(st.tuples(st.sampled_from(["x", "y"]), st.one_of(st.none(), st.integers(-5, 5))),
                       min_size=1, max_size=30),
       width=st.sampled_from([1, 3, 10, 1 << 20]))
def test_running_sum_matches_prefix_model(spark, values, width):
    data = [(i * 3, k, v) for i, (k, v) in enumerate(values)]
    df = spark.createDataFrame(data, "seq bigint, k string, v bigint")
    totals, expected = defaultdict(int), {}
    for seq, k, v in data:
        totals[k] += v or 0
        expected[seq] = totals[k]
    got = {r.seq: r.t for r in running_sum(df, ["k"], ["seq"], "v", "t", width).collect()}
    assert got == expected


@SETTINGS
@given(rows=call_rows, bucket=st.sampled_from([3000, 7000, 60_000]))
def test_failure_runs_match_model(spark, rows, bucket):
    df, data = _calls(spark, rows)
    by_key = defaultdict(list)
    for seq, _, _, key, kind, t, _ in data:
        by_key[key].append((t, seq, kind))
    expected = []
    for key, items in by_key.items():
        run = []
        for t, _, kind in sorted(items):
            if kind == "fail":
                run.append(t)
                continue
            if run:
                expected.append((key, run[0], run[-1], len(run), kind))
            run = []
        if run:
            expected.append((key, run[0], run[-1], len(run), None))
    got = alerts.failure_runs(df, bucket_ms=bucket).collect()
    key = lambda r: tuple((0, "") if v is None else (1, v) for v in r)
    assert sorted(((r.call_in, r.run_start, r.run_end, r.failures, r.ended_by) for r in got), key=key) == \
        sorted(expected, key=key)


@SETTINGS
@given(rows=login_rows, width=st.sampled_from([5, 17, 1 << 20]))
def test_failure_sessions_match_model(spark, rows, width):
    data = [(i, u, kind, t) for i, (u, kind, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "id bigint, user_name string, event_type string, event_time bigint")
    per_user = defaultdict(list)
    for i, u, kind, t in data:
        if kind == "fail":
            per_user[u].append((t, i))
    expected = []
    for u, events in per_user.items():
        events.sort()
        start = prev = events[0][0]
        n = 1
        for t, _ in events[1:]:
            if t - prev >= 10:
                expected.append((u, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        expected.append((u, start, prev, n))
    got = sequences.failure_sessions(df, gap_s=10, width=width).collect()
    assert sorted((r.user_name, r.session_start, r.session_end, r.failures) for r in got) == sorted(expected)


@SETTINGS
@given(rows=login_rows, steps=st.sampled_from([2, 4]), bucket=st.sampled_from([13, 3600]))
def test_adjacent_matches_of_other_lengths(spark, rows, steps, bucket):
    from pyspark.sql import functions as F

    data = [(i, u, kind, t) for i, (u, kind, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "id bigint, user_name string, event_type string, event_time bigint")
    per_user = defaultdict(list)
    for i, u, kind, t in data:
        per_user[u].append((t, i, kind))
    expected = []
    for u, events in per_user.items():
        events.sort()
        for j in range(len(events) - steps + 1):
            run = events[j:j + steps]
            if all(e[2] == "fail" for e in run) and run[-1][0] - run[0][0] < 10:
                expected.append(tuple(e[1] for e in run))
    fail = F.col("event_type") == F.lit("fail")
    got = sequences.adjacent_matches(df, "user_name", "event_time", "id", [fail] * steps, 10, bucket).collect()
    assert sorted(tuple(r[f"id{k + 1}"] for k in range(steps)) for r in got) == sorted(expected)
