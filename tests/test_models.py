"""Jobs without result SQL, checked against brute-force Python models."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import duckdb
import pyarrow.parquet as pq
import pytest

from eventide.plans import calls, ingest
from tests.compare import assert_same_rows, spark_rows


def _table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def failure_alert_model(rows, horizon=8000):
    """Row-by-row automaton per callee, in (call_time, seq) order."""
    by_key = defaultdict(list)
    for r in rows:
        if r["call_in"] is not None:
            by_key[r["call_in"]].append(r)
    alerts = []
    for key, items in by_key.items():
        deadline = None
        for r in sorted(items, key=lambda r: (r["call_time"], r["seq"])):
            t = r["call_time"]
            if deadline is not None and t >= deadline:
                alerts.append((key, deadline))
                deadline = None
            if r["call_type"] == "fail":
                if deadline is None:
                    deadline = t + horizon
            else:
                deadline = None
        if deadline is not None:
            alerts.append((key, deadline))
    return alerts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_failure_alerts_match_row_model(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    expected = failure_alert_model(_table(data_dir, "call_log"))
    assert expected
    assert_same_rows(spark_rows(calls.failure_alerts(spark, data_dir)), (["call_in", "alert_time"], expected))


def drop_late(rows, order, time, delay):
    """Rows not behind the replayed watermark, in arrival order."""
    kept, seen = [], None
    for r in sorted(rows, key=lambda r: r[order]):
        if seen is None or r[time] >= seen - delay:
            kept.append(r)
        seen = r[time] if seen is None else max(seen, r[time])
    return kept


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_live_failure_alerts_match_row_model(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    expected = failure_alert_model(drop_late(_table(data_dir, "call_log"), "seq", "call_time", 3000))
    assert_same_rows(spark_rows(calls.callee_failure_alerts_stream(spark, data_dir)),
                     (["call_in", "alert_time"], expected))


def _text(b):
    return None if b is None else b.decode("utf-8", "replace")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_topic_reads_decode_like_python(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    recs = _table(data_dir, "topic_records")
    seen = {}
    for r in recs:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    pairs = [(t, p, o, _text(r["key"]) if r["key"] is not None else "null",
              _text(r["value"]) if r["value"] is not None else "null") for (t, p, o), r in seen.items()]
    assert_same_rows(spark_rows(ingest.kafka_read_pairs(spark, data_dir)),
                     (["topic", "partition", "offset", "key", "value"], pairs))
    values = [(p, o, _text(r["value"])) for (t, p, o), r in seen.items() if t == "words"]
    assert_same_rows(spark_rows(ingest.kafka_read_values(spark, data_dir)),
                     (["partition", "offset", "value"], values))
    counts = Counter(v for (_, _, v) in values if v is not None)
    assert_same_rows(spark_rows(ingest.topic_word_count(spark, data_dir)),
                     (["word", "count"], list(counts.items())))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_topic_ingest_keeps_each_valid_record_once(spark, data_root, folder):
    from eventide.functions.calls import CALL_COLUMNS
    from eventide.operators.parse import valid_calls
    from eventide.plans import streams

    data_dir = f"{data_root}/{folder}"
    recs = _table(data_dir, "topic_records")
    seen = {}
    for r in recs:
        if r["topic"] == "call-lines":
            seen.setdefault((r["partition"], r["offset"]), r)
    lines = spark.createDataFrame([(p, o, _text(r["value"])) for (p, o), r in seen.items()],
                                  "partition int, offset bigint, line string")
    expected = valid_calls(lines, keep=("partition", "offset")).select("partition", "offset", *CALL_COLUMNS)
    assert expected.count() > 0
    assert_same_rows(spark_rows(streams.kafka_call_ingest(spark, data_dir)), spark_rows(expected))


def _duck(sql, data_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW call_log AS SELECT * FROM read_parquet('{data_dir}/call_log.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_callers_within_five_percent(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    exact = {(s, d): n for s, d, n in _duck(
        "SELECT sid, CAST(DATE '1970-01-01' + CAST(floor(call_time / 86400000.0) AS INTEGER) AS DATE), "
        "count(DISTINCT call_out) FROM call_log GROUP BY ALL", data_dir)}
    got = {(r.sid, r.day): r.callers for r in calls.approx_distinct_callers_per_station(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duration_quantiles_within_one_percent_rank(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    per_sid = defaultdict(list)
    for r in _table(data_dir, "call_log"):
        if r["call_type"] == "success" and r["duration"] is not None:
            per_sid[r["sid"]].append(r["duration"])
    got = {r.sid: r for r in calls.approx_call_duration_quantiles(spark, data_dir).collect()}
    assert got.keys() == per_sid.keys()
    for sid, values in per_sid.items():
        values.sort()
        n = len(values)
        row = got[sid]
        assert row.n == n
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= tol, (sid, q, v)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_callees_meet_thresholds(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    counts = _duck("SELECT CAST(DATE '1970-01-01' + CAST(floor(call_time / 86400000.0) AS INTEGER) AS DATE) d, "
                   "call_in, count(*) FROM call_log WHERE call_in IS NOT NULL GROUP BY ALL", data_dir)
    totals = Counter()
    for d, _, c in counts:
        totals[d] += c
    got = {(r.day, r.call_in): r.calls for r in calls.approx_top_callees(spark, data_dir).collect()}
    for d, callee, c in counts:
        n = totals[d]
        if c >= 0.005 * n:
            assert (d, callee) in got
        if c < 0.004 * n:
            assert (d, callee) not in got
        if (d, callee) in got:
            assert abs(got[(d, callee)] - c) <= 0.001 * n
