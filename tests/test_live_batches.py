"""Live jobs that carry state from one micro-batch to the next, however the rows are split.

All calls and logins are made up for the tests.
"""

from __future__ import annotations

import random

import duckdb
import pytest
from pyspark.sql import functions as F

from eventide.operators import alerts as replayed
from eventide.operators import sequences
from eventide.plans import streams
from eventide.streaming import alerts, lateness
from eventide.streaming.batches import BatchFolders, in_order, start_replay
from eventide.streaming.word_count import run_to_end

CALLS = "seq bigint, sid string, call_in string, call_type string, call_time bigint"


def made_up_calls(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows, time = [], 100_000
    for seq in range(400):
        time += rng.choice([0, 500, 1500, 4000])
        rows.append((seq, rng.choice("ab"), rng.choice(["x", "y", None]), rng.choice(["fail", "fail", "fail", "success", None]),
                     time - rng.choice([0, 0, 0, 2500, 9000, 20_000])))
    return rows


def split(rows, cuts):
    return [rows[a:b] for a, b in zip([0, *cuts], [*cuts, len(rows)])]


def run_batches(spark, root, rows, cuts, schema, step):
    """Feed the parts one by one; each comes twice, as after a failure, and every batch starts from the folders alone."""
    for batch_id, part in enumerate(split(rows, cuts)):
        for _ in range(2):
            step(BatchFolders(spark, root), spark.createDataFrame(part, schema), batch_id)
    return BatchFolders(spark, root)


def counted_by_hand(parts):
    """Firings and late rows of windows of 10 s every 5 s, the watermark moving between parts."""
    on_time, again, late, seen = {}, [], [], None
    for part in parts:
        wm = None if seen is None else seen - 2000
        for seq, sid, _, _, time in part:
            expired = 0
            for start in (time - time % 5000 - 5000, time - time % 5000):
                if wm is None or wm < start + 9999:
                    on_time[sid, start] = on_time.get((sid, start), 0) + 1
                elif wm < start + 14999:
                    again.append((sid, start, seq))
                else:
                    expired += 1
            if expired == 2:
                late.append((sid, seq))
        seen = max(row[4] for row in [*part, (0, 0, 0, 0, seen or 0)])
    counts = dict(on_time)
    found = [(sid, start, start + 10_000, "on_time", None, n) for (sid, start), n in on_time.items()]
    for sid, start, seq in again:
        counts[sid, start] = counts.get((sid, start), 0) + 1
        found.append((sid, start, start + 10_000, "refire", seq, counts[sid, start]))
    return found, late


def test_windows_and_late_rows_across_batches(spark, tmp_path):
    rows, cuts = made_up_calls(1), [3, 90, 91, 250]
    folders = run_batches(spark, str(tmp_path), rows, cuts, CALLS, lateness.count_batch)
    found, late = counted_by_hand(split(rows, cuts))
    assert {"on_time", "refire"} == {row[3] for row in found} and late
    assert sorted(map(repr, map(tuple, lateness.firings(folders).collect()))) == sorted(map(repr, found))
    assert sorted(map(tuple, lateness.late_rows(folders).collect())) == sorted(late)


def test_calls_on_time_are_counted_without_listing_them(spark, tmp_path):
    calls = spark.createDataFrame(made_up_calls(2), CALLS)
    nothing_carried = BatchFolders(spark, str(tmp_path)).read("windows", lateness.WINDOWS)
    windows = lateness._windows(calls, nothing_carried, F.lit(None).cast("long"), 10_000, 5000, 5000)
    assert "collect_list" not in windows._jdf.queryExecution().optimizedPlan().toString()
    assert windows.agg(F.sum("on_time")).first()[0] == 2 * calls.count()


@pytest.mark.parametrize("cuts", [[], [2, 150, 151]])
def test_callee_alerts_do_not_depend_on_the_split(spark, tmp_path, cuts):
    rows = made_up_calls(2)
    folders = run_batches(spark, str(tmp_path), rows, cuts, CALLS, alerts.detect_failing_callees)
    expected = replayed.live_failure_alerts(spark.createDataFrame(rows, CALLS)).collect()
    assert expected and sorted(alerts.failing_callees(folders).collect()) == sorted(expected)


@pytest.mark.parametrize("cuts", [[], [5, 200, 201]])
def test_login_attacks_do_not_depend_on_the_split(spark, tmp_path, cuts):
    rows = [(seq, callee, kind, time // 1000) for seq, _, callee, kind, time in made_up_calls(3)]
    folders = run_batches(spark, str(tmp_path), rows + rows[-3:], cuts, alerts.LOGINS, alerts.detect_login_attacks)
    expected = sequences.live_login_attacks(spark.createDataFrame(rows, alerts.LOGINS)).collect()
    assert expected and sorted(alerts.login_attacks(folders).collect()) == sorted(expected)


def test_job_over_a_table_with_some_hours_of_arrival(spark, tmp_path):
    calls = spark.createDataFrame(made_up_calls(4), CALLS).withColumn("arrival_ts", F.timestamp_seconds(F.col("seq") * 40))
    calls.coalesce(1).write.parquet(f"{tmp_path}/call_log.parquet")
    tables = duckdb.connect()
    tables.execute(f"CREATE VIEW call_log AS SELECT * FROM read_parquet('{tmp_path}/call_log.parquet/*.parquet')")
    found = streams.live_allowed_lateness(spark, str(tmp_path))
    assert found.columns == ["sid", "window_start", "window_end", "kind", "seq", "log_count"]
    expected = tables.execute(streams.HOURLY_LATENESS_SQL).fetchall()
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))


def test_replay_goes_on_where_it_stopped(spark, tmp_path):
    rows = spark.createDataFrame([(k, k * 10) for k in range(10)], "seq bigint, value bigint")
    taken, broken = [], []

    def process(part, batch_id):
        if batch_id == 2 and not broken:
            broken.append(True)
            raise RuntimeError("made up for the test")
        taken.append((batch_id, sorted(r.seq for r in part.collect())))

    with pytest.raises(Exception, match="made up for the test"):
        run_to_end(start_replay(rows, in_order(rows, "seq", 5), process, str(tmp_path)))
    run_to_end(start_replay(rows, in_order(rows, "seq", 5), process, str(tmp_path)))
    assert taken == [(k, [2 * k, 2 * k + 1]) for k in range(5)]
    run_to_end(start_replay(rows.where("false"), in_order(rows, "seq", 5), process, str(tmp_path / "empty")))
    assert len(taken) == 5
