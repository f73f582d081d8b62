"""Small hand-worked cases for the exact rules of each operator."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventide.functions.calls import parse_call_line
from eventide.functions.text import space_tokens, trimmed_space_tokens, utf8_text
from eventide.functions.timeutil import epoch_day, utc_hour_bucket, utc_text
from eventide.operators import aggregates, alerts, enrich, gaps, lateness, routing, sequences, windows
from eventide.operators.running import max_before, previous_value, running_sum

CALLS = "seq bigint, sid string, call_out string, call_in string, call_type string, call_time bigint, duration bigint"


def calls_df(spark, rows):
    return spark.createDataFrame(rows, CALLS)


def test_space_tokens_rule(spark):
    df = spark.createDataFrame([("a  b ",), (" a",), ("",), ("  ",), ("x\ty z",)], "line string")
    got = [r.t for r in df.select(space_tokens(F.col("line")).alias("t")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["x\ty", "z"]]


def test_trimmed_tokens_rule(spark):
    df = spark.createDataFrame([("\t a b \r",), ("   ",), ("",)], "line string")
    got = [r.t for r in df.select(trimmed_space_tokens(F.col("line")).alias("t")).collect()]
    assert got == [["a", "b"], [""], [""]]


def test_parse_call_line_rules(spark):
    lines = ["c1,\t111 ,222,success,1000,5\r",    # tab padding and trailing CR: valid
             "c1,111,222,success,1000,5,extra",   # seventh field ignored
             "c1,111,222,success,1000",           # five fields
             "c1,111,222,success,1000,1.5",       # fractional duration
             "c1,111,222,success,+1000,-5",       # signs allowed
             "c1,111,222,success,99999999999999999999,5",  # beyond 64 bits
             "c1,111,222,success,1O00,5",         # letter in time
             "",
             ",,,,7,8"]                           # empty text fields stay empty
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r.p for r in df.select(parse_call_line(F.col("line")).alias("p")).collect()]
    assert [p.valid for p in got] == [True, True, False, False, True, False, False, False, True]
    assert (got[0].call_out, got[0].call_time, got[0].duration) == ("111", 1000, 5)
    assert (got[4].call_time, got[4].duration) == (1000, -5)
    assert got[8].sid == "" and got[8].call_time == 7
    assert got[2].sid is None


def test_utf8_replacement(spark):
    df = spark.createDataFrame([(bytearray(b"\xffa"),), (None,), (bytearray(b""),)], "b binary")
    got = [r.s for r in df.select(utf8_text(F.col("b")).alias("s")).collect()]
    assert got == ["�a", None, ""]


def test_time_text_is_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([(0,), (1741564796999,), (-1,)], "t bigint")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        rows = df.select(utc_text(F.col("t")).alias("s"), epoch_day(F.col("t")).cast("string").alias("d"),
                         utc_hour_bucket(F.col("t")).alias("h")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [r.s for r in rows] == ["1970-01-01 00:00:00", "2025-03-09 23:59:56", "1969-12-31 23:59:59"]
    assert [r.d for r in rows] == ["1970-01-01", "2025-03-09", "1969-12-31"]
    assert [r.h for r in rows] == ["1970-01-01--00", "2025-03-09--23", "1969-12-31--23"]


def test_window_starts_boundaries(spark):
    df = spark.createDataFrame([(105_000,), (0,), (-1,)], "t bigint")
    tumbling = [r.s for r in df.select(windows.window_starts(F.col("t"), 5000).alias("s")).collect()]
    sliding = [r.s for r in df.select(windows.window_starts(F.col("t"), 10_000, 5000).alias("s")).collect()]
    assert tumbling == [[105_000], [0], [-5000]]
    assert sliding == [[100_000, 105_000], [-5000, 0], [-10_000, -5000]]


def test_longest_call_tie_goes_to_later_arrival(spark):
    df = calls_df(spark, [(1, "s", "a", "x", "success", 1000, 30), (2, "s", "b", "y", "success", 2000, 30),
                          (3, "s", "c", "z", "Success", 3000, 99), (4, "s", "d", "w", "success", 4000, None)])
    got = windows.longest_per_window(df).orderBy("window_start").collect()
    assert [(r.window_start, r.seq) for r in got] == [(-5000, 2), (0, 2)]


LATENESS_ROWS = [101, 108, 102, 113, 103, 120, 104]  # seconds, in arrival order


def test_allowed_lateness_example(spark):
    df = calls_df(spark, [(i, "s", "a", "b", "busy", t * 1000, 0) for i, t in enumerate(LATENESS_ROWS)])
    fired = lateness.lateness_firings(df).collect()
    got = sorted((r.window_start // 1000, r.kind, r.seq, r.log_count) for r in fired)
    assert (95, "refire", 2, 2) in got
    assert (100, "refire", 4, 4) in got
    assert (95, "on_time", None, 1) in [(a, b, c, d) for a, b, c, d in got]
    late = [r.seq for r in lateness.late_rows(df).collect()]
    assert late == [6]


def test_failure_alert_cases(spark):
    cases = {"k1": [("fail", 100), ("fail", 103)],
             "k2": [("fail", 100), ("busy", 105)],
             "k3": [("fail", 100), ("success", 108)],
             "k4": [("fail", 100), ("fail", 109), ("success", 112)],
             "k5": [("fail", 100), ("fail", 107), ("fail", 114)]}
    rows, seq = [], 0
    for key, events in cases.items():
        for kind, t in events:
            rows.append((seq, "s", "o", key, kind, t * 1000, 0))
            seq += 1
    got = sorted((r.call_in, r.alert_time // 1000) for r in alerts.failure_alerts(calls_df(spark, rows)).collect())
    assert got == [("k1", 108), ("k3", 108), ("k4", 108), ("k5", 108), ("k5", 122)]


def test_consecutive_failure_cases(spark):
    cases = {"u1": [("fail", 100), ("fail", 101), ("fail", 102), ("fail", 103)],
             "u2": [("fail", 100), ("fail", 101), ("success", 102), ("fail", 103)],
             "u3": [("fail", 100), ("fail", 105), ("fail", 110)],
             "u4": [("fail", 102), ("fail", 100), ("fail", 101)]}
    rows, i = [], 0
    for user, events in cases.items():
        for kind, t in events:
            rows.append((i, user, kind, t))
            i += 1
    rows.append((i - 1, "u4", "fail", 101))  # a repeated event: same id, same content
    df = spark.createDataFrame(rows, "id bigint, user_name string, event_type string, event_time bigint")
    got = sorted(r.user_name for r in sequences.consecutive_failures(df).collect())
    assert got == ["u1", "u1", "u4"]


def test_match_across_time_buckets(spark):
    rows = [(1, "u", "fail", 3598), (2, "u", "fail", 3600), (3, "u", "fail", 3605), (4, "u", "success", 3606)]
    df = spark.createDataFrame(rows, "id bigint, user_name string, event_type string, event_time bigint")
    got = [(r.id1, r.id2, r.id3) for r in sequences.consecutive_failures(df, bucket_s=3600).collect()]
    assert got == [(1, 2, 3)]


def test_gap_cases(spark):
    df = calls_df(spark, [(i, "s", "c", "x", "busy", t * 1000, 0) for i, t in enumerate([10, 15, 15, 12, 10])])
    first = [r.gap for r in gaps.gap_since_first(df).orderBy("seq").collect()]
    prev = [r.gap for r in gaps.gap_since_previous(df).orderBy("seq").collect()]
    assert first == [5000, 5000, 2000, 0]
    assert prev == [5000, 3000, 2000]


def test_gap_since_first_skips_zero_time(spark):
    df = calls_df(spark, [(1, "s", "c", "x", "busy", 0, 0), (2, "s", "c", "x", "busy", 7000, 0),
                          (3, "s", "c", "x", "busy", 0, 0)])
    assert [(r.seq, r.gap) for r in gaps.gap_since_first(df).collect()] == [(3, 7000)]


def test_lookup_rules(spark):
    calls = calls_df(spark, [(1, "s", "111", "222", "success", 0, 1), (2, "s", "333", None, "success", 0, 1),
                             (3, "s", "444", "111", "busy", 0, 1)])
    # Numbers and subscriber names are made up for the test.
    book = spark.createDataFrame([("111", "Bo"), ("111", "Al"), ("222", None), (" 333", "Cy")],
                                 "phone_number string, name string")
    got = sorted((r.seq, r.call_out, r.call_in) for r in enrich.replace_numbers_by_names(calls, book).collect())
    assert got == [(1, "Al", None), (2, "333", None)]


def test_branch_selection_rejects_unknown_tag(spark):
    df = calls_df(spark, [(1, "s", "a", "b", "success", 0, 1)])
    rules = {"Success": F.col("call_type") == "success"}
    with pytest.raises(ValueError):
        routing.select_branches(routing.tag_rows(df, rules), rules, ["No success"])


def test_changelog_rows(spark):
    df = calls_df(spark, [(1, "a", "o", "i", "busy", 0, 0), (2, "a", "o", "i", "busy", 0, 0),
                          (3, "b", "o", "i", "busy", 0, 0)])
    got = sorted((r.seq, r.is_add, r.sid, r.log_count) for r in aggregates.count_changelog(df).collect())
    assert got == [(1, True, "a", 1), (2, False, "a", 1), (2, True, "a", 2), (3, True, "b", 1)]


@pytest.mark.parametrize("width,fanout", [(1, 1024), (2, 1024), (3, 1024), (1 << 20, 1024), (1, 2), (2, 2), (1, 3)])
def test_bucketed_running_ops_match_plain_windows(spark, width, fanout, monkeypatch):
    from eventide.operators import running

    monkeypatch.setattr(running, "FANOUT", fanout)
    rows = [(s, k, v) for s, k, v in [(1, "a", 5), (2, "a", None), (3, "b", 7), (4, "a", 1), (5, "b", 2),
                                      (6, None, 4), (7, None, 3), (9, "a", 9), (12, "a", 0)]]
    df = spark.createDataFrame(rows, "seq bigint, k string, v bigint")
    total = {r.seq: r.t for r in running_sum(df, ["k"], ["seq"], "v", "t", width).collect()}
    prev = {r.seq: (r.p, r.h) for r in previous_value(df, ["k"], ["seq"], "v", "p", width, "h").collect()}
    seen = {r.seq: r.m for r in max_before(df, [], ["seq"], "v", "m", width).collect()}
    run, last, best = {}, {}, None
    for s, k, v in rows:
        run[k] = run.get(k, 0) + (v or 0)
        assert total[s] == run[k]
        assert prev[s] == (last.get(k, (None, False))[0], k in last)
        last[k] = (v, True)
        assert seen[s] == best
        best = v if best is None else (best if v is None else max(best, v))


@pytest.mark.parametrize("text,value", [
    ("9223372036854775807", 9223372036854775807), ("9223372036854775808", None),
    ("-9223372036854775808", -9223372036854775808), ("-9223372036854775809", None),
    ("0000000000000000000000012", 12), ("+", None), ("-", None), ("", None), ("1 2", None),
    ("12\u2028", None), ("\u0661\u0662", None), ("+007", 7),
])
def test_call_time_integer_rule(spark, text, value):
    df = spark.createDataFrame([(f"s,a,b,c,{text},0",)], "line string")
    p = df.select(parse_call_line(F.col("line")).alias("p")).first().p
    assert p.valid == (value is not None)
    assert p.call_time == value
