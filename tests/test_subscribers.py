"""Influence, alert latency and pseudonyms against direct computations on the recorded calls."""

from __future__ import annotations

import hashlib
import hmac
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from eventide.operators.contacts import shared_contacts
from eventide.operators.influence import influence
from eventide.operators.takeovers import calls_after_break_ins
from eventide.plans import calls, subscribers


@pytest.fixture(scope="module")
def odd_calls(odd_dir):
    return pq.read_table(f"{odd_dir}/call_log.parquet").to_pylist()


def solved_influence(network: dict[tuple[str, str], int]) -> dict[str, float]:
    """The influence as the solution of its linear equations."""
    numbers = sorted({n for pair in network for n in pair})
    at = {n: k for k, n in enumerate(numbers)}
    flow = np.zeros((len(numbers), len(numbers)))
    for (caller, callee), count in network.items():
        flow[at[callee], at[caller]] = count
    made = flow.sum(axis=0)
    flow = np.where(made > 0, flow / np.where(made > 0, made, 1), 1 / len(numbers))
    solved = np.linalg.solve(np.eye(len(numbers)) - 0.85 * flow, np.full(len(numbers), 0.15 / len(numbers)))
    return dict(zip(numbers, solved))


def check_influence(found, network):
    expected = solved_influence(network)
    callers = Counter(callee for _, callee in network)
    assert {r.number: r.callers for r in found} == {n: callers[n] for n in expected}
    assert {r.number: r.influence for r in found} == pytest.approx(expected, rel=0.001)
    assert sum(r.influence for r in found) == pytest.approx(1)


def test_influence_solves_its_equations(spark, odd_dir, odd_calls):
    network = Counter((c["call_out"], c["call_in"]) for c in odd_calls
                      if c["call_type"] == "success" and c["call_in"] not in (None, c["call_out"]))
    check_influence(subscribers.subscriber_influence(spark, odd_dir).collect(), network)


def test_influence_in_rings_stars_and_split_callers(spark, monkeypatch):
    monkeypatch.setattr("eventide.operators.influence.CALLEES_TOGETHER", 3)
    network = {("a", "b"): 3, ("b", "c"): 1, ("c", "a"): 1, ("x", "y"): 9, ("y", "x"): 1,
               **{("hub", f"leaf {k}"): k + 1 for k in range(10)}, ("leaf 3", "hub"): 2}
    df = spark.createDataFrame([(*pair, n) for pair, n in network.items()], "caller string, callee string, calls long")
    check_influence(influence(df).collect(), network)
    assert influence(df.where("false")).count() == 0


def traced_alerts(rows, horizon=8000):
    """Alerts of one callee's (time, seq, type, sid) rows, each with the first row of its run."""
    found, run, armed = [], None, None
    for time, _, kind, sid in [*sorted(rows, key=lambda row: row[:2]), (float("inf"), 0, None, None)]:
        if armed and armed[0] <= time:
            found.append((armed[0], armed[1][1], armed[1][0], armed[0] - armed[1][0]))
            armed = None
        if kind == "fail":
            run = run or (time, sid)
            armed = armed or (time + horizon, run)
        else:
            run = armed = None
    return found


def test_alert_latency_matches_direct_trace(spark, odd_dir, odd_calls):
    by_callee = defaultdict(list)
    for c in odd_calls:
        if c["call_in"] is not None:
            by_callee[c["call_in"]].append((c["call_time"], c["seq"], c["call_type"], c["sid"]))
    expected = [(callee, *alert) for callee, rows in by_callee.items() for alert in traced_alerts(rows)]
    assert sorted(map(tuple, calls.callee_alert_latency(spark, odd_dir).collect())) == sorted(expected)


def test_pseudonyms_link_numbers_and_hide_the_key(spark, odd_dir, odd_calls, capfd):
    def token(number):
        return None if number is None else hmac.new(b"a secret", number.encode(), hashlib.sha256).hexdigest()

    exported = subscribers.pseudonymised_calls(spark, odd_dir, b"a secret")
    exported.explain("extended")
    assert "secret" not in capfd.readouterr().out
    assert sorted(map(tuple, exported.collect())) == sorted(
        (c["seq"], c["sid"], token(c["call_out"]), token(c["call_in"]), c["call_type"], c["call_time"], c["duration"])
        for c in odd_calls)


def test_resource_is_released_after_a_failure(spark, tmp_path):
    from eventide.operators.udfs import map_arrow_with_resource

    def fail(resource, batch):
        raise ValueError("made up for the test")

    failing = map_arrow_with_resource(spark.range(3), lambda partition, attempt: str(tmp_path / f"closed-{partition}"), fail,
                                      lambda path: open(path, "w").close(), "id long")
    with pytest.raises(Exception, match="made up for the test"):
        failing.collect()
    assert list(tmp_path.iterdir())


def test_shared_contacts_match_all_pairs(spark):
    """Small sets around a few contacts that nearly everybody calls."""
    rng = random.Random(6)
    sets = {f"n{k:03}": {f"hot{j}" for j in range(3) if rng.random() < 0.8} | {f"c{rng.randrange(40)}" for _ in range(rng.randint(2, 16))}
            for k in range(120)}
    rows = [(n, c, "success") for n, contacts in sets.items() for c in contacts] + [("n000", "n000", "success"), ("n001", None, "success")]
    found = shared_contacts(spark.createDataFrame(rows, "call_out string, call_in string, call_type string")).collect()
    expected = {(a, b, len(sets[a] & sets[b])) for a in sets for b in sets if a < b and min(len(sets[a]), len(sets[b])) >= 5
                and 10 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])}
    assert expected and sorted((r.number_a, r.number_b, r.shared) for r in found) == sorted(expected)


def test_break_ins_multiply_calls_in_the_last_join(spark):
    """Contacts are marked per call, so no step sorts or moves a row for every break-in and call."""
    # made-up break-ins, names and numbers
    break_ins = spark.createDataFrame([(k, "Ana", 10_000 + k) for k in range(50)], "id long, user_name string, event_time long")
    directory = spark.createDataFrame([("1", "Ana"), ("1", " Ana"), ("2", "Bo")], "phone_number string, name string")
    made = [(0, "1", "8", 5), (1, "1", "8", 10_100_000), (2, "1", "9", 10_100_000), (3, "1", "9", 10_100_000),
            (4, "1", "9", 10_100_001), (5, "1", None, 10_100_000), (6, "2", "9", 10_100_000)]
    found = calls_after_break_ins(break_ins, directory, spark.createDataFrame(made, "seq long, call_out string, call_in string, call_time long"))
    new = {1: False, 2: True, 3: True, 4: False, 5: None}
    assert sorted((r.id, r.seq, r.new_contact) for r in found.collect()) == [(k, seq, new[seq]) for k in range(50) for seq in new]
    joins = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join " in line]
    assert "since" in joins[0]
