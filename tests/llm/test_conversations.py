"""Conversation repair against every short list of edits and a plain recursion.

All turns are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

from eventide.llm import conversations
from eventide.llm.edit_search import Turn, cheapest_edits

SCHEMA = "conv_id long, turn long, role string, text string, said int, part string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def recursive_edits(turns):
    """The cheapest edits by trying each one at every place, with up to two inserts in a row."""
    @cache
    def best(at, last, inserted):
        ways = [(0, "")] if at == len(turns) and last in ("", "a") else []
        other = "a" if last == "u" else "u"
        if inserted < 2:
            ways += [(c + 2, "I" + a) for c, a in best(at, other, inserted + 1)]
        if at < len(turns):
            initial, must_go, cut = turns[at]
            ways += [(c + 3, "D" + a) for c, a in best(at + 1, last, 0)]
            if not must_go:
                ways += [(c + 2 + cut, "R" + a) for c, a in best(at + 1, other, 0)]
                if initial and initial in FOLLOWS[last]:
                    ways += [(c + cut, "K" + a) for c, a in best(at + 1, initial, 0)]
        return [min(ways)] if ways else []

    return best(0, "", 0)[0]


def test_edits_are_cheapest_and_least():
    rng = random.Random(6)
    for _ in range(400):
        turns = [Turn(rng.choice("suuaa x"), rng.random() < 0.2, rng.random() < 0.3) for _ in range(rng.randint(0, 9))]
        assert cheapest_edits(turns) == recursive_edits(turns)


def made_up_turns():
    rng = random.Random(7)
    rows = []
    for conv_id in [*range(40), None]:
        for turn in range(rng.randint(1, 9)):
            row = (conv_id, None if rng.random() < 0.1 else turn * rng.randint(1, 2),
                   rng.choice(["user", "assistant", "system", None, ""]), rng.choice(["Yes.", "no", " \n", None, "", "Why? \t"]))
            rows += [row] * rng.randint(1, 2)
    return rows + [(50, k, "assistant" if k % 2 else "user", f"Line {k}.") for k in range(700)]


def test_repairs_follow_their_audit(spark):
    rows = made_up_turns()
    df = spark.createDataFrame([(*row, 1, "z") for row in rows], SCHEMA).repartition(5)
    repairs = conversations.find_repairs(df)
    after = {}
    for row in conversations.repaired_turns(df, repairs).orderBy("conv_id", "turn").collect():
        after.setdefault(row.conv_id, []).append((row.role, row.text))
    digests = {r.conv_id: r.repaired_sha256 for r in conversations.repaired_digests(df, repairs).collect()}
    found = {r.conv_id: r for r in repairs.collect()}
    assert found.keys() == digests.keys() == {row[0] for row in rows}
    for conv_id, report in found.items():
        own = [(t, " " if r is None else r, " " if x is None else x) for c, t, r, x in rows if c == conv_id]
        own.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1], hashlib.sha256(row[2].encode()).digest()))
        faults, seen = [], set()
        for _, role, text in own:
            end = text.strip()[-1:]
            faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
            seen.add((role, text))
        assert [report[kind] for kind in ("blank", "duplicate", "truncated")] == [
            faults.count(kind) for kind in ("blank", "duplicate", "truncated")]
        numbers = {turn for turn, _, _ in own if turn is not None}
        assert report.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert report.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        if len(own) < 100:
            turns = [Turn(role[:1], fault in ("blank", "duplicate"), fault == "truncated")
                     for (_, role, _), fault in zip(own, faults)]
            assert (report.cost, report.audit) == recursive_edits(turns)
        repaired = after.get(conv_id, [])
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in repaired))
        assert len(repaired) == len(own) - report.audit.count("D") + report.audit.count("I")
        assert digests[conv_id] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()
    assert (found[50].cost, found[50].audit) == (0, "K" * 700)


def test_long_conversation_is_searched_in_stretches(monkeypatch):
    rng = random.Random(8)
    rows = [(1, k, rng.choice(["user", "assistant", "system"]), rng.choice([None, None, "blank", "truncated"])) for k in range(60)]
    whole = conversations._report(1, iter(rows))
    monkeypatch.setattr(conversations, "STRETCH", 7)
    assert conversations._report(1, iter(rows)) == whole


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    repairs = conversations.find_repairs(empty)
    assert repairs.count() == conversations.repaired_turns(empty, repairs).count() == 0
