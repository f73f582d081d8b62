"""The cheapest edits that give a run of conversation turns a legal order.

Legal orders are an optional system turn followed by one or more pairs of a
user's and an assistant's turn, or nothing at all. The edits form a lattice: a
point is the number of turns passed and the last role written, and an edit is a
step to a later or costlier point. It is searched from both ends at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

# What was written last: nothing yet, or a turn of that role.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
# Points at which a conversation may end.
COMPLETE = (NOTHING, ASSISTANT)

# The role that may follow each of them, by its initial.
_FOLLOWS = {NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}

KEEP_TRUNCATED, REROLE, DELETE, INSERT = 1, 2, 3, 2


class Turn(NamedTuple):
    """The initial of a turn's role, whether the turn must go, and whether its text breaks off."""

    initial: str
    must_go: bool
    truncated: bool


def next_written(written: int, edit: str, initial: str = "") -> int:
    """What is written last after one more edit."""
    if edit == "D":
        return written
    if edit == "K":
        return _FOLLOWS[written][initial]
    return ASSISTANT if written == USER else USER


def _edits(turns: list[Turn], at: int, written: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits from a point: initial, cost, and the point they lead to."""
    yield "I", INSERT, at, next_written(written, "I")
    if at == len(turns):
        return
    turn = turns[at]
    yield "D", DELETE, at + 1, written
    if not turn.must_go:
        extra = KEEP_TRUNCATED * turn.truncated
        yield "R", REROLE + extra, at + 1, next_written(written, "R")
        if turn.initial in _FOLLOWS[written]:
            yield "K", extra, at + 1, next_written(written, "K", turn.initial)


def _edits_back(turns: list[Turn], at: int, written: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits that lead to a point: initial, cost, and the point they start from."""
    for start in (at, at - 1) if at else (at,):
        for before in range(4):
            for edit, cost, to, then in _edits(turns, start, before):
                if (to, then) == (at, written):
                    yield edit, cost, start, before


def cheapest_edits(turns: list[Turn], start: int = NOTHING, ends: tuple[int, ...] = COMPLETE) -> tuple[int, str] | None:
    """Cost and initials of the cheapest edits, the least in ASCII order among equal ones.

    The first turn follows ``start``, and what is written last is one of
    ``ends``; None where no edits lead there. Every edit passes a turn or costs
    something, so a point's cheapest and least way is complete when it leaves
    its heap. Both searches go on while they can still meet at the lowest cost.
    """
    goal = len(turns)
    ahead, back = [(0, 0, "", start)], [(0, 0, "", end) for end in ends]
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    left: dict[tuple[int, int], tuple[int, str]] = {}
    best = (0, "") if not turns and start in ends else None
    while ahead and back and (best is None or ahead[0][0] + back[0][0] <= best[0]):
        forward = ahead[0][0] <= back[0][0]
        cost, passed, audit, written = heappop(ahead if forward else back)
        point = (passed if forward else goal - passed, written)
        done, other = (reached, left) if forward else (left, reached)
        if point in done:
            continue
        done[point] = cost, audit
        for edit, price, at, then in (_edits if forward else _edits_back)(turns, *point):
            if (at, then) in other:
                cost_there, audit_there = other[at, then]
                whole = audit + edit + audit_there if forward else audit_there + edit + audit
                met = cost + price + cost_there, whole
                best = met if best is None else min(best, met)
            if (at, then) not in done:
                heappush(ahead if forward else back,
                         (cost + price, at if forward else goal - at, audit + edit if forward else edit + audit, then))
    return best
