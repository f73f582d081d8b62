"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A repaired conversation is an optional system turn followed by pairs of a user's
and an assistant's turn. Turns are kept, given another role, deleted or
inserted, at the lowest total cost. Repair takes two passes:

1. faults are marked with column functions, and only the short marks of each
   turn are gathered by conversation to search for the cheapest edits
   (:mod:`eventide.llm.edit_search`);
2. the edits travel ahead of the conversation's turns, which are changed as they
   stream past.

A conversation of any length passes through its task as a stream: the search
goes on from one stretch of turns to the next and keeps the best way to each of
four points between them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.batches import SLICE_ROWS, slices
from eventide.llm.edit_search import ASSISTANT, COMPLETE, NOTHING, Turn, cheapest_edits, next_written

# Turns that are searched at once.
STRETCH = 256

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_LEGAL = {"su", "ua", "au"}
_REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def _known(turns: DataFrame) -> DataFrame:
    """The columns that count; a null role or text is one space."""
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"))


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def marked_turns(turns: DataFrame) -> DataFrame:
    """Every turn's first fault in ``fault``: blank, duplicate, truncated or null."""
    end = F.rtrim(F.col("text"), F.lit(_WHITE_SPACE))
    marks = _known(turns).select("conv_id", "turn", "role", _digest(F.col("text")).alias("said"),
                                 (end == "").alias("is_blank"), (~F.right(end, F.lit(1)).isin(".", "!", "?")).alias("is_cut"))
    said_before = F.row_number().over(Window.partitionBy("conv_id", "role", "said").orderBy("turn")) > 1
    fault = F.when(F.col("is_blank"), "blank").when(said_before, "duplicate").when(F.col("is_cut"), "truncated")
    return marks.repartition("conv_id").select("conv_id", "turn", "role", "said", fault.alias("fault"))


def _rows(batches, columns: list[str]) -> Iterator[tuple]:
    for batch in slices(batches):
        yield from zip(*(batch.column(name).to_pylist() for name in columns))


def _batches(rows: Iterator[tuple], columns: str) -> Iterator[pa.RecordBatch]:
    """Rows with the given columns, some at a time."""
    fields = [part.split() for part in columns.split(", ")]
    schema = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in fields])
    while some := list(islice(rows, SLICE_ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), schema.types)], schema=schema)


def _report(conv_id: int | None, rows: Iterator[tuple]) -> tuple:
    """Counts and cheapest edits of one conversation from (conv_id, turn, role, fault) rows."""
    counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    first = last = None
    distinct = illegal = 0
    before = ""
    ways = {NOTHING: (0, "")}
    stretch: list[Turn] = []

    def best_way(ends: tuple[int, ...]) -> tuple[int, str] | None:
        """The best way over all stretches so far to one of ``ends``."""
        found = [(cost + way[0], audit + way[1]) for start, (cost, audit) in ways.items()
                 if (way := cheapest_edits(stretch, start, ends))]
        return min(found, default=None)

    for _, turn, role, fault in rows:
        if turn is not None:
            distinct += turn != last
            first, last = turn if first is None else first, turn
        if fault:
            counts[fault] += 1
        illegal += bool(before) and before + role[:1] not in _LEGAL
        before = role[:1] or " "
        if len(stretch) == STRETCH:
            ways = {end: way for end in range(4) if (way := best_way((end,)))}
            stretch = []
        stretch.append(Turn(role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    cost, audit = best_way(COMPLETE)
    gaps = 0 if first is None else last - first + 1 - distinct
    return conv_id, gaps, *counts.values(), illegal, cost, audit


def find_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. One row per
    conversation: ``gaps`` (missing turn numbers), the numbers of ``blank``,
    ``duplicate`` and ``truncated`` turns (each by its first fault) and of
    ``illegal`` neighbours, the ``cost`` of the repair and its ``audit``, the
    initials of Keep, Rerole, Delete and Insert in order.

    Turns are taken by number, those without one first; turns that share a
    number are ordered by role. A null role or text is one space, so it is
    never kept as it is. Rows without a ``conv_id`` are one conversation.
    """
    def run(batches):
        rows = _rows(batches, ["conv_id", "turn", "role", "fault"])
        yield from _batches((_report(conv_id, own) for conv_id, own in groupby(rows, key=lambda row: row[0])), _REPORT)

    ordered = marked_turns(turns).sortWithinPartitions("conv_id", "turn", "role", "said")
    return ordered.select("conv_id", "turn", "role", "fault").mapInArrow(run, _REPORT)


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple[int | None, str | None, str | None]]:
    """The turns (conv_id, role, text) that are left or new, each conversation opened by (conv_id, None, None)."""
    for conv_id, own in groupby(rows, key=lambda row: row[0]):
        audit, at, written = next(own)[1], 0, NOTHING
        yield conv_id, None, None

        def insert() -> Iterator[tuple]:
            nonlocal at, written
            while audit[at:at + 1] == "I":
                at, written = at + 1, next_written(written, "I")
                yield conv_id, "assistant" if written == ASSISTANT else "user", ""

        yield from insert()
        for _, _, role, text in own:
            edit, at = audit[at], at + 1
            written = next_written(written, edit, role[:1])
            if edit != "D":
                yield conv_id, role if edit == "K" else "assistant" if written == ASSISTANT else "user", text
            yield from insert()


def _with_repairs_ahead(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """Conversations in order, each one's audit ahead of its turns."""
    ahead = repairs.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast("long").alias("turn"), "audit",
                           F.lit("").alias("role"), F.lit("").alias("text"), F.lit(b"").alias("said"))
    own = _known(turns).select("conv_id", F.lit(1).alias("part"), "turn", F.lit(None).cast("string").alias("audit"),
                               "role", "text", _digest(F.col("text")).alias("said"))
    return (ahead.unionByName(own).repartition("conv_id")
            .sortWithinPartitions("conv_id", "part", "turn", "role", "said").select("conv_id", "audit", "role", "text"))


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns after ``repairs`` (from :func:`find_repairs`): ``conv_id``, ``turn`` from 0, ``role`` and ``text``."""
    columns = "conv_id long, turn long, role string, text string"

    def numbered(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(_repaired(rows), key=lambda row: row[0]):
            for turn, (_, role, text) in enumerate(islice(own, 1, None)):
                yield conv_id, turn, role, text

    def run(batches):
        yield from _batches(numbered(_rows(batches, ["conv_id", "audit", "role", "text"])), columns)

    return _with_repairs_ahead(turns, repairs).mapInArrow(run, columns)


def repaired_digests(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """``repaired_sha256`` of every conversation's repaired turns as lines ``role:text``."""
    columns = "conv_id long, repaired_sha256 string"

    def digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(_repaired(rows), key=lambda row: row[0]):
            digest, between = hashlib.sha256(), ""
            for _, role, text in islice(own, 1, None):
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
            yield conv_id, digest.hexdigest()

    def run(batches):
        yield from _batches(digests(_rows(batches, ["conv_id", "audit", "role", "text"])), columns)

    return _with_repairs_ahead(turns, repairs).mapInArrow(run, columns)
