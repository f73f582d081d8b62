"""Raw call lines to typed calls, with a validity flag for quarantining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.calls import CALL_COLUMNS, parse_call_line


def parse_calls(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One row per input line: the ``keep`` columns, ``valid`` and the six typed fields.

    Works unchanged on a streaming DataFrame.
    """
    parsed = lines.select(*keep, parse_call_line(F.col(line_col)).alias("p"))
    return parsed.select(*keep, "p.valid", *[f"p.{c}" for c in CALL_COLUMNS])


def valid_calls(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Only the lines that parse, as typed calls."""
    return parse_calls(lines, line_col, keep).where("valid").drop("valid")


def rejected_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """The lines that do not parse, with their raw text (the quarantine)."""
    marked = lines.select(*keep, F.col(line_col), parse_call_line(F.col(line_col)).alias("p"))
    return marked.where(~F.col("p.valid")).drop("p")
