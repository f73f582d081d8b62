"""Removal of re-delivered rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.calls import CALL_COLUMNS


def first_arrivals(df: DataFrame, content: Sequence[str] = tuple(CALL_COLUMNS),
                   order_col: str = "seq") -> DataFrame:
    """Keep, of each group of rows with equal content (null equal to null), the
    earliest arrival. A ``min`` of the order column per content group is a
    mergeable aggregate, so a hot content value never gathers in one task."""
    content = list(content)
    firsts = df.groupBy(*content).agg(F.min(order_col).alias(order_col))
    return firsts.select(order_col, *content)
