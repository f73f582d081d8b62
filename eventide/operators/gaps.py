"""Per-key time gaps in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.running import DEFAULT_WIDTH, previous_value


def gap_since_first(calls: DataFrame, key: str = "call_out", time_col: str = "call_time",
                    order_col: str = "seq") -> DataFrame:
    """Absolute gap from each key's first stored time to every later row.

    The first row with a non-zero time is stored (a time of 0 counts as
    "nothing stored" and emits nothing); every row arriving after it emits
    ``|time - first|``, zeros included. The first time per key is a mergeable
    ``min_by`` aggregate and the result is one join, so no key is ever
    gathered into one task.
    """
    rows = calls.select(order_col, key, time_col)
    firsts = (rows.where(F.col(time_col) != 0).groupBy(key)
              .agg(F.min_by(F.struct(F.col(order_col).alias("fseq"), F.col(time_col).alias("ftime")),
                            F.col(order_col)).alias("f")))
    joined = rows.join(firsts, key)
    later = joined.where(F.col(order_col) > F.col("f.fseq"))
    return later.select(order_col, key, F.abs(F.col(time_col) - F.col("f.ftime")).alias("gap"))


def gap_since_previous(calls: DataFrame, key: str = "call_out", time_col: str = "call_time",
                       order_col: str = "seq", width: int = DEFAULT_WIDTH) -> DataFrame:
    """Absolute gap to the key's previous row in arrival order; zero gaps and
    first rows give nothing."""
    rows = calls.select(order_col, key, time_col)
    prev = previous_value(rows, [key], [order_col], time_col, "__prev", width, has_previous="__has")
    gap = F.abs(F.col(time_col) - F.col("__prev"))
    return prev.where(F.col("__has") & (gap != 0)).select(order_col, key, gap.alias("gap"))
