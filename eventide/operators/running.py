"""Order-dependent aggregates that stay parallel when one key is huge.

A running total or a "previous row" over ``Window.partitionBy(key)`` puts
every row of a key into one task; a key holding a third of the data would
then be a third of the job in one task. These operators cut each key's
order range into fixed-width buckets of the first order column instead:

1. rows are windowed within ``(key, bucket)``, so a task holds at most one
   bucket of one key;
2. a small per-``(key, bucket)`` summary (total, maximum, last value) is
   carried across buckets in two levels: within groups of ``FANOUT``
   consecutive buckets, and across groups through a per-group summary, so no
   window over summaries ever holds more than ``FANOUT`` rows per key and
   group, however long the order range;
3. the carried value is joined back on ``(key, bucket)``; adaptive query
   execution broadcasts the summary when it is small and shuffles it when not.

The bucket width is in units of the first order column (for example 2**20
arrival positions, or one hour of epoch milliseconds). Widths only affect
speed, never results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.timeutil import floor_to

DEFAULT_WIDTH = 1 << 20
FANOUT = 1 << 10
_B = "__bucket"
_G = "__group"


def _with_bucket(df: DataFrame, order: Sequence[str], width: int) -> DataFrame:
    return df.withColumn(_B, floor_to(F.col(order[0]), width))


def _join_back(rows: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join a per-(key, bucket) summary onto the rows, null-safe on keys."""
    renamed = summary
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__s_{k}")
    renamed = renamed.withColumnRenamed(_B, "__s_bucket")
    cond = rows[_B] == renamed["__s_bucket"]
    for k in keys:
        cond = cond & rows[k].eqNullSafe(renamed[f"__s_{k}"])
    joined = rows.join(renamed, cond, "left")
    return joined.drop(*[f"__s_{k}" for k in keys], "__s_bucket")


def _latest(col):
    """Aggregate: the struct of the latest bucket (its ``b`` field is the bucket)."""
    return F.max_by(col, col.getField("b"))


def _carry(summary: DataFrame, keys: Sequence[str], value: str, out: str, agg, width: int) -> DataFrame:
    """For each (key, bucket) of ``summary``, ``agg`` of ``value`` over the
    key's earlier buckets (null when there are none).

    Buckets are grouped ``FANOUT`` at a time: earlier buckets of the same group
    are combined with a window partitioned by (key, group), and earlier groups
    through a per-(key, group) summary combined with a window partitioned by
    key, which has ``FANOUT`` times fewer rows than the buckets. The group
    summary is the inclusive value at each group's last bucket, read from the
    same partitioned window output.
    """
    keys = list(keys)
    grouped = summary.withColumn(_G, floor_to(F.col(_B), width * FANOUT))
    inner = Window.partitionBy(*keys, _G).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    grouped = grouped.withColumn("__in_group", agg(F.col(value)).over(inner))
    inclusive = _combine(agg, F.col("__in_group"), F.col(value))
    per_group = grouped.groupBy(*keys, _G).agg(F.max_by(inclusive, F.col(_B)).alias("__gv"))
    outer = Window.partitionBy(*keys).orderBy(_G).rowsBetween(Window.unboundedPreceding, -1)
    per_group = per_group.select(*keys, F.col(_G).alias("__g2"), agg(F.col("__gv")).over(outer).alias("__before"))
    for k in keys:
        per_group = per_group.withColumnRenamed(k, f"__k_{k}")
    cond = grouped[_G] == per_group["__g2"]
    for k in keys:
        cond = cond & grouped[k].eqNullSafe(per_group[f"__k_{k}"])
    joined = grouped.join(per_group, cond, "left")
    combined = _combine(agg, F.col("__before"), F.col("__in_group"))
    return joined.select(*keys, _B, combined.alias(out))


def _combine(agg, earlier, later):
    """Combine the carried value of earlier groups with that of earlier buckets."""
    if agg is F.sum:
        return F.when(earlier.isNull() & later.isNull(), F.lit(None)).otherwise(
            F.coalesce(earlier, F.lit(0)) + F.coalesce(later, F.lit(0)))
    if agg is F.max:
        return F.greatest(earlier, later)
    return F.coalesce(later, earlier)


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column | str,
                out: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the rows of the same keys whose order
    is at or before this row's. Nulls add nothing; the total of only nulls is 0.

    ``order`` must be unique within a key (for example an arrival position).
    """
    keys, order = list(keys), list(order)
    val = F.col(value) if isinstance(value, str) else value
    d = _with_bucket(df, order, width).withColumn("__v", F.coalesce(val.cast("bigint"), F.lit(0)))
    inside = Window.partitionBy(*keys, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("__in", F.sum("__v").over(inside))
    totals = d.groupBy(*keys, _B).agg(F.sum("__v").alias("__bt"))
    carried = _carry(totals, keys, "__bt", "__carry", F.sum, width)
    carried = carried.withColumn("__carry", F.coalesce("__carry", F.lit(0)))
    joined = _join_back(d, carried, keys)
    return (joined.withColumn(out, F.col("__in") + F.coalesce(F.col("__carry"), F.lit(0)))
            .drop("__v", "__in", "__carry", _B))


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str,
                  width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``out`` = number of rows of the same keys at or before this row."""
    return running_sum(df, keys, order, F.lit(1), out, width)


def max_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str,
               width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``out`` = largest ``value`` among rows of the same keys strictly
    before this row in ``order``; null when there is none.

    With no keys this is the global prefix maximum, for example the largest
    event time seen before each arrival (the basis of a replayed watermark).
    """
    keys, order = list(keys), list(order)
    d = _with_bucket(df, order, width)
    inside = Window.partitionBy(*keys, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("__in", F.max(value).over(inside))
    maxima = d.groupBy(*keys, _B).agg(F.max(value).alias("__bm"))
    carried = _carry(maxima, keys, "__bm", "__carry", F.max, width)
    joined = _join_back(d, carried, keys)
    return joined.withColumn(out, F.greatest("__in", "__carry")).drop("__in", "__carry", _B)


def previous_value(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str,
                   width: int = DEFAULT_WIDTH, has_previous: str | None = None) -> DataFrame:
    """Add ``out`` = ``value`` of the previous row of the same keys in
    ``order`` (null for a key's first row). ``has_previous`` optionally names
    a boolean column telling whether such a row exists.
    """
    keys, order = list(keys), list(order)
    d = _with_bucket(df, order, width)
    inside = Window.partitionBy(*keys, _B).orderBy(*order)
    d = (d.withColumn("__pin", F.lag(value).over(inside))
         .withColumn("__first", F.row_number().over(inside) == 1))
    last = d.groupBy(*keys, _B).agg(
        F.max_by(F.struct(F.col(value).alias("v"), F.col(_B).alias("b")), F.struct(*order)).alias("__last"))
    carried = _carry(last, keys, "__last", "__plast", _latest, width)
    joined = _join_back(d, carried, keys)
    joined = joined.withColumn(out, F.when(F.col("__first"), F.col("__plast.v")).otherwise(F.col("__pin")))
    if has_previous:
        joined = joined.withColumn(has_previous, ~F.col("__first") | F.col("__plast").isNotNull())
    return joined.drop("__pin", "__first", "__plast", _B)
