"""Routing: side outputs, tagged branches, unions of streams."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.calls import is_success

MAIN = "main"
NOT_SUCCESS = "not_success"


def route_by_success(calls: DataFrame, out: str = "route") -> DataFrame:
    """Tag each call ``main`` when its type is exactly ``success``, else ``not_success``."""
    return calls.withColumn(out, F.when(is_success(F.col("call_type")), F.lit(MAIN))
                            .otherwise(F.lit(NOT_SUCCESS)))


def split_outputs(routed: DataFrame, route_col: str = "route") -> dict[str, DataFrame]:
    """The routed rows as one DataFrame per route (each a filter of one plan)."""
    return {r: routed.where(F.col(route_col) == r) for r in (MAIN, NOT_SUCCESS)}


def tag_rows(df: DataFrame, rules: Mapping[str, Column], out: str = "tags") -> DataFrame:
    """Give each row the array of tags whose predicate holds (null counts as false)."""
    parts = [F.when(F.coalesce(pred, F.lit(False)), F.lit(tag)) for tag, pred in rules.items()]
    return df.withColumn(out, F.filter(F.array(*parts), lambda t: t.isNotNull()))


def select_branches(tagged: DataFrame, rules: Mapping[str, Column], wanted: Sequence[str],
                    tags_col: str = "tags", out: str = "tag") -> DataFrame:
    """One row per (row, tag) for the selected tags; an unknown tag is an error."""
    unknown = [t for t in wanted if t not in rules]
    if unknown:
        raise ValueError(f"no rule produces tag(s) {unknown}; known tags: {sorted(rules)}")
    exploded = tagged.withColumn(out, F.explode(tags_col)).drop(tags_col)
    return exploded.where(F.col(out).isin(list(wanted)))


def union_streams(frames: Sequence[DataFrame]) -> DataFrame:
    """Merge frames of one schema by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def connect_streams(pairs: DataFrame, strings: DataFrame, string_col: str = "line",
                    key_col: str = "key", value_col: str = "value", default_value: int = 0) -> DataFrame:
    """Merge keyed pairs with bare strings, which become ``(string, default_value)``."""
    vtype = pairs.schema[value_col].dataType
    left = pairs.withColumn("source", F.lit("pairs"))
    right = (strings.withColumn(key_col, F.col(string_col))
             .withColumn(value_col, F.lit(default_value).cast(vtype))
             .drop(string_col).withColumn("source", F.lit("strings")))
    return left.unionByName(right)
