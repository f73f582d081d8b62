"""Typed tables from literal records (fixtures, lookup data, small inputs)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of literal record types.
CALLS = ("seq bigint, sid string, call_out string, call_in string, call_type string, "
         "call_time bigint, duration bigint")
LOGINS = "id bigint, user_name string, event_type string, event_time bigint"
LINES = "seq bigint, line string"
PAIRS = "seq bigint, key string, value int"


def from_records(spark: SparkSession, records: Iterable[Sequence], schema: str) -> DataFrame:
    """A DataFrame of ``records`` with a declared schema (never inferred)."""
    return spark.createDataFrame(list(records), schema)
