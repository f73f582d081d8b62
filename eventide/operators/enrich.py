"""Lookups of subscriber names in the phone directory.

The directory has no declared key: a number may be missing, listed once or
listed several times. It is first reduced to one row per number (the
smallest non-null name, null when all are null), so duplicates never
multiply calls, and a ``listed`` flag keeps "listed with a null name" apart
from "not listed". The join strategy is left to adaptive execution: the
reduced directory is broadcast when its measured size allows and shuffled
otherwise, and skewed caller keys are split by the skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.calls import is_success
from eventide.functions.timeutil import utc_text


def directory_names(phone_book: DataFrame) -> DataFrame:
    """One row per listed number: ``phone_number, name, listed``."""
    return (phone_book.groupBy("phone_number")
            .agg(F.min("name").alias("name"))
            .withColumn("listed", F.lit(True)))


def _attach(calls: DataFrame, directory: DataFrame, number_col: str, prefix: str) -> DataFrame:
    d = directory.select(F.col("phone_number").alias(f"{prefix}_number"),
                         F.col("name").alias(f"{prefix}_name"),
                         F.col("listed").alias(f"{prefix}_listed"))
    joined = calls.join(d, calls[number_col] == d[f"{prefix}_number"], "left")
    return joined.drop(f"{prefix}_number")


def with_names(calls: DataFrame, phone_book: DataFrame) -> DataFrame:
    """Add ``caller_name``/``caller_listed`` and ``callee_name``/``callee_listed``."""
    directory = directory_names(phone_book)
    out = _attach(calls, directory, "call_out", "caller")
    out = _attach(out, directory, "call_in", "callee")
    return (out.withColumn("caller_listed", F.coalesce("caller_listed", F.lit(False)))
            .withColumn("callee_listed", F.coalesce("callee_listed", F.lit(False))))


def replace_numbers_by_names(calls: DataFrame, phone_book: DataFrame) -> DataFrame:
    """Successful calls whose listed numbers are replaced by the directory name."""
    ok = calls.where(is_success(F.col("call_type")))
    named = with_names(ok, phone_book)
    return named.select(
        "seq", "sid",
        F.when(F.col("caller_listed"), F.col("caller_name")).otherwise(F.col("call_out")).alias("call_out"),
        F.when(F.col("callee_listed"), F.col("callee_name")).otherwise(F.col("call_in")).alias("call_in"),
        "call_type", "call_time", "duration")


def start_end_text(calls: DataFrame) -> DataFrame:
    """Add ``start_time`` and ``end_time`` (start + duration) as UTC text."""
    end_ms = F.col("call_time") + F.col("duration") * F.lit(1000)
    return (calls.withColumn("start_time", utc_text(F.col("call_time")))
            .withColumn("end_time", utc_text(end_ms)))


def call_detail(calls: DataFrame, phone_book: DataFrame) -> DataFrame:
    """Successful calls with both names and start and end text."""
    ok = calls.where(is_success(F.col("call_type")))
    named = start_end_text(with_names(ok, phone_book))
    return named.select("seq", "sid", "call_out", "caller_name", "call_in", "callee_name",
                        "start_time", "end_time", "duration")
