"""Calls from the numbers of a subscriber whose account was broken into."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from eventide.functions.text import strip_control
from eventide.functions.timeutil import MS_PER_HOUR, floor_to


@F.pandas_udf(StringType())
def _composed(names: pd.Series) -> pd.Series:
    return names.map(lambda name: name and unicodedata.normalize("NFC", name))


def calls_after_break_ins(break_ins: DataFrame, directory: DataFrame, calls: DataFrame, within_ms: int = MS_PER_HOUR) -> DataFrame:
    """One row per break-in and call from its user's numbers less than ``within_ms`` later.

    ``id, seq, user_name, call_out, call_in, call_time`` and ``new_contact``,
    true if the number never called ``call_in`` before (null without one).
    Names match in composed Unicode form, without control characters and
    spaces at their ends; all numbers listed under a name are searched.
    """
    def matched(name: str):
        return strip_control(_composed(F.col(name))).alias("subscriber")

    numbers = directory.select(F.col("phone_number").alias("call_out"), matched("name")).distinct()
    since = F.col("event_time") * 1000
    # calls meet break-ins by number and time bucket, so a busy number is split
    bucket = floor_to(since, within_ms)
    watched = (break_ins.select("id", "user_name", "event_time").distinct()
               .select("id", "user_name", since.alias("since"), matched("user_name"),
                       F.explode(F.array(bucket, bucket + within_ms)).alias("bucket"))
               .join(numbers, "subscriber").drop("subscriber"))
    # contacts are marked per call, before break-ins multiply the rows, and by pair, so a busy number is split here too
    earlier = Window.partitionBy("call_out", "call_in").orderBy("call_time")
    made = calls.select("seq", "call_out", "call_in", "call_time", floor_to(F.col("call_time"), within_ms).alias("bucket"),
                        F.when(F.col("call_in").isNotNull(), F.rank().over(earlier) == 1).alias("new_contact"))
    return (made.join(watched, ["call_out", "bucket"])
            .where((F.col("call_time") >= F.col("since")) & (F.col("call_time") < F.col("since") + within_ms))
            .select("id", "seq", "user_name", "call_out", "call_in", "call_time", "new_contact"))
