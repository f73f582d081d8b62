"""A clean call table: uniform outcomes, and a reason for every row that is set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.calls import CALL_COLUMNS
from eventide.functions.text import strip_control

# Outcomes of a call, and misspellings of them.
OUTCOMES = ["success", "fail", "busy", "barring"]
MISSPELLED = {"buzy": "busy", "basy": "busy"}

CLEAN, REDELIVERED, BAD_TIME, BAD_OUTCOME = "clean", "redelivered", "bad_time", "bad_outcome"


def uniform_outcome(call_type: Column) -> Column:
    """One of :data:`OUTCOMES`, or null for anything else."""
    text = F.lower(strip_control(call_type))
    for wrong, right in MISSPELLED.items():
        text = F.when(text == wrong, right).otherwise(text)
    return F.when(text.isin(OUTCOMES), text)


def labelled_calls(calls: DataFrame) -> DataFrame:
    """Every call with its uniform ``outcome`` and a ``label``, the first that applies:

    ``redelivered`` if a row with a smaller ``seq`` has the same content,
    ``bad_time``, ``bad_outcome``, or ``clean``. Contents are combined before
    they move, and only the numbers of first rows come back, so very many copies
    of one call do not meet in one task.
    """
    first = calls.groupBy(*CALL_COLUMNS).agg(F.min("seq").alias("first_seq")).select("first_seq")
    marked = calls.join(first, F.col("seq") == F.col("first_seq"), "left").withColumn(
        "outcome", uniform_outcome(F.col("call_type")))
    label = (F.when(F.col("first_seq").isNull(), REDELIVERED).when(F.col("call_time") <= 0, BAD_TIME)
             .when(F.col("outcome").isNull(), BAD_OUTCOME).otherwise(CLEAN))
    return marked.select("seq", label.alias("label"), "sid", "call_out", "call_in", "outcome", "call_time", "duration")
