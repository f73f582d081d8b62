"""Keyed aggregates: counts, sums, running totals and their changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.calls import is_success
from eventide.operators.running import DEFAULT_WIDTH, running_count, running_sum

# Total successful call seconds per station, over a view named ``{view}``.
SUCCESS_DURATION_SQL = """
SELECT sid, SUM(duration) AS d_c
FROM {view}
WHERE call_type = 'success'
GROUP BY sid
"""


def station_counts(calls: DataFrame, key: str = "sid", out: str = "log_count") -> DataFrame:
    """Rows per station, every outcome counted (works as a streaming aggregate)."""
    return calls.groupBy(key).agg(F.count(F.col(key)).alias(out))


def sql_success_duration(spark: SparkSession, calls: DataFrame, view: str = "station_log") -> DataFrame:
    """Successful call seconds per station through Spark SQL over a temp view."""
    calls.createOrReplaceTempView(view)
    return spark.sql(SUCCESS_DURATION_SQL.format(view=view))


def running_success_duration(calls: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """For each successful call in arrival order, its station's running total of seconds."""
    ok = calls.where(is_success(F.col("call_type"))).select("seq", "sid", "duration")
    return running_sum(ok, ["sid"], ["seq"], "duration", "total", width).select("seq", "sid", "total")


def count_changelog(calls: DataFrame, key: str = "sid", width: int = DEFAULT_WIDTH) -> DataFrame:
    """The per-key count as a changelog: for each arriving row, a retraction of
    the old count (unless it is the key's first row) and the new count."""
    counted = running_count(calls.select("seq", key), [key], ["seq"], "c", width)
    changes = F.when(F.col("c") == 1, F.array(F.struct(F.lit(True).alias("is_add"), F.col("c").alias("n"))))
    changes = changes.otherwise(F.array(
        F.struct(F.lit(False).alias("is_add"), (F.col("c") - 1).alias("n")),
        F.struct(F.lit(True).alias("is_add"), F.col("c").alias("n"))))
    out = counted.select("seq", key, F.explode(changes).alias("ch"))
    return out.select("seq", F.col("ch.is_add").alias("is_add"), key, F.col("ch.n").alias("log_count"))
