"""File sinks: calls as text lines in hourly folders, routed outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eventide.functions.calls import CALL_COLUMNS
from eventide.functions.timeutil import utc_hour_bucket


def call_text_lines(calls: DataFrame, time_col: str = "arrival_ts") -> DataFrame:
    """``bucket, line``: each call as comma-joined text in its UTC arrival hour.

    Numbers are plain decimals and a null is an empty field.
    """
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in CALL_COLUMNS]
    bucket = utc_hour_bucket(F.unix_millis(F.col(time_col)))
    return calls.select(bucket.alias("bucket"), F.concat_ws(",", *fields).alias("line"))


def write_hourly_text(lines: DataFrame, path: str) -> None:
    """Write lines as UTF-8 text files, one folder per ``bucket``.

    Spark's commit protocol publishes only complete files, so readers never
    see partial lines.
    """
    lines.write.mode("append").partitionBy("bucket").text(path)


def stream_hourly_text(lines: DataFrame, path: str, checkpoint: str,
                       interval: str = "2 seconds", once: bool = False) -> StreamingQuery:
    """Streaming form: a file sink rolling new files every ``interval`` (or
    processing what is available and stopping when ``once``)."""
    writer = (lines.writeStream.format("text").partitionBy("bucket").option("path", path)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    return writer.start()


def read_hourly_text(spark: SparkSession, path: str) -> DataFrame:
    """Read the bucket folders back as ``bucket, line``."""
    df = spark.read.option("basePath", path).text(path)
    return df.select(F.col("bucket").cast("string").alias("bucket"), F.col("value").alias("line"))


def write_routes(routed: DataFrame, path: str, route_col: str = "route") -> None:
    """One pass writing each route to its own folder (``route=<name>``)."""
    routed.write.mode("append").partitionBy(route_col).parquet(path)


def read_route(spark: SparkSession, path: str, route: str, route_col: str = "route",
               schema: StructType | None = None) -> DataFrame:
    """Read back one route's output folder.

    With the ``schema`` of the routed rows, a route that got none reads as empty.
    """
    if schema is None:
        return spark.read.parquet(f"{path.rstrip('/')}/{route_col}={route}")
    return spark.read.schema(schema).parquet(path).where(F.col(route_col) == route).drop(route_col)
