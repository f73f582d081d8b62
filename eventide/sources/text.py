"""Text inputs: files read once, and unbounded line streams."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files (local, HDFS or object store) as ``line``; one row per line."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files with the file that each comes from: ``file``, ``line``.

    ``file`` is the value of folders named ``file=<value>`` where there are
    such, so that a large file may be written in parts, and else the file's path.
    """
    lines = spark.read.text(path)
    if "file" not in lines.columns:
        lines = lines.withColumn("file", F.col("_metadata.file_path"))
    return lines.select("file", F.col("value").alias("line"))


def stream_text_lines(spark: SparkSession, path: str | None = None, fmt: str = "text",
                      options: Mapping[str, str] | None = None) -> DataFrame:
    """An unbounded stream of lines as ``line``.

    By default new files in the folder ``path`` are read as they appear (a
    replayable source that survives restarts). Any other line source fits
    through ``fmt`` and ``options``, e.g. Spark's ``socket`` format with
    ``host`` and ``port`` for a quick local feed.
    """
    reader = spark.readStream.format(fmt)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    df = reader.load(path) if path is not None else reader.load()
    return df.select(F.col("value").cast("string").alias("line"))
