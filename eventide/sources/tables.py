"""Parquet tables of a data folder, read with their declared schemas.

Each table is ``<data_dir>/<name>.parquet``. Reading goes through
``spark.read.parquet`` so Catalyst prunes columns and pushes filters into the
scan; callers select only the columns they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the event tables (DDL strings).
SCHEMAS = {
    "call_log": "seq bigint, sid string, call_out string, call_in string, call_type string, "
                "call_time bigint, duration bigint, arrival_ts timestamp",
    "call_feed": "seq bigint, line string",
    "login_events": "id bigint, user_name string, event_type string, event_time bigint",
    "text_lines": "seq bigint, line string",
    "phone_book": "phone_number string, name string",
    "topic_records": "key binary, value binary, topic string, partition int, offset bigint, "
                     "timestamp timestamp, timestamp_type int",
    "pair_feed": "seq bigint, key string, value int",
}

# Input of one micro-batch of a file stream.
BYTES_PER_TRIGGER = 64 << 30


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; known tables get their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def stream_files(spark: SparkSession, path: str, schema: str, files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files at ``path`` as a stream (Spark's replayable file source).

    A micro-batch takes as many files as :data:`BYTES_PER_TRIGGER` allows, so
    many small files do not make many batches; ``files_per_trigger`` sets a
    number of files instead.

    ``path`` may be a folder, whose files are read in arrival order and picked
    up as they appear, or a single file, which is streamed from its folder
    with a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_TRIGGER)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of its files."""
    return stream_files(spark, table_path(data_dir, name), SCHEMAS[name], files_per_trigger)
