"""Streams lose and repeat nothing: odd file names, late partitions, several writers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide.operators.approx import distinct_callers
from eventide.functions.timeutil import utc_hour_bucket
from eventide.sinks import merge
from eventide.sources.connector import CallLinesSource, register
from eventide.streaming.ingest import topic_line_stream
from eventide.streaming.word_count import run_to_end

RECORD = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestamp_type int"


def test_connector_reads_each_new_file_once(spark, tmp_path):
    register(spark)
    folder, out, checkpoint = (str(tmp_path / name) for name in ("in", "out", "ck"))

    def put(name, seq):
        spark.createDataFrame([(seq, "x")], "seq bigint, line string").coalesce(1).write.parquet(f"{folder}/{name}")

    def drain():
        lines = spark.readStream.format(CallLinesSource.name()).option("path", folder).load()
        run_to_end(lines.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
                   .format("parquet").start(out))

    put("m", 1)
    drain()
    put("a", 2)  # sorts before the file already read
    drain()
    assert sorted(r.seq for r in spark.read.parquet(out).collect()) == [1, 2]


def test_lagging_partition_and_late_repeat(spark, tmp_path):
    folder = str(tmp_path / "in")
    early, late = dt.datetime(2025, 3, 3, 1), dt.datetime(2025, 3, 3, 9)
    batches = [[(0, 0, late), (0, 1, late)], [(1, 0, early), (0, 1, late), (0, 2, late)], [(0, 0, late), (1, 0, early)]]
    for n, rows in enumerate(batches):
        spark.createDataFrame([(None, b"v", "t", p, o, ts, 0) for p, o, ts in rows], RECORD).coalesce(1) \
            .write.mode("append").parquet(folder)
        records = spark.readStream.schema(RECORD).parquet(folder)
        run_to_end(topic_line_stream(records, "t").writeStream.option("checkpointLocation", str(tmp_path / "ck"))
                   .trigger(availableNow=True).format("parquet").start(str(tmp_path / "out")))
    found = sorted((r.partition, r.offset) for r in spark.read.parquet(str(tmp_path / "out")).collect())
    assert found == [(0, 0), (0, 1), (0, 2), (1, 0)]


def test_two_streams_into_one_table(spark, tmp_path):
    schema = "seq bigint, sid string, call_out string, call_in string, call_type string, call_time bigint, duration bigint"
    folder, target = str(tmp_path / "in"), str(tmp_path / "totals")
    spark.createDataFrame([(1, "s", "a", "b", "success", 1741000000000, 5)], schema).write.parquet(folder)
    for checkpoint in ("one", "two"):
        calls = spark.readStream.schema(schema).parquet(folder)
        run_to_end(merge.stream_daily_totals(calls, target, str(tmp_path / checkpoint), once=True))
    assert [r.calls for r in merge.read_totals(spark, target).collect()] == [2]


def test_extreme_values(spark):
    row = spark.range(1).select(utc_hour_bucket(F.lit(9_000_000_000_000_000_000)).alias("hour")).first()
    assert row.hour is None
    calls = spark.createDataFrame([("s", 0, "")], "sid string, call_time bigint, call_out string")
    assert distinct_callers(calls).first().callers == pytest.approx(1)
