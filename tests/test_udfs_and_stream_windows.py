"""User-function helpers and live windowed aggregates."""

from __future__ import annotations

import tempfile

import pandas as pd
import pyarrow.compute as pc
from pyspark.sql import functions as F

from eventide.operators.udfs import aggregate_with_finisher, map_values, map_with_resource
from eventide.sources.collection import CALLS, from_records
from eventide.streaming import windows as live
from eventide.streaming.word_count import run_to_end


def test_map_values_matches_column_expression(spark):
    df = spark.createDataFrame([(1, 10), (2, None), (3, 9007199254740993)], "seq bigint, d bigint").coalesce(1)
    got = df.select("seq", map_values(lambda s, d: pc.add(s, d), "bigint", "seq", "d")
                    .alias("v")).orderBy("seq").collect()
    assert [r.v for r in got] == [11, None, 9007199254740996]


def test_map_with_resource_opens_and_closes_once_per_task(spark):
    df = spark.range(0, 100, numPartitions=4).withColumnRenamed("id", "n")

    def open_resource(partition, attempt):
        return {"partition": partition}

    def map_batch(resource, batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"n": batch["n"], "task": resource["partition"]})

    out = map_with_resource(df, open_resource, map_batch, lambda r: None, "n bigint, task int")
    rows = out.collect()
    assert sorted(r.n for r in rows) == list(range(100))
    assert len({r.task for r in rows}) == 4


def test_user_aggregate_matches_builtin(spark, data_root):
    calls = spark.read.parquet(f"{data_root}/odd/call_log.parquet").select("sid", "duration")
    got = aggregate_with_finisher(
        calls.repartition(6), ["sid"], create=lambda: (0, 0),
        add=lambda acc, row: (acc[0] + 1, acc[1] + (0 if pd.isna(row["duration"]) else int(row["duration"]))),
        merge=lambda a, b: (a[0] + b[0], a[1] + b[1]),
        finish=lambda key, acc: f"{key[0]}:{acc[0]}:{acc[1]}", result_type="string")
    expected = calls.groupBy("sid").agg(F.format_string("%s:%d:%d", "sid", F.count(F.lit(1)),
                                                         F.coalesce(F.sum("duration"), F.lit(0))).alias("result"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def _scripted(spark, batches, build):
    root = tempfile.mkdtemp(prefix="live-win-")
    for i, rows in enumerate(batches):
        from_records(spark, rows, CALLS).coalesce(1).write.parquet(f"{root}/in/b{i:03d}")
    stream = spark.readStream.schema(CALLS).option("maxFilesPerTrigger", 1).parquet(f"{root}/in/*")
    q = (build(stream).writeStream.format("parquet").outputMode("append").option("path", f"{root}/out")
         .option("checkpointLocation", f"{root}/ck").trigger(availableNow=True).start())
    run_to_end(q)
    return spark.read.parquet(f"{root}/out")


BATCHES = [
    [(1, "a", "1", "2", "success", 1000, 5), (2, "a", "1", "2", "busy", 2000, 0)],
    [(3, "b", "1", "2", "success", 6000, 9)],
    [(4, "a", "1", "2", "success", 1500, 5)],           # behind by less than the delay: counted
    [(5, "b", "1", "2", "busy", 20000, 0)],
    [(55, "y", "1", "2", "busy", 20000, 0)],            # spacer: Spark drops late rows one batch later
    [(6, "a", "1", "2", "success", 2500, 50)],          # its window has closed: dropped
    [(7, "z", "1", "2", "busy", 100000, 0)],            # far-future row closes the rest
]


def test_live_tumbling_counts_drop_closed_windows(spark):
    out = _scripted(spark, BATCHES, lambda s: live.stream_window_counts(s, "5 seconds"))
    got = sorted((r.sid, r.window_start, r.log_count) for r in out.collect())
    assert got == [("a", 0, 3), ("b", 5000, 1), ("b", 20000, 1), ("y", 20000, 1)]


def test_live_success_seconds_and_longest_call(spark):
    out = _scripted(spark, BATCHES, lambda s: live.stream_success_seconds(s, "5 seconds", out="sd"))
    assert sorted((r.sid, r.window_start, r.sd) for r in out.collect()) == [("a", 0, 10), ("b", 5000, 9)]
    longest = _scripted(spark, BATCHES, lambda s: live.stream_longest_calls(s))
    got = sorted((r.sid, r.window_start, r.seq) for r in longest.collect())
    assert got == [("a", -5000, 4), ("a", 0, 4), ("b", 0, 3), ("b", 5000, 3)]
