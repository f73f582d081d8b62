"""Streams: restarts, snapshots, the connector and the live detectors."""

from __future__ import annotations

import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from pyspark.sql import functions as F

from eventide.operators.parse import valid_calls
from eventide.operators.tokens import word_counts
from eventide.sinks import hash_store, merge
from eventide.sources import connector
from eventide.streaming import ingest, word_count
from tests.compare import assert_same_rows, spark_rows


def _write_lines(folder, name, rows, row_group_size=None):
    table = pa.table({"seq": pa.array([r[0] for r in rows], pa.int64()),
                      "line": pa.array([r[1] for r in rows], pa.string())})
    pq.write_table(table, f"{folder}/{name}.parquet", row_group_size=row_group_size)


TEXT = [(0, "a b a"), (1, ""), (2, "  "), (3, "b  c "), (4, "Ä a"), (5, " x"), (6, "a\tb")]


def test_word_count_survives_stop_and_restart(spark):
    root = tempfile.mkdtemp(prefix="wc-")
    src, ck, sink = f"{root}/in", f"{root}/ck", f"{root}/out"
    import os
    os.makedirs(src)
    _write_lines(src, "part-0", TEXT[:3])
    word_count.run_to_end(word_count.start_word_count(spark, src, ck, sink))
    first = {r.word: r["count"] for r in word_count.latest_counts(spark, sink).collect()}
    assert first == {"a": 2, "b": 1, "": 1}
    _write_lines(src, "part-1", TEXT[3:5])
    _write_lines(src, "part-2", TEXT[5:])
    word_count.run_to_end(word_count.start_word_count(spark, src, ck, sink))
    word_count.run_to_end(word_count.start_word_count(spark, src, ck, sink))
    expected = word_counts(spark.createDataFrame(TEXT, "seq bigint, line string"))
    assert_same_rows(spark_rows(word_count.latest_counts(spark, sink)), spark_rows(expected))

    from eventide.plans.streams import snapshot_word_state
    from eventide.streaming.checkpoints import copy_checkpoint
    copy_checkpoint(spark, ck, f"{root}/snapshot")
    state = {r.word: r["count"] for r in snapshot_word_state(spark, f"{root}/snapshot").collect()}
    assert state == {r.word: r["count"] for r in expected.collect()}


LINES = [(10, "c1,111,222,success,1741000000000,5"), (11, "bad line"), (12, "c2,\t1,2,fail,1741003600000,0\r"),
         (13, "c1,111,222,success,1741000000000,5"), (14, ""), (15, "c3,1,2,busy,17x,0")]


def test_line_ingest_is_exactly_once_across_restarts(spark):
    import os
    root = tempfile.mkdtemp(prefix="ingest-")
    src = f"{root}/in"
    os.makedirs(src)
    _write_lines(src, "part-0", LINES[:2])
    table, quarantine, ck = f"{root}/calls", f"{root}/bad", f"{root}/ck"
    for q in ingest.start_line_ingest(ingest.feed_stream(spark, src), table, quarantine, ck):
        word_count.run_to_end(q)
    _write_lines(src, "part-1", LINES[2:])
    for _ in range(2):
        for q in ingest.start_line_ingest(ingest.feed_stream(spark, src), table, quarantine, ck):
            word_count.run_to_end(q)
    got = ingest.read_call_table(spark, table)
    assert sorted(r.seq for r in got.collect()) == [10, 12, 13]
    assert {r.seq: r.hour for r in got.collect()}[12] == "2025-03-03--12"
    assert sorted(r.seq for r in spark.read.parquet(quarantine).collect()) == [11, 14, 15]


def test_connector_partitions_and_stream_restart(spark, monkeypatch):
    import os
    root = tempfile.mkdtemp(prefix="conn-")
    src = f"{root}/in"
    os.makedirs(src)
    _write_lines(src, "part-0", LINES[:4], row_group_size=2)
    # a file of one and a third shares is read by two tasks
    monkeypatch.setattr(connector, "SHARE_BYTES", os.path.getsize(f"{src}/{os.listdir(src)[0]}") * 3 // 4)
    batch = connector.read_call_lines(spark, src)
    assert batch.rdd.getNumPartitions() == 2
    _write_lines(src, "part-1", LINES[4:], row_group_size=1)
    stream = connector.read_call_lines(spark, src, streaming=True)
    ck, out = f"{root}/ck", f"{root}/out"
    for _ in range(2):
        q = (stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", ck)
             .trigger(availableNow=True).start())
        word_count.run_to_end(q)
    expected = valid_calls(spark.createDataFrame(LINES, "seq bigint, line string"))
    assert_same_rows(spark_rows(spark.read.parquet(out)), spark_rows(expected))
    assert_same_rows(spark_rows(connector.read_call_lines(spark, src)), spark_rows(expected))


def test_merge_is_idempotent_and_touches_only_its_days(spark):
    root = tempfile.mkdtemp(prefix="merge-")
    schema = "seq bigint, sid string, call_type string, call_time bigint, duration bigint"
    day = 86_400_000
    b1 = spark.createDataFrame([(1, "a", "success", 0, 5), (2, "a", "busy", 10, 0), (3, "b", "success", day, 7)], schema)
    b2 = spark.createDataFrame([(4, "a", "success", 20, 1), (5, "c", "fail", 2 * day, 0)], schema)
    merge.merge_daily_totals(spark, b1, root, "b1")
    merge.merge_daily_totals(spark, b2, root, "b2")
    merge.merge_daily_totals(spark, b2, root, "b2")
    got = sorted((r.sid, str(r.day), r.calls, r.success_seconds) for r in merge.read_totals(spark, root).collect())
    assert got == [("a", "1970-01-01", 3, 6), ("b", "1970-01-02", 1, 7), ("c", "1970-01-03", 1, 0)]


class _FileHashClient:
    """A stand-in for a hash-store client, made up for the test: it appends each
    HSET to a local file so the test can read back what the executors sent."""

    def __init__(self, path):
        self.path = path
        self.pending = []

    def pipeline(self):
        return self

    def hset(self, name, key, value):
        self.pending.append(f"{name}\t{key}\t{value}\n")

    def execute(self):
        with open(self.path, "a", encoding="utf-8") as out:
            out.writelines(self.pending)
        self.pending = []


def test_hash_store_sink_upserts_latest_counts(spark):
    import functools

    path = tempfile.mkdtemp(prefix="hash-") + "/hset.log"
    counts = spark.createDataFrame([("a", 3), ("b", 1), ("", 2)], "word string, count bigint")
    hash_store.write_entries(hash_store.hash_entries(counts), functools.partial(_FileHashClient, path))
    with open(path, encoding="utf-8") as f:
        store = {}
        for line in f:
            name, key, value = line.rstrip("\n").split("\t")
            store.setdefault(name, {})[key] = value
    assert store == {"t_wc": {"a": "3", "b": "1", "": "2"}}


def test_routes_are_written_in_one_pass_and_read_separately(spark, data_root):
    from eventide.plans import calls
    from eventide.sinks import files

    path = tempfile.mkdtemp(prefix="routes-") + "/out"
    routed = calls.side_output_calls(spark, f"{data_root}/odd")
    files.write_routes(routed, path)
    main = files.read_route(spark, path, "main")
    side = files.read_route(spark, path, "not_success")
    assert main.count() == routed.where("route = 'main'").count()
    assert side.count() == routed.where("route = 'not_success'").count()
    assert main.where("call_type <> 'success'").count() == 0


def test_jdbc_rows_are_the_six_call_columns(spark, data_root):
    from eventide.sinks import jdbc

    calls = spark.read.parquet(f"{data_root}/odd/call_log.parquet")
    rows = jdbc.station_log_rows(calls)
    assert rows.columns == ["sid", "call_out", "call_in", "call_type", "call_time", "duration"]
    assert rows.count() == calls.count()


def test_streamed_daily_totals_merge_each_batch_once(spark, data_root):
    from eventide.plans.outputs import STATION_DAY_TOTALS_SQL
    from eventide.sources.tables import SCHEMAS
    from tests.compare import assert_matches_sql

    root = tempfile.mkdtemp(prefix="merge-stream-")
    calls = spark.read.parquet(f"{data_root}/odd/call_log.parquet")
    bounds = calls.agg(F.min("seq"), F.max("seq")).first()
    mid = (bounds[0] + bounds[1]) // 2
    calls.where(F.col("seq") <= mid).write.parquet(f"{root}/in/part-0")
    target, ck = f"{root}/totals", f"{root}/ck"

    def run():
        stream = (spark.readStream.schema(SCHEMAS["call_log"]).option("maxFilesPerTrigger", 1)
                  .parquet(f"{root}/in/*"))
        word_count.run_to_end(merge.stream_daily_totals(stream, target, ck, once=True))

    run()
    calls.where(F.col("seq") > mid).write.parquet(f"{root}/in/part-1")
    run()
    run()
    assert_matches_sql(merge.read_totals(spark, target), STATION_DAY_TOTALS_SQL, f"{data_root}/odd")
