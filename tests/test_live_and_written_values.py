"""Values that writing, streaming or late arrival could change. All rows are made up for the tests."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from eventide.operators import alerts, forecast
from eventide.sources.csv_table import CALL_CSV_SCHEMA, register_csv_table, write_csv
from eventide.streaming.batches import BatchFolders
from eventide.streaming.names import start_named_calls
from eventide.streaming.word_count import run_to_end

CALLS = "seq bigint, sid string, call_out string, call_in string, call_type string, call_time bigint, duration bigint"


def test_text_survives_csv(spark):
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    rows = [("", None, " a ", "x,y", 1, None), (None, "", 'q"q', "é", None, 2), ("a\nb", "a\r\nb", "\r", "\n", 3, 3),
            ('\\', '\\"', '"', '",\n"', 4, 4), ("\t", "end\r", "'", "\x00", 5, 5)]
    write_csv(spark.createDataFrame(rows, CALL_CSV_SCHEMA), path)
    assert {tuple(r) for r in register_csv_table(spark, path, "written_calls").collect()} == set(rows)


def test_repeated_batch_of_named_calls_changes_nothing(spark):
    named = BatchFolders(spark, tempfile.mkdtemp(prefix="named-"))
    for batch_id in (0, 1, 1):
        named.write(batch_id, {"named": spark.createDataFrame([(batch_id,)], "seq bigint")})
    assert sorted(r.seq for r in named.read("named", "seq bigint").collect()) == [0, 1]


def test_names_added_between_batches_are_found(spark):
    root = tempfile.mkdtemp(prefix="names-")
    book = {"1": "Ann"}
    found = {}

    def run():
        calls = spark.readStream.schema(CALLS).parquet(f"{root}/in")
        run_to_end(start_named_calls(
            calls, lambda: spark.createDataFrame(list(book.items()), "phone_number string, name string"),
            lambda named, _: found.update({r.seq: r.call_out for r in named.collect()}), f"{root}/checkpoint"))

    for seq in (1, 2):
        row = (seq, "s", "2", "3", "success", 1000, 5)
        spark.createDataFrame([row], CALLS).write.mode("append").parquet(f"{root}/in")
        run()
        book["2"] = "Bo"
    assert found == {1: "2", 2: "Bo"}


def test_a_callee_that_only_fails_has_many_runs(spark):
    times = [k * 5000 + (k // 3) * 20_000 for k in range(300)]
    rows = spark.createDataFrame([("c", t, k, True) for k, t in enumerate(times)], "call_in string, t bigint, o bigint, is_fail boolean")
    assert alerts._run_rows(rows, "call_in", 8000, 60_000).agg(F.sum("__start")).first()[0] == 100


def test_all_stations_are_forecast_for_the_same_hour(spark):
    hour = 3_600_000
    calls = spark.createDataFrame([("a", hour), ("b", 5 * hour), ("b", 5 * hour + 1), (None, 2 * hour)], "sid string, call_time bigint")
    assert {r.forecast_hour for r in forecast.next_hour_forecast(calls).collect()} == {6 * hour}
    dense = {(r.sid, r.hour // hour): r.calls for r in forecast.dense_hourly_counts(calls).collect()}
    assert len(dense) == 15 and dense["b", 5] == 2 and dense["a", 5] == dense["b", 1] == 0 and dense[None, 2] == 1
