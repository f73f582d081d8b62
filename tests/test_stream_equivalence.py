"""Operators run on a stream of the recorded tables give the batch result."""

from __future__ import annotations

import tempfile

import pytest

from eventide.functions.calls import CALL_COLUMNS
from eventide.operators import aggregates, enrich, routing, tokens
from eventide.operators.parse import parse_calls
from eventide.sources import topics
from eventide.sources.tables import SCHEMAS, read_table, stream_files, table_path
from eventide.streaming.word_count import run_to_end, stream_word_counts
from tests.compare import assert_same_rows, spark_rows


def _final(df, mode):
    """Run a streaming DataFrame over everything available; return what the sink holds."""
    name = f"out_{abs(hash((id(df), mode)))}"
    q = (df.writeStream.format("memory").queryName(name).outputMode(mode)
         .option("checkpointLocation", tempfile.mkdtemp(prefix="eq-")).trigger(availableNow=True).start())
    run_to_end(q)
    return df.sparkSession.table(name)


def _stream(spark, data_dir, name):
    return stream_files(spark, table_path(data_dir, name), SCHEMAS[name])


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/odd"


def test_routes_on_stream(spark, data_dir):
    build = lambda calls: routing.route_by_success(calls.select("seq", *CALL_COLUMNS))
    assert_same_rows(spark_rows(_final(build(_stream(spark, data_dir, "call_log")), "append")),
                     spark_rows(build(read_table(spark, data_dir, "call_log"))))


def test_station_counts_on_stream(spark, data_dir):
    build = lambda calls: aggregates.station_counts(calls.select("sid"))
    assert_same_rows(spark_rows(_final(build(_stream(spark, data_dir, "call_log")), "complete")),
                     spark_rows(build(read_table(spark, data_dir, "call_log"))))


def test_sql_success_duration_on_stream(spark, data_dir):
    streamed = aggregates.sql_success_duration(spark, _stream(spark, data_dir, "call_log"), "streamed_log")
    assert_same_rows(spark_rows(_final(streamed, "complete")),
                     spark_rows(aggregates.sql_success_duration(spark, read_table(spark, data_dir, "call_log"))))


def test_parse_and_tokens_on_stream(spark, data_dir):
    assert_same_rows(spark_rows(_final(parse_calls(_stream(spark, data_dir, "call_feed")), "append")),
                     spark_rows(parse_calls(read_table(spark, data_dir, "call_feed"))))
    assert_same_rows(spark_rows(_final(tokens.tokenize(_stream(spark, data_dir, "text_lines")), "append")),
                     spark_rows(tokens.tokenize(read_table(spark, data_dir, "text_lines"))))
    assert_same_rows(spark_rows(_final(stream_word_counts(_stream(spark, data_dir, "text_lines")), "complete")),
                     spark_rows(tokens.word_counts(read_table(spark, data_dir, "text_lines"))))


def test_topic_pairs_on_stream(spark, data_dir):
    assert_same_rows(spark_rows(_final(topics.topic_pairs(_stream(spark, data_dir, "topic_records")), "append")),
                     spark_rows(topics.topic_pairs(read_table(spark, data_dir, "topic_records"))))


def test_lookup_on_stream_reads_directory_per_batch(spark, data_dir):
    book = read_table(spark, data_dir, "phone_book")
    streamed = enrich.replace_numbers_by_names(_stream(spark, data_dir, "call_log"), book)
    assert_same_rows(spark_rows(_final(streamed, "append")),
                     spark_rows(enrich.replace_numbers_by_names(read_table(spark, data_dir, "call_log"), book)))


def test_udtf_word_count_on_stream(spark, data_dir):
    streamed = tokens.udtf_word_counts(spark, _stream(spark, data_dir, "text_lines"), view="streamed_lines")
    assert_same_rows(spark_rows(_final(streamed, "complete")),
                     spark_rows(tokens.trimmed_word_counts(read_table(spark, data_dir, "text_lines"))))


def test_gap_streams_match_batch(spark, data_dir):
    from eventide.operators import gaps
    from eventide.streaming import gaps as live_gaps

    calls = read_table(spark, data_dir, "call_log")
    stream = _stream(spark, data_dir, "call_log")
    assert_same_rows(spark_rows(_final(live_gaps.stream_gap_since_first(stream), "append")),
                     spark_rows(gaps.gap_since_first(calls)))
    stream = _stream(spark, data_dir, "call_log")
    assert_same_rows(spark_rows(_final(live_gaps.stream_gap_since_previous(stream), "append")),
                     spark_rows(gaps.gap_since_previous(calls)))


def test_gap_streams_across_batches(spark):
    from eventide.streaming import gaps as live_gaps

    root = tempfile.mkdtemp(prefix="gap-")
    schema = "seq bigint, call_out string, call_time bigint"
    batches = [[(1, "c", 10_000), (3, "c", 15_000)], [(2, "d", 0), (4, "c", 15_000)], [(5, "c", 12_000), (6, "c", 10_000)]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/in/b{i}")
    def run(build, name):
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/in/*")
        q = (build(stream).writeStream.format("parquet").option("path", f"{root}/{name}")
             .option("checkpointLocation", f"{root}/{name}-ck").trigger(availableNow=True).start())
        run_to_end(q)
        return sorted((r.seq, r.gap) for r in spark.read.parquet(f"{root}/{name}").collect())
    assert run(live_gaps.stream_gap_since_first, "first") == [(3, 5000), (4, 5000), (5, 2000), (6, 0)]
    assert run(live_gaps.stream_gap_since_previous, "prev") == [(3, 5000), (5, 3000), (6, 2000)]


def test_hourly_text_stream_and_arrival_windows(spark, data_dir):
    from eventide.operators.windows import arrival_window_counts
    from eventide.sinks import files

    root = tempfile.mkdtemp(prefix="hourly-")
    lines = files.call_text_lines(_stream(spark, data_dir, "call_log"))
    run_to_end(files.stream_hourly_text(lines, f"{root}/out", f"{root}/ck", once=True))
    expected = files.call_text_lines(read_table(spark, data_dir, "call_log"))
    assert_same_rows(spark_rows(files.read_hourly_text(spark, f"{root}/out")), spark_rows(expected))
    streamed = arrival_window_counts(_stream(spark, data_dir, "call_log"), ["sid"], "arrival_ts", "5 seconds")
    batch = arrival_window_counts(read_table(spark, data_dir, "call_log"), ["sid"], "arrival_ts", "5 seconds")
    assert_same_rows(spark_rows(_final(streamed, "complete")), spark_rows(batch))



def test_word_count_over_text_files_round_trip(spark, data_dir):
    from eventide.sources.text import read_text_lines, stream_text_lines

    root = tempfile.mkdtemp(prefix="text-")
    # A text file holds one record per line, so lines with line breaks cannot round-trip.
    lines = read_table(spark, data_dir, "text_lines").where("line NOT LIKE '%\\n%' AND line NOT LIKE '%\\r%'")
    lines.select("line").write.text(f"{root}/in")
    expected = tokens.word_counts(lines)
    assert_same_rows(spark_rows(tokens.word_counts(read_text_lines(spark, f"{root}/in"))), spark_rows(expected))
    streamed = stream_word_counts(stream_text_lines(spark, f"{root}/in"))
    assert_same_rows(spark_rows(_final(streamed, "complete")), spark_rows(expected))
