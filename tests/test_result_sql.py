"""Each job against the SQL that states its result, on regular and on odd data."""

from __future__ import annotations

import pytest

from eventide.plans import calls, enrich, ingest, logins, outputs, reports, streams, subscribers, text, windows
from tests.compare import assert_matches_sql

CASES = [
    (windows.longest_call, windows.LONGEST_SUCCESS_PER_WINDOW_SQL),
    (windows.longest_call_out_of_order, windows.LONGEST_SUCCESS_ON_TIME_SQL),
    (windows.tumbling_call_count, windows.TUMBLING_COUNT_ON_TIME_SQL),
    (windows.sliding_call_count, windows.SLIDING_COUNT_ON_TIME_SQL),
    (windows.tumbling_success_duration, windows.TUMBLING_SUCCESS_SECONDS_SQL),
    (windows.sliding_success_duration, windows.SLIDING_SUCCESS_SECONDS_SQL),
    (windows.station_failure_rate_sliding, windows.FAILURE_SHARE_SLIDING_SQL),
    (windows.arrival_tumbling_count, windows.ARRIVAL_TUMBLING_COUNT_SQL),
    (windows.arrival_sliding_count, windows.ARRIVAL_SLIDING_COUNT_SQL),
    (calls.side_output_calls, calls.SUCCESS_ROUTES_SQL),
    (calls.split_select_calls, calls.SUCCESS_BRANCH_TAGS_SQL),
    (calls.station_call_count, calls.CALLS_PER_STATION_SQL),
    (calls.aggregate_changelog, calls.STATION_COUNT_CHANGELOG_SQL),
    (calls.sql_success_duration, calls.SUCCESS_SECONDS_PER_STATION_SQL),
    (calls.running_duration, calls.RUNNING_SUCCESS_SECONDS_SQL),
    (calls.call_start_end, calls.CALL_START_END_TEXT_SQL),
    (calls.dedup_redelivered_calls, calls.FIRST_ARRIVAL_PER_CONTENT_SQL),
    (calls.station_daily_summary, calls.STATION_DAY_SUMMARY_SQL),
    (calls.caller_daily_usage, calls.CALLER_DAY_USAGE_SQL),
    (calls.top_stations_per_hour, calls.TOP_STATIONS_PER_HOUR_SQL),
    (calls.late_data_report, calls.LATE_ROWS_PER_STATION_DAY_SQL),
    (calls.replayed_watermark, calls.REPLAYED_WATERMARKS_SQL),
    (calls.allowed_lateness_count, calls.LATENESS_FIRINGS_SQL),
    (calls.late_calls, calls.EXPIRED_CALLS_SQL),
    (calls.gap_since_first_call, calls.GAP_FROM_FIRST_CALL_SQL),
    (calls.gap_since_previous_call, calls.GAP_FROM_PREVIOUS_CALL_SQL),
    (logins.consecutive_login_failures, logins.THREE_FAILURES_WITHIN_10S_SQL),
    (logins.login_failures_per_user_hour, logins.LOGIN_FAILURES_PER_USER_HOUR_SQL),
    (enrich.lookup_caller_names, enrich.NAMES_FOR_NUMBERS_SQL),
    (enrich.enriched_call_detail, enrich.CALL_DETAIL_SQL),
    (text.tokenize_lines, text.LINE_TOKENS_SQL),
    (text.batch_word_count, text.WORD_COUNTS_SQL),
    (text.running_word_count, text.RUNNING_WORD_COUNTS_SQL),
    (text.udtf_word_count, text.TRIMMED_WORD_COUNTS_SQL),
    (text.top_words, text.TOP_100_WORDS_SQL),
    (ingest.parse_call_lines, ingest.PARSED_CALL_LINES_SQL),
    (ingest.union_call_streams, ingest.MERGED_CALL_SOURCES_SQL),
    (ingest.connect_pairs_and_lines, ingest.PAIRS_AND_LINES_SQL),
    (ingest.stream_as_table, ingest.CALLS_WITH_EVENT_TIME_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


OUTPUT_CASES = [
    (outputs.csv_call_table, outputs.CSV_CALL_FIELDS_SQL),
    (outputs.custom_source_calls, outputs.VALID_FEED_CALLS_SQL),
    (outputs.calls_to_hourly_files, outputs.HOURLY_CALL_LINES_SQL),
    (outputs.calls_to_jdbc, outputs.STATION_LOG_ROWS_SQL),
    (outputs.words_to_kafka, outputs.TOKEN_MESSAGES_SQL),
    (outputs.word_counts_to_kafka, outputs.WORD_COUNT_MESSAGES_SQL),
    (outputs.word_counts_to_hash_store, outputs.WORD_COUNT_HASH_SQL),
    (outputs.merge_station_totals, outputs.STATION_DAY_TOTALS_SQL),
    (streams.streaming_word_count, streams.STREAMED_WORD_COUNTS_SQL),
    (streams.resumable_word_count, streams.STREAMED_WORD_COUNTS_SQL),
    (streams.snapshot_restore_word_count, streams.STREAMED_WORD_COUNTS_SQL),
    (streams.ingest_call_lines, streams.INGESTED_CALLS_SQL),
    (logins.login_attack_alerts_stream, logins.THREE_FAILURES_ON_TIME_SQL),
    (reports.arrival_window_process, windows.ARRIVAL_TUMBLING_COUNT_SQL),
    (calls.callee_failure_runs, calls.FAILURE_RUNS_SQL),
    (logins.login_failure_sessions, logins.FAILURE_SESSIONS_SQL),
    (reports.station_hourly_load, reports.HOURLY_LOAD_SQL),
    (reports.station_load_forecast_backtest, reports.FORECAST_BACKTEST_SQL),
    (reports.station_hourly_traffic, reports.HOURLY_TRAFFIC_SQL),
    (subscribers.overlapping_caller_calls, subscribers.OVERLAPPING_CALLS_SQL),
    (subscribers.clean_call_table, subscribers.LABELLED_CALLS_SQL),
    (logins.login_break_ins, logins.BREAK_INS_SQL),
    (subscribers.station_movements, subscribers.STATION_TRIPS_SQL),
    (subscribers.shared_contact_numbers, subscribers.SHARED_CONTACTS_SQL),
    (subscribers.break_in_calls, subscribers.BREAK_IN_CALLS_SQL),
    (reports.station_silences, reports.UNLIKELIEST_SILENCES_SQL),
]


@pytest.mark.parametrize("job,sql", OUTPUT_CASES, ids=[c[0].__name__ for c in OUTPUT_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_output_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, data_dir), sql, data_dir)
