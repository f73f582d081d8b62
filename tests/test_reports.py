"""Jobs without a fixed output: forecast and report lines against direct models."""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from eventide.plans import calls, logins, reports, windows

HOUR, DAY = 3_600_000, 86_400_000


def forecast_model(rows, days=7, recent_hours=3, weight=0.5):
    counts = defaultdict(Counter)
    for r in rows:
        if r["call_time"] != 0:
            counts[r["sid"]][r["call_time"] - r["call_time"] % HOUR] += 1
    out = {}
    target = max(max(per_hour) for per_hour in counts.values()) + HOUR
    for sid, per_hour in counts.items():
        same = sum(c for h, c in per_hour.items() if (target - h) % DAY == 0 and target - h <= days * DAY)
        recent = sum(c for h, c in per_hour.items() if target - h <= recent_hours * HOUR) / recent_hours
        span = min(days, (target - min(per_hour)) // DAY)
        seasonal = same / span if span > 0 else None
        value = recent if seasonal is None else weight * seasonal + (1 - weight) * recent
        out[sid] = (target, seasonal, recent, value)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_matches_direct_model(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    expected = forecast_model(pq.read_table(f"{data_dir}/call_log.parquet").to_pylist())
    got = {r.sid: r for r in reports.station_load_forecast(spark, data_dir).collect()}
    assert got.keys() == expected.keys()
    for sid, (target, seasonal, recent, value) in expected.items():
        row = got[sid]
        assert row.forecast_hour == target
        assert (row.seasonal is None) == (seasonal is None)
        if seasonal is not None:
            assert row.seasonal == pytest.approx(seasonal)
        assert row.recent == pytest.approx(recent)
        assert row.forecast_calls == pytest.approx(value)


def test_report_lines_cover_every_result(spark, data_root):
    data_dir = f"{data_root}/odd"
    lines = reports.report_lines(spark, data_dir)
    kinds = Counter(r.kind for r in lines.select("kind").collect())
    assert kinds["longest_call"] == windows.longest_call(spark, data_dir).count()
    assert kinds["failure_alert"] == calls.failure_alerts(spark, data_dir).count()
    assert kinds["login_failures"] == logins.consecutive_login_failures(spark, data_dir).count()
    sample = lines.where("kind = 'failure_alert'").first()
    assert sample.subject in sample.line and sample.line.startswith("callee ")
    assert lines.where("line IS NULL").count() == 0
