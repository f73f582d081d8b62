"""Trending words of a topic against a direct count over its records."""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from eventide.plans import streams

HOUR = 3_600_000


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trending_words_match_direct_counts(spark, data_root, folder):
    records = pq.read_table(f"{data_root}/{folder}/topic_records.parquet").to_pylist()
    words = {(r["partition"], r["offset"]): (int(r["timestamp"].timestamp()) // 3600 * HOUR, r["value"].decode("utf-8", "replace"))
             for r in records if r["topic"] == "words" and r["value"] is not None}
    counts = Counter(words.values())
    expected = defaultdict(list)
    for (hour, word), count in counts.items():
        before = sum(counts[hour - k * HOUR, word] for k in range(1, 25))
        expected[hour].append((-24 * count / (before + 24), -count, word, before))
    rows = [(hour, rank, word, -count, before, pytest.approx(-score)) for hour, found in expected.items()
            for rank, (score, count, word, before) in enumerate(sorted(found)[:10], 1)]
    assert sorted(map(tuple, streams.trending_words(spark, f"{data_root}/{folder}").collect())) == sorted(rows, key=lambda r: r[:2])
