"""Equal texts against grouping in Python. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from eventide.llm import exact_duplicates

SCHEMA = "doc_id long, text string, block int, text_hash string"

ROWS = [(1, "a b"), (2, "ab"), (3, " a\tb\n"), (4, "AB"), (5, None), (6, ""), (7, " \r\n\x0b\x0c"), (8, "a b"),
        (9, "x" * 100_000), (10, "x" * 99_999 + " x"), (None, "ab"), (11, "only once"), (2, "ab"),
        *((100 + k, "the same line") for k in range(300)), *((500 + k, f"line {k}") for k in range(300))]


def documents(spark, rows):
    """Rows with columns whose names the operator uses inside."""
    return spark.createDataFrame([(doc_id, text, 7, "y") for doc_id, text in rows], SCHEMA)


def groups():
    found = defaultdict(list)
    for doc_id, text in ROWS:
        found["".join((text or "").translate({ord(c): None for c in " \t\n\x0b\x0c\r"}))].append(
            (-len(text or ""), doc_id is None, doc_id))
    return found


def test_groups_match_python(spark):
    expected = [(key[2], min(keys)[2], len(keys), key == min(keys), hashlib.sha256(text.encode()).hexdigest())
                for text, keys in groups().items() for key in keys]
    found = exact_duplicates.group_equal_texts(documents(spark, ROWS))
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))


def test_one_row_of_each_group_stays(spark):
    kept = exact_duplicates.keep_one_of_equals(documents(spark, ROWS))
    assert kept.columns == ["doc_id", "text", "block", "text_hash"]
    assert sorted(repr(row.doc_id) for row in kept.collect()) == sorted(repr(min(keys)[2]) for keys in groups().values())


def test_unequal_texts_pass_the_filter_by(spark):
    marked = exact_duplicates.with_possible_repeats(documents(spark, [(k, f"text {k}") for k in range(5000)] + ROWS))
    passed = marked.where("doc_id < 5000 and text like 'text %'").agg(F.avg((~F.col("__repeated")).cast("int"))).first()[0]
    assert passed > 0.95
    assert marked.where("text = 'the same line' and not __repeated").isEmpty()


def test_full_filter_changes_no_result(spark, monkeypatch):
    expected = exact_duplicates.group_equal_texts(documents(spark, ROWS)).collect()
    monkeypatch.setattr(exact_duplicates, "BLOCK_BITS", 8)
    monkeypatch.setattr(exact_duplicates, "MOST_BITS", 8)
    found = exact_duplicates.group_equal_texts(documents(spark, ROWS)).collect()
    assert sorted(map(repr, found)) == sorted(map(repr, expected))


def test_empty_table(spark):
    empty = documents(spark, [])
    assert exact_duplicates.group_equal_texts(empty).count() == exact_duplicates.keep_one_of_equals(empty).count() == 0
