"""Corpus operators against brute-force versions, round trips and held-out labels.

All texts here are made up for the tests, personal data and keys included.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import struct
import sys
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm import (batches, byte_tokens, fingerprints, labelled_samples, licenses, near_duplicates, packing,
                          personal_data, quality, repeated_passages, similar_vectors, toxicity)
from eventide.llm.suffix_arrays import suffix_array

SCHEMA = "doc_id long, text string, band string, root long, start long"


def documents(spark, rows):
    """Rows with columns whose names the operators use inside."""
    return spark.createDataFrame([(doc_id, text, "x", 1, 2) for doc_id, text in rows], SCHEMA)


def prose(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdeé", k=rng.randint(2, 8))) for _ in range(count)]


@pytest.fixture(scope="module")
def odd_rows():
    base = prose(1, 120)
    near = [*base[:60], "changed", *base[61:]]
    return [(0, " ".join(base)), (1, " ".join(near)), (2, " ".join(base)), (3, None), (4, ""), (5, " \n\t "),
            (6, "one two"), (7, "ONE two"), (8, " ".join(prose(2, 20_000))), (9, " ".join(prose(3, 90))),
            (9, " ".join(base)), (None, " ".join(base)), (6, "one two"), (10, "x" * 5000)]


def test_suffix_array_matches_sorting():
    rng = np.random.default_rng(3)
    for _ in range(500):
        text = rng.integers(0, rng.integers(1, 5), rng.integers(0, 50)).astype(np.uint8)
        data = text.tobytes()
        assert suffix_array(text).tolist() == sorted(range(len(data)), key=lambda i: data[i:])


def test_near_duplicates_match_all_pairs(spark, odd_rows):
    rows = odd_rows + [(20 + k, " ".join([*prose(5, 80)[:k], "new", *prose(5, 80)[k + 1:]])) for k in range(0, 80, 7)]
    sets = [(i, {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if (w := (t or "").encode().lower().split()) else set())
            for i, t in rows]
    root = {i: i for i, _ in rows if i is not None}
    for _ in root:
        for i, one in sets:
            for j, other in sets:
                if None not in (i, j) and (i == j or one and 100 * len(one & other) >= 80 * len(one | other)):
                    root[i] = root[j] = min(root[i], root[j])
    found = near_duplicates.group_near_duplicates(documents(spark, rows), 4).collect()
    assert sorted((r.doc_id or -1, r.n_shingles, r.component_id or -1) for r in found) == sorted(
        (i or -1, len(s), root.get(i) or -1) for i, s in sets)
    kept = near_duplicates.keep_one_of_each(documents(spark, rows), 4)
    assert kept.columns == ["doc_id", "text", "band", "root", "start"]
    assert {r.doc_id for r in kept.collect()} == {i for i in root if root[i] == i} | {None}


def test_pairs_left_apart_are_compared_in_a_band_they_share(spark):
    """Pairs over the threshold, also those with a band that agrees only in the last digits of its coordinates."""
    rng = random.Random(8)
    rows = []
    for k in range(300):
        words = [f"w{k}x{j}" for j in range(210)]
        start = rng.randint(1, 20)
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(words[start:]))]
    _, classes = near_duplicates._distinct_sets(documents(spark, rows), 5)
    members = near_duplicates._with_shared_bands(classes)
    roots = classes.select("doc_id", F.col("doc_id").alias("root"))
    pairs = near_duplicates._pairs_left_apart(members, roots, classes, 80).collect()
    assert sorted(map(tuple, pairs)) == [(2 * k, 2 * k + 1) for k in range(300)]


def test_repeated_bytes_match_every_string(spark, odd_rows, monkeypatch):
    shared = " ".join(prose(9, 40))
    rows = odd_rows + [(30 + k, f"{k} {shared} {k}") for k in range(8)]
    key = lambda i: (1 << 63) - 1 if i is None else i
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for k in range(len(data) - 99):
            first[data[k:k + 100]] = min(first.get(data[k:k + 100], (1 << 64, 0)), (key(i), k))
    expected = []
    for i, text in rows:
        data = (text or "").encode()
        gone = {b for k in range(len(data) - 99) if first[data[k:k + 100]] < (key(i), k) for b in range(k, k + 100)}
        kept = bytes(c for k, c in enumerate(data) if k not in gone)
        expected.append((i or -1, len(data), len(gone), sum(b - 1 not in gone for b in gone), hashlib.sha256(kept).hexdigest()))
    for size in (repeated_passages.SHARD_BYTES, 1):  # groups too large for a shard are cut down to single strings
        monkeypatch.setattr(repeated_passages, "SHARD_BYTES", size)
        found = repeated_passages.removal_digests(documents(spark, rows)).collect()
        assert sorted((r[0] or -1, *r[1:]) for r in found) == sorted(expected)


def test_licence_places(spark):
    rows = [(1, "under the MIT license, and Under The mit License"), (2, None), (3, "the mit under license"),
            (4, "Apache License, Version 2.0; cc by-nc"), (5, "gnu general public license")]
    found = {r.doc_id: r for r in licenses.scan_licenses(documents(spark, rows)).collect()}
    assert found[1][1:6] == (9, 2, 0, 5, "mit")
    assert found[2][1:] == (0, 0, None, None, "", "", 0.0)
    assert (found[3].n_base, found[3].labels) == (0, "")
    assert found[4][2:6] == (2, 0, 5, "apache-2,cc-by-nc")
    assert (found[5].base_labels, found[5].labels) == ("", "gpl")


def test_licence_places_match_a_plain_search(spark):
    rng = random.Random(4)
    words = "under the mit license apache version 2 cc by nc gnu general public".split()
    rows = [(k, "".join(rng.choice(words) + rng.choice((" ", ", ", "-")) for _ in range(rng.randint(0, 400)))
             + rng.choice(("", "under the mit license"))) for k in range(150)]
    rows.append((999, "under the MIT license; " * 16_000))
    keys = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
    found = {r.doc_id: r for r in licenses.scan_licenses(documents(spark, rows)).collect()}
    for doc_id, text in rows:
        own = re.findall("[a-z0-9]+", text.lower())
        places = [(k, label) for label, key in keys.items() for k in range(len(own))
                  if own[k:k + len(key.split())] == key.split()]
        starts = [k for k, _ in places]
        assert found[doc_id][1:6] == (len(own), len(places), min(starts, default=None), max(starts, default=None),
                                      ",".join(sorted({label for _, label in places})))


def test_personal_data(spark):
    text = ("mail a.b@c-d.org, 10.0.0.255 or 10.0.0.256, card 4111 1111 1111 1111, not 4111 1111 1111 1112, "
            "call +1 (202) 555-0143, token = \"0641917ea4e9feb9cda83477b57ac2654884f485\" and the year 1999")
    model = personal_data.learn()
    spans = {(kind, text[start:end]) for kind, start, end in personal_data.find_spans(text, model)}
    assert {("email", "a.b@c-d.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
            ("phone", "+1 (202) 555-0143"), ("key", "0641917ea4e9feb9cda83477b57ac2654884f485")} <= spans
    clean = personal_data.redact(documents(spark, [(1, text), (2, None), (3, "")]), model).orderBy("doc_id").collect()
    assert "[EMAIL]" in clean[0].text and "@" not in clean[0].text and "1999" in clean[0].text
    assert (clean[1].text, clean[2].text) == (None, "")


def test_numbers_of_any_length_are_no_addresses():
    model = personal_data.learn()
    for text in ("0" * 5000 + ".1.1.1", "9" * 5000 + ".1.1.1", "1.1.1." + "7" * 5000):
        found = [span for span in personal_data.find_spans(text, model) if span[0] == "ip"]
        assert found == ([("ip", 0, len(text))] if text[0] == "0" else [])


def test_own_score_column_survives_filtering(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    own = docs.withColumn("quality_score", F.lit("mine"))
    kept = quality.keep_good(own, quality.learn(docs, labels, F.lit(True)))
    assert kept.columns == own.columns and {r.quality_score for r in kept.select("quality_score").distinct().collect()} == {"mine"}


def test_worker_keeps_few_objects():
    made = [batches.kept_by_worker(f"made up {k}", lambda k=k: k) for k in range(5)]
    state = sys.modules["eventide_worker_state"].__dict__
    assert made == list(range(5)) and [k for k in state if k.startswith("made up")] == ["made up 3", "made up 4"]


def test_packing_covers_every_token_once(spark, odd_rows):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [row for row in odd_rows if row[0] not in (6, 9, None)] + [(50, "a.b C'est ΑΣ İx\x1cy ｆ １２ don't...")]
    pieces = packing.pack_documents(documents(spark, rows), tokenizer).collect()
    import struct
    import zlib
    from tokenizers import Tokenizer
    full = Tokenizer.from_file(tokenizer)
    for doc_id, text in rows:
        ids = [*full.encode(text or "", add_special_tokens=False).ids, 2]
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        assert [p.start for p in own] == list(np.cumsum([0] + [p.length for p in own])[:-1])
        assert sum(p.length for p in own) == len(ids) == own[0].doc_tokens
        for p in own:
            part = ids[p.start:p.start + p.length]
            assert p.ids_crc32 == zlib.crc32(struct.pack(f"<{len(part)}I", *part))
    for sequence in {p.sequence_id for p in pieces}:
        inside = sorted((p.offset, p.length) for p in pieces if p.sequence_id == sequence)
        ends = np.cumsum([length for _, length in inside])
        assert [offset for offset, _ in inside] == [0, *ends[:-1]] and ends[-1] <= packing.CAPACITY


def test_nearest_vectors_match_all_products(spark):
    rng = np.random.default_rng(5)
    rows = [(k, [float(x) for x in rng.normal(size=6).round(1)]) for k in range(300)]
    rows += [(400 + k, rows[0][1]) for k in range(20)]
    odd = [(1000, None), (1001, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (1050, [float("nan")] * 6), (1100, [float("inf")] * 6)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = similar_vectors.top_products(df, F.col("vec_id") % 50 == 0).collect()
    whole = {k: np.floor(np.array(v, np.float32).astype(float) * 256) for k, v in rows}
    expected = []
    for query in (k for k in whole if k % 50 == 0):
        best = sorted((-int(whole[query] @ v), k) for k, v in whole.items() if k != query)[:5]
        expected += [(query, n, k, -score) for n, (score, k) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_short_vectors_are_skipped(spark, monkeypatch):
    long, short = np.full((3, 4), 9.0), np.full((5, 4), 1.0)
    assert similar_vectors.within_reach(long, short, np.array([36.0, 37.0, -np.inf])).tolist() == [True, False, True]
    rng = np.random.default_rng(8)
    rows = [(k, [float(x) for x in rng.integers(-9, 10, 5) * (40 if k % 9 == 0 else 1)]) for k in range(400)]
    monkeypatch.setattr(similar_vectors, "BLOCK_ROWS", 16)
    found = similar_vectors.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
                                         F.col("vec_id") % 20 == 0, scale=1).collect()
    whole = {k: np.array(v) for k, v in rows}
    expected = [(q, n, k, -s) for q in whole if q % 20 == 0 for n, (s, k) in enumerate(
        sorted((-int(whole[q] @ v), k) for k, v in whole.items() if k != q)[:5], 1)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_a_far_id_leaves_blocks_small(spark):
    ids = [*range(20_000), 1 << 60]
    blocks = fingerprints.with_successor_head(documents(spark, [(k, str(k)) for k in ids])).collect()
    assert max(Counter(r.block for r in blocks).values()) < 1000
    following = dict(zip(ids, ids[1:] + ids[:1]))
    own = [r for r in blocks if not r.borrowed]
    last = {}
    for r in own:
        last[r.block] = max(last.get(r.block, -1), r.doc_id)
    assert len(own) == len(ids) and {r.block: r.doc_id for r in blocks if r.borrowed} == {
        block: following[doc_id] for block, doc_id in last.items()}


def test_fingerprints(spark, odd_rows):
    rows = [row for row in odd_rows if row[0] not in (6, 9, None)]
    found = fingerprints.compare_with_edited(documents(spark, rows)).orderBy("doc_id").collect()
    texts = [text or "" for _, text in rows]
    for row, text, following in zip(found, texts, texts[1:] + texts[:1], strict=True):
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert found[0].fingerprint == found[2].fingerprint and found[1].near_next > 0.8
    one, other = " ".join(prose(11, 900)), " ".join(prose(11, 900)[:450])
    a, b = fingerprints.sketch(one), fingerprints.sketch(other)
    assert fingerprints.resemblance(a, b) == pytest.approx(0.5, abs=0.15)
    assert fingerprints.containment(b, a) > 0.8
    assert fingerprints.distinct_shingles(a) == pytest.approx(896, rel=0.3)
    assert np.array_equal(fingerprints.from_text(fingerprints.to_text(a)), a)


def test_byte_tokens_round_trip(spark, odd_rows):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoding = byte_tokens.load_encoding(ranks)
    long = "  a  b c\n\n d 12 " * 9000
    assert byte_tokens.encode(encoding, long) == encoding.encode_ordinary(long)
    digests = {r.doc_id: r for r in byte_tokens.token_digests(documents(spark, odd_rows), ranks).collect()}
    texts = dict(odd_rows)
    for doc_id, row in digests.items():
        if doc_id not in (9, None):
            assert row.decoded_sha256 == hashlib.sha256((texts[doc_id] or "").encode()).hexdigest()


def test_classifiers_on_held_out_labels(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    fold = labelled_samples.fold(F.col("doc_id"), 3)
    for module, label, column in ((quality, "quality", "quality_score"), (toxicity, "toxic", "toxicity_score")):
        scored = module.score_documents(docs, module.learn(docs, labels, fold != 1))
        right = (F.col(column) >= 0.5) == (F.col(label) == 1)
        assert scored.join(labels, "doc_id").where(fold == 1).agg(F.avg(right.cast("int"))).first()[0] > 0.9


def test_empty_tables(spark):
    docs = documents(spark, [])
    folder = os.environ["TOKENIZER_DIR"]
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for result in (near_duplicates.group_near_duplicates(docs), repeated_passages.removal_digests(docs),
                   licenses.scan_licenses(docs), personal_data.find_personal_data(docs),
                   packing.pack_documents(docs, f"{folder}/word_bpe_49k.json"), fingerprints.compare_with_edited(docs),
                   byte_tokens.token_digests(docs, f"{folder}/byte_bpe_multi_50k.tiktoken"),
                   similar_vectors.top_products(spark.createDataFrame([], "vec_id long, embedding array<float>"),
                                                F.col("vec_id") % 50 == 0),
                   quality.score_documents(docs, quality.learn(docs, labels, F.lit(True))),
                   toxicity.score_documents(docs, toxicity.learn(docs, labels, F.lit(True)))):
        assert result.count() == 0


def test_words_are_looked_up_once_and_learnt_again_when_forgotten(monkeypatch):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(tokenizer)
    texts = ["One word, two Words; one word.", "", "Zoë said 3.5 times: naïve!", "words two said, one last word"]
    expected = [struct.pack(f"<{len(ids)}I", *ids) for ids in (plain.encode(t, add_special_tokens=False).ids for t in texts)]
    words = packing.WordTokens(tokenizer)
    assert words.encode(texts) == expected

    class Counted(type(words.known)):
        lookups = 0

        def __getitem__(self, word):
            Counted.lookups += 1
            return super().__getitem__(word)

        def __contains__(self, word):
            Counted.lookups += 1
            return super().__contains__(word)

    known, words.known = words.known, Counted()
    words.known.update(known)
    assert words.encode(texts) == expected
    assert Counted.lookups == len(set(re.findall(r"3\.5|\w+|[^\w\s]+", " ".join(texts).lower())))

    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 5)
    words = packing.WordTokens(tokenizer)
    assert [words.encode([t])[0] for t in texts * 2] == expected * 2


def test_repeated_words_cost_no_more_lookups_and_marks_keep_their_ids():
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(tokenizer)
    # made up: letters whose normal form ends in a combining mark, alone and before other marks
    texts = ["Word (word) WORD... word's 'start'", "İ. x İ.", "H\u0331. \u1e96!", "\u0958. \u0958", "a\x1cb. c", " ", "a1. 2$$$"]
    expected = [struct.pack(f"<{len(ids)}I", *ids) for ids in (plain.encode(t, add_special_tokens=False).ids for t in texts)]
    lookups = []

    class Counted(type(packing.WordTokens(tokenizer).known)):
        def __getitem__(self, word):
            lookups.append(word)
            return super().__getitem__(word)

    words = packing.WordTokens(tokenizer)
    words.known = Counted()
    assert words.encode(texts * 50) == expected * 50
    assert len(lookups) == len(set(lookups))
