"""Removal of passages that repeat across a corpus, byte for byte.

Every byte is removed that lies in a string of ``length`` bytes which also
starts earlier: in a document with a smaller id, or earlier in the same one.

All strings of that length in a text are dealt into runs by their smallest
short gram (by hash), so equal strings always carry the same gram at the same
place. Grams that occur once settle their runs at once. Runs that are equal as
a whole settle each other: only the first one stays. What is left are different
runs around the same gram, such as common phrases and the edges of copied
passages.

A string reaches further out from its gram on one side than on the other. So
each run left is cut in two, the strings that reach far to the left and those
that reach far to the right, and both parts are gathered by the gram with its
surroundings on that side. Equal strings still meet, and most others part. The
parts that meet go into shards, each shard gets a suffix array by induced
sorting, and suffixes next to each other that share ``length`` bytes are the
repeated strings. A group of parts too large for a shard is cut again in the
same way, by half of what is still open each time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.batches import discard, kept_by_worker, slices, stored
from eventide.llm.suffix_arrays import common_prefixes, suffix_array
from eventide.llm.words import mix

LENGTH = 100
GRAM = 24
# Bytes of text per suffix array, and bytes of a text handled at a time.
SHARD_BYTES = 1 << 20
PIECE_BYTES = 1 << 22

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_PLACE_BITS = 24

# A run is packed into one number: 18 bits that tell texts under a repeated id
# apart, 31 bits for the first string's start, 7 for the place of the gram after
# it and 7 for the number of strings.
_MARK_BITS, _START_BITS, _SMALL_BITS = 18, 31, 7


def _powers() -> tuple[np.ndarray, np.ndarray]:
    def run(base: int) -> np.ndarray:
        return np.cumprod(np.append(np.uint64(1), np.full(PIECE_BYTES + LENGTH, base, np.uint64)), dtype=np.uint64)
    return run(_BASE), run(_INVERSE)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[:len(values) - (width - size)], values[width - size:])


def runs_of(data: bytes, length: int = LENGTH) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of strings that share their smallest gram: gram, content, start, place of the gram from there, and count."""
    power, inverse = kept_by_worker("hash powers", _powers)
    for begin in range(0, len(data) - length + 1, PIECE_BYTES):
        piece = np.frombuffer(data, np.uint8, min(PIECE_BYTES + length - 1, len(data) - begin), begin)
        sums = np.append(np.uint64(0), np.cumsum((piece + np.uint64(1)) * power[:len(piece)], dtype=np.uint64))

        def content(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return mix((sums[ends] - sums[starts]) * inverse[starts])

        grams = mix((sums[GRAM:] - sums[:-GRAM]) * inverse[:len(piece) - GRAM + 1])
        # the place in the low bits makes the leftmost of equal grams the smallest
        marked = (grams >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | np.arange(len(grams), dtype=np.uint64)
        place = (_smallest(marked, length - GRAM + 1) & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
        starts = np.concatenate([[0], np.flatnonzero(place[1:] != place[:-1]) + 1])
        counts = np.diff(np.append(starts, len(place)))
        yield grams[place[starts]], content(starts, starts + counts + length - 1), starts + begin, place[starts] - starts, counts


def _mark() -> Column:
    """Tells texts under the same id apart."""
    return F.xxhash64("text").bitwiseAND((1 << _MARK_BITS) - 1)


def _keyed(docs: DataFrame) -> DataFrame:
    """Texts with an order: rows without an id come last."""
    return docs.select(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc"), _mark().alias("mark"), "text")


def _all_runs(docs: DataFrame, length: int) -> DataFrame:
    def run(batches):
        for batch in slices(batches):
            for doc, mark, text in zip(*(c.to_pylist() for c in batch.columns)):
                for grams, contents, starts, places, counts in runs_of((text or "").encode(), length):
                    packed = (((mark << _START_BITS) + starts << _SMALL_BITS) + places << _SMALL_BITS) + counts
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(grams.view(np.int64)), pa.array(contents.view(np.int64)),
                         pa.array(np.full(len(grams), doc)), pa.array(packed)], ["gram", "content", "doc", "run"])

    return _keyed(docs).mapInArrow(run, "gram long, content long, doc long, run long")


def _unpacked(runs: DataFrame) -> DataFrame:
    def part(above: int, bits: int) -> Column:
        return F.shiftright("run", above).bitwiseAND((1 << bits) - 1)

    return runs.select("gram", "content", "doc", part(2 * _SMALL_BITS + _START_BITS, _MARK_BITS).alias("mark"),
                       part(2 * _SMALL_BITS, _START_BITS).alias("start"), part(_SMALL_BITS, _SMALL_BITS).alias("place"),
                       part(0, _SMALL_BITS).alias("count"))


_PARTS = "key long, doc long, mark long, start long, low int, high int, data binary"
_PART_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
_COVERED = "doc long, mark long, start long, end long"


def halves(key: int, start: int, low: int, high: int, data: bytes, length: int) -> Iterator[tuple]:
    """A run of strings in two parts, by the side on which they reach further beyond ``data[low:high]``.

    All strings hold that stretch. Each part is keyed by ``key`` and the bytes
    that all of its strings hold as well, which widen the stretch.
    """
    last = len(data) - length
    left = (length - (high - low) + 1) // 2
    right = length - (high - low) - left + 1
    split = low - left  # the last string that holds ``left`` bytes more before the stretch
    if split >= 0:
        end = min(split, last)
        yield _key(key, b"<", data[low - left:low]), start, low - left, high, data[:end + length]
    if split < last:
        begin = max(split + 1, 0)
        yield _key(key, b">", data[high:high + right]), start + begin, low - begin, high + right - begin, data[begin:]


def _key(key: int, side: bytes, beside: bytes) -> int:
    return xxhash.xxh3_64_intdigest(side + beside, key & ((1 << 64) - 1)) - (1 << 63)


def _batch_of_parts(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _PART_TYPES)],
                                      ["key", "doc", "mark", "start", "low", "high", "data"])


def _run_parts(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """The bytes of runs, each in two parts."""
    def run(batches):
        for batch in slices(batches):
            rows = []
            for doc, mark, text, wanted in zip(*(c.to_pylist() for c in batch.columns)):
                data = text.encode()
                for r in wanted:
                    own = data[r["start"]:r["start"] + r["count"] + length - 1]
                    for key, start, *rest in halves(r["gram"], r["start"], r["place"], r["place"] + GRAM, own, length):
                        rows.append((key, doc, mark, start, *rest))
            if rows:
                yield _batch_of_parts(rows)

    wanted = runs.groupBy("doc", "mark").agg(F.collect_list(F.struct("gram", "start", "place", "count")).alias("wanted"))
    return (_keyed(docs.where("text is not null")).join(wanted, ["doc", "mark"]).select("doc", "mark", "text", "wanted")
            .mapInArrow(run, _PARTS))


def _cut_again(parts: DataFrame, length: int) -> DataFrame:
    def run(batches):
        for batch in slices(batches):
            rows = [(key, doc, mark, *rest) for old, doc, mark, *part in zip(*(c.to_pylist() for c in batch.columns))
                    for key, *rest in halves(old, *part, length)]
            if rows:
                yield _batch_of_parts(rows)

    return parts.select("key", "doc", "mark", "start", "low", "high", "data").mapInArrow(run, _PARTS)


def repeated_in_shard(rows: list[tuple], length: int) -> Iterator[tuple]:
    """Repeated stretches of runs (doc, mark, start, data), but for first occurrences."""
    rows.sort(key=lambda row: (row[0], row[2]))
    sizes = np.array([len(row[3]) for row in rows])
    begins = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
    text = np.frombuffer(b"\0".join(row[3] for row in rows), np.uint8)
    owner = np.repeat(np.arange(len(rows)), sizes + 1)[:len(text)]
    offset = np.arange(len(text)) - begins[owner]
    whole = offset <= sizes[owner] - length
    order = suffix_array(text)
    order = order[whole[order]]
    if not len(order):
        return
    groups = np.flatnonzero(~common_prefixes(text, order, length))
    # strings are ordered by document, then by start there
    docs = np.unique([row[0] for row in rows], return_inverse=True)[1]
    when = (docs[owner[order]] << 32) + np.array([row[2] for row in rows])[owner[order]] + offset[order]
    first = np.repeat(np.minimum.reduceat(when, groups), np.diff(np.append(groups, len(order))))
    late = np.sort(order[when > first])
    if len(late):
        for part in np.split(late, np.flatnonzero(np.diff(late) != 1) + 1):
            doc, mark, start, _ = rows[owner[part[0]]]
            yield doc, mark, start + int(offset[part[0]]), start + int(offset[part[-1]]) + length


def _by_suffix_arrays(parts: DataFrame, length: int) -> DataFrame:
    def shards(batches) -> Iterator[list[tuple]]:
        rows, size, last = [], 0, None
        for batch in slices(batches):
            for key, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= SHARD_BYTES and key != last:
                    yield rows
                    rows, size = [], 0
                rows.append(tuple(row))
                size, last = size + len(row[-1]), key
        if rows:
            yield rows

    def run(batches):
        for rows in shards(batches):
            if found := list(repeated_in_shard(rows, length)):
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)],
                                                 ["doc", "mark", "start", "end"])

    return (parts.repartition("key").sortWithinPartitions("key").select("key", "doc", "mark", "start", "data")
            .mapInArrow(run, _COVERED))


def _repeated_among(parts: DataFrame, length: int) -> DataFrame:
    """Repeated stretches of parts that share their key; takes the place of ``parts``."""
    found = []
    while not parts.isEmpty():
        shared = parts.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
        met = stored(parts.join(shared, "key").withColumn("content", F.xxhash64("data")), "parts-that-meet")
        discard(parts)
        # parts that are equal as a whole settle each other first
        kinds = stored(met.groupBy("key", "content").agg(
            F.min(F.struct("doc", "start", "mark", "low", "high", "data")).alias("first")), "kinds-of-parts")
        firsts = kinds.select("key", "content", F.struct("first.doc", "first.start").alias("first"))
        late = (met.select("key", "content", "doc", "mark", "start", (F.col("start") + F.length("data")).alias("end"))
                .join(firsts, ["key", "content"]).where(F.struct("doc", "start") > F.col("first"))
                .select("doc", "mark", "start", "end"))
        found.append(stored(late, "equal-parts"))
        discard(met)
        groups = (kinds.groupBy("key").agg(F.count("*").alias("n"), F.sum(F.length("first.data")).alias("bytes"))
                  .where("n > 1"))
        different = kinds.join(groups, "key").select("key", "first.*", "bytes")
        found.append(stored(_by_suffix_arrays(different.where(F.col("bytes") <= SHARD_BYTES), length), "repeated-strings"))
        parts = stored(_cut_again(different.where(F.col("bytes") > SHARD_BYTES), length), "smaller-parts")
        discard(kinds)
    discard(parts)
    return reduce(DataFrame.unionByName, found, parts.sparkSession.createDataFrame([], _COVERED))


def find_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Stretches of bytes to remove: ``doc``, ``mark``, ``start`` and ``end``; they may overlap."""
    runs = _all_runs(docs, length)
    repeated = runs.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    kept = stored(runs.join(repeated, "gram").select("gram", "content", "doc", "run"), "repeated-runs")
    runs = _unpacked(kept)

    kinds = stored(runs.groupBy("gram", "content").agg(
        F.min(F.struct("doc", "start", "mark", "place", "count")).alias("first")), "first-runs")
    late = stored(runs.join(kinds, ["gram", "content"])
                  .where(F.struct("doc", "start") > F.struct("first.doc", "first.start"))
                  .select("doc", "mark", "start", (F.col("start") + F.col("count") + (length - 1)).alias("end")), "equal-runs")
    discard(kept)

    different = kinds.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1")
    unsettled = kinds.join(different, "gram").select("gram", "first.*")
    parts = stored(_run_parts(docs, unsettled, length), "parts-of-runs")
    discard(kinds)
    return late.unionByName(_repeated_among(parts, length))


def _kept(data: bytes, stretches: list[dict] | None) -> tuple[bytes, int]:
    """What is left of a text, and the number of separate stretches removed."""
    parts, done, removed = [], 0, 0
    for start, end in sorted((s["start"], s["end"]) for s in stretches or ()):
        if start > done or not removed:
            parts.append(data[done:start])
            removed += 1
        done = max(done, end)
    return b"".join(parts) + data[done:], removed


def _with_stretches(docs: DataFrame, length: int) -> DataFrame:
    """The rows of ``docs`` with the stretches to remove from their texts in ``__stretches``."""
    repeats = stored(find_repeats(docs, length).groupBy("doc", "mark").agg(
        F.collect_set(F.struct("start", "end")).alias("__stretches")), "repeats")
    rows = docs.select("*", F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("__doc"), _mark().alias("__mark"))
    return (rows.join(repeats.withColumnsRenamed({"doc": "__doc", "mark": "__mark"}), ["__doc", "__mark"], "left")
            .drop("__doc", "__mark"))


def removal_digests(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What removing repeated passages does to every document.

    ``doc_id``, ``n_bytes`` of the UTF-8 text, ``n_removed`` bytes, ``n_spans``
    (separate removed stretches) and ``kept_sha256`` of the remaining bytes. A
    null text is an empty one. Rows that repeat an id and a text do not count as
    earlier than each other; rows without an id come after all others.
    """
    def run(batches):
        for batch in slices(batches):
            sizes, removed, spans, digests = [], [], [], []
            for text, stretches in zip(batch.column("text").to_pylist(), batch.column("__stretches").to_pylist()):
                data = (text or "").encode()
                kept, count = _kept(data, stretches)
                sizes.append(len(data))
                removed.append(len(data) - len(kept))
                spans.append(count)
                digests.append(hashlib.sha256(kept).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in (sizes, removed, spans)),
                 pa.array(digests, pa.string())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return (_with_stretches(docs.select("doc_id", "text"), length).select("doc_id", "text", "__stretches")
            .mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents without repeated passages, with their own columns.

    Characters that lose some of their bytes are removed whole. Null texts stay
    null, and documents that lose all of their text stay as empty ones.
    """
    def run(batches):
        for batch in slices(batches):
            found = zip(batch.column("text").to_pylist(), batch.column("__stretches").to_pylist())
            column = pa.array([_kept(text.encode(), stretches)[0].decode(errors="ignore") if stretches else text
                               for text, stretches in found], pa.string())
            yield (batch.set_column(batch.schema.get_field_index("text"), "text", column)
                   .select([name for name in batch.schema.names if name != "__stretches"]))

    return _with_stretches(docs, length).select(*docs.columns, "__stretches").mapInArrow(run, docs.schema)
