"""Groups of near-duplicate documents by circulant MinHash.

Two fixed permutations of a large range generate a whole signature: the first
scatters the shingles over the range, and the second, shifted circularly by
one place more for every coordinate, ranks them. Signatures are cut into
bands, and documents that agree on a band are candidates.

Documents with equal shingle sets are one class from the start. Inside a band
only documents of different components are compared: first with two leaders,
one of them from the middle of its group, and then, for those still apart from
the main component, with all others there whose signatures come near enough, each
pair in the first band that it shares. So a group of thousands of copies costs
about as many comparisons as it has members. Every link is confirmed on the full
shingle sets.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.batches import discard, kept_by_worker, slices, stored, texts
from eventide.llm.components import connected
from eventide.llm.words import mix, shingle_set, word_hashes

# A pair at the threshold of 0.8 agrees on none of the bands once in 100,000, and
# one at 0.4 on any of them once in 25.
BANDS = 64
BAND_ROWS = 8
# Coordinates of a signature; together they tell pairs far below the threshold.
COORDINATES = BANDS * BAND_ROWS

_RANGE = 1 << 20
_CHUNK = 2048
_SEED = 20_240_229


def _permutations() -> tuple[np.ndarray, np.ndarray]:
    """The scattering permutation, and every circular run of the ranking one."""
    rng = np.random.default_rng(_SEED)
    width = COORDINATES
    scatter, rank = rng.permutation(_RANGE), rng.permutation(_RANGE).astype(np.uint32)
    return scatter, np.lib.stride_tricks.sliding_window_view(np.concatenate([rank, rank[:width - 1]]), width)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Coordinate k is the smallest rank of the shingles after k circular shifts."""
    scatter, shifted = kept_by_worker("circulant permutations", _permutations)
    places = scatter[shingles & np.uint64(_RANGE - 1)]
    return np.min([shifted[places[k:k + _CHUNK]].min(axis=0) for k in range(0, len(places), _CHUNK)], axis=0)


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One hash per band of a signature."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in coordinates.reshape(BANDS, BAND_ROWS).T:
        keys = mix(keys + column)
    return keys.view(np.int64)


def digits(coordinates: np.ndarray) -> np.ndarray:
    """The last hexadecimal digit of every coordinate, 16 to a number."""
    places = np.arange(0, 64, 4, dtype=np.uint64)
    return ((coordinates.astype(np.uint64) & np.uint64(15)).reshape(-1, 16) << places).sum(axis=1).view(np.int64)


def _differing_digits(one: str, other: str) -> Column:
    """In how many digits two signatures differ."""
    def count(k: int) -> Column:
        bits = F.get(one, F.lit(k)).bitwiseXOR(F.get(other, F.lit(k)))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        return F.bit_count(bits.bitwiseAND(0x1111111111111111))
    return reduce(Column.__add__, map(count, range(COORDINATES // 16)))


def _first_shared_band(one: str, other: str) -> Column:
    """The number of the first band on which two documents agree; the keys tell, as the digits may agree by chance."""
    return F.array_position(F.zip_with(one, other, lambda a, b: a == b), True) - 1


def _most_differing(percent: int) -> int:
    """So few linked pairs differ in more digits that one in a million is missed."""
    chance = (1 - percent / 100) * 15 / 16
    return int(COORDINATES * chance + 4.75 * (COORDINATES * chance * (1 - chance)) ** 0.5)


def _sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    def run(batches):
        for batch in slices(batches):
            sizes, sets, bands, ends = [], [], [], []
            for text in texts(batch):
                shingles = shingle_set(word_hashes(text), shingle_words)
                sizes.append(len(shingles))
                sets.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                coordinates = signature(shingles) if len(shingles) else None
                bands.append(None if coordinates is None else band_keys(coordinates))
                ends.append(None if coordinates is None else digits(coordinates))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(ends, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "same", "bands", "digits"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, same binary, bands array<long>, digits array<long>")


def _confirmed(pairs: DataFrame, contents: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are alike enough."""
    def run(batches):
        last = None, None
        for batch in slices(batches):
            linked = []
            for b, one, other in zip(*(batch.column(c).to_pylist() for c in ("b", "text_a", "text_b"))):
                if last[0] != (b, other):  # rows come sorted by b where they were joined by sorting
                    last = (b, other), shingle_set(word_hashes(other), shingle_words)
                mine = shingle_set(word_hashes(one), shingle_words)
                common = len(np.intersect1d(mine, last[1], assume_unique=True))
                linked.append(100 * common >= percent * (len(mine) + len(last[1]) - common))
            yield pa.RecordBatch.from_struct_array(
                pa.array(batch.select(["a", "b"]).to_struct_array().filter(pa.array(linked, pa.bool_()))))

    first = contents.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = contents.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _merged(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` (doc_id, root) after joining the components that ``links`` connect; takes their place."""
    ends = (links.join(roots.select(F.col("doc_id").alias("a"), F.col("root").alias("ra")), "a")
            .join(roots.select(F.col("doc_id").alias("b"), F.col("root").alias("rb")), "b"))
    joined = connected(ends.select(F.col("ra").alias("a"), F.col("rb").alias("b")))
    moved = joined.select(F.col("node").alias("root"), F.col("root").alias("to"))
    merged = stored(roots.join(moved, "root", "left")
                    .select("doc_id", F.coalesce("to", "root").alias("root")), "near-duplicate-roots")
    discard(roots)
    return merged


def _distinct_sets(docs: DataFrame, shingle_words: int) -> tuple[DataFrame, DataFrame]:
    """The set of each row (``doc_id, n_shingles, same``), and each different set once with its signature."""
    sketches = stored(_sketches(docs, shingle_words), "near-duplicate-sketches")
    rows = stored(sketches.select("doc_id", "n_shingles", "same"), "near-duplicate-sets")
    classes = stored(sketches.where("same is not null and doc_id is not null").groupBy("same").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"),
        F.first("digits").alias("digits")), "near-duplicate-classes")
    discard(sketches)
    return rows, classes


def _with_shared_bands(classes: DataFrame) -> DataFrame:
    """``doc_id, size, number, band, middle`` for each band that a document shares with another."""
    bands = classes.select("doc_id", "size", F.posexplode("bands").alias("number", "band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(bands.join(shared, "band"), "near-duplicate-shared-bands")
    # documents that share bands with many others stand in the middle of their group
    middle = members.groupBy("doc_id").agg(F.sum("n").alias("middle"))
    placed = stored(members.join(middle, "doc_id").drop("n"), "near-duplicate-bands")
    discard(members)
    return placed


def _pairs_left_apart(members: DataFrame, roots: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components in a band that may still be alike, each once."""
    placed = members.join(roots, "doc_id")
    mixed = (placed.groupBy("band").agg(F.max_by("root", F.struct("middle", "doc_id")).alias("main"),
                                        F.min("root").alias("low"), F.max("root").alias("high"))
             .where("low <> high").select("band", "main"))
    placed = (placed.join(mixed, "band").join(classes.select("doc_id", "digits", "bands"), "doc_id")
              .select("band", "number", "doc_id", "size", "root", "digits", "bands", (F.col("root") != F.col("main")).alias("apart")))
    placed = stored(placed, "near-duplicate-members")
    apart = placed.where("apart").select("band", F.col("doc_id").alias("a"), F.col("size").alias("size_a"),
                                         F.col("root").alias("root_a"), F.col("digits").alias("digits_a"),
                                         F.col("bands").alias("bands_a"))
    # a set that is much smaller than another cannot resemble it enough, and
    # signatures that differ in many digits belong to pairs far below the threshold
    alike = (F.expr(f"100 * least(size, size_a) >= {percent} * greatest(size, size_a)")
             & (_differing_digits("digits", "digits_a") <= _most_differing(percent)))
    once = (~F.col("apart") | (F.col("a") < F.col("doc_id"))) & (F.col("root") != F.col("root_a"))
    pairs = apart.join(placed, "band").where(once & alike & (_first_shared_band("bands", "bands_a") == F.col("number")))
    pairs = stored(pairs.select(F.least("a", "doc_id").alias("a"), F.greatest("a", "doc_id").alias("b")), "near-duplicate-pairs")
    discard(placed)
    return pairs


def group_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The component of every document under links of at least ``percent`` resemblance.

    One row per row of ``docs``: ``doc_id``, ``n_shingles`` (distinct shingles),
    ``component_id`` (smallest id reachable over links) and ``kept`` (whether it
    is that document). Null, empty and blank texts have no shingles and are
    linked with nothing. Rows that share an id are one document with several
    texts, linked wherever one of them is. Rows without an id have no component
    and are kept.
    """
    rows, classes = _distinct_sets(docs, shingle_words)
    members = _with_shared_bands(classes)
    contents = stored(docs.where("doc_id is not null").select("doc_id", "text")
                      .join(members.select("doc_id").distinct(), "doc_id").where("text is not null"),
                      "near-duplicate-texts")

    # an id with several texts stands for all of their classes
    known = rows.where("same is not null and doc_id is not null").select("doc_id", "same").distinct()
    several = (known.join(classes.select("same", F.col("doc_id").alias("of")), "same")
               .groupBy("doc_id").agg(F.min("of").alias("a"), F.max("of").alias("most"), F.collect_set("of").alias("of"))
               .where("a <> most").select("a", F.explode("of").alias("b")))
    roots = stored(classes.select("doc_id", F.col("doc_id").alias("root")).distinct(), "near-duplicate-roots")
    roots = _merged(roots, several)

    for leader in (F.max_by("doc_id", F.struct("middle", "doc_id")), F.min("doc_id")):
        placed = members.join(roots, "doc_id")
        mixed = (placed.groupBy("band").agg(leader.alias("b"), F.min("root").alias("low"), F.max("root").alias("high"))
                 .where("low <> high").select("band", "b"))
        pairs = (placed.join(mixed, "band").select(F.col("doc_id").alias("a"), "b", "root").distinct()
                 .join(roots.select(F.col("doc_id").alias("b"), F.col("root").alias("other")), "b")
                 .where("root <> other").select("a", "b"))
        roots = _merged(roots, _confirmed(pairs, contents, shingle_words, percent))

    pairs = _pairs_left_apart(members, roots, classes, percent)
    roots = _merged(roots, _confirmed(pairs, contents, shingle_words, percent))
    groups = stored(classes.join(roots, "doc_id").select("same", F.col("root").alias("component")).distinct(),
                    "near-duplicate-groups")
    discard(members, contents, pairs, roots, classes)
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (rows.join(groups, "same", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def keep_one_of_each(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One document of every group of near duplicates, with its own columns.

    Rows that repeat both id and text are kept once, rows without an id always.
    """
    groups = group_near_duplicates(docs, shingle_words, percent)
    kept = docs.join(groups.where("kept and doc_id is not null").select("doc_id").distinct(), "doc_id", "left_semi")
    copy = F.row_number().over(Window.partitionBy("doc_id", "text").orderBy(F.lit(0)))
    return (kept.withColumn("__copy", copy).where("__copy = 1").select(*docs.columns)
            .unionByName(docs.where("doc_id is null")))
