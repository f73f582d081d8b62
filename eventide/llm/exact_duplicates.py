"""Documents with equal texts, found with a Bloom filter in two passes.

The first pass counts how often each place of a Bloom filter is hit and keeps
the places hit more than once: one short number per place and task moves, but
no document. The second pass looks every text up in the filter. A text whose
places are not all kept has no equal and passes straight through; only the
others are shuffled by the digest of their text and grouped exactly.

The filter has 16 places for each document and at most :data:`MOST_BITS`, so
it can always be sent to every task. Beyond that size more documents are
shuffled, and the result stays the same.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Places of one bitmap, as bitmap_construct_agg builds them.
BLOCK_BITS = 1 << 15
PLACES_PER_DOCUMENT = 16
# 128 MB of bitmaps.
MOST_BITS = 1 << 30
# Parts that a group of equal texts is counted in.
SALTS = 64

_WHITE_SPACE = " \t\n\x0b\x0c\r"


def normalised(text: Column) -> Column:
    """``text`` without ASCII white space; null counts as empty."""
    return reduce(lambda t, space: F.replace(t, F.lit(space), F.lit("")), _WHITE_SPACE, F.coalesce(text, F.lit("")))


def _in_block(text_hash: Column, n: int) -> Column:
    """The ``n``-th place of a text in its block."""
    return F.shiftrightunsigned(text_hash, 34 + 15 * n).bitwiseAND(BLOCK_BITS - 1).cast("int")


def repeated_places(hashes: DataFrame, blocks: int) -> DataFrame:
    """The filter: ``block`` and ``bits``, a bitmap of the places hit more than once."""
    h = F.col("text_hash")
    hits = hashes.select(F.pmod(h, F.lit(blocks)).alias("block"),
                         F.explode(F.array(_in_block(h, 0), _in_block(h, 1))).alias("place"))
    return (hits.groupBy("block", "place").agg(F.count("*").alias("hits")).where("hits > 1")
            .groupBy("block").agg(F.bitmap_construct_agg(F.col("place").cast("long")).alias("bits")))


def _is_set(bits: Column, place: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, F.shiftright(place, 3) + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, place.bitwiseAND(7)) == 1


def with_possible_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with ``__repeated``: false where no other row has an equal text."""
    h = F.xxhash64(normalised(F.col("text")))
    wanted = min(docs.count() * PLACES_PER_DOCUMENT, MOST_BITS)
    blocks = max(1, -(-wanted // BLOCK_BITS))
    places = repeated_places(docs.select(h.alias("text_hash")), blocks).select(
        F.col("block").alias("__block"), F.col("bits").alias("__bits"))
    hashed = docs.withColumn("__hash", h)
    found = hashed.join(F.broadcast(places), F.pmod("__hash", F.lit(blocks)) == F.col("__block"), "left")
    hit = _is_set(F.col("__bits"), _in_block(F.col("__hash"), 0)) & _is_set(F.col("__bits"), _in_block(F.col("__hash"), 1))
    return found.withColumn("__repeated", F.coalesce(hit, F.lit(False))).drop("__hash", "__block", "__bits")


def _preference(text: Column, doc_id: Column) -> Column:
    """Orders equal texts: the most characters first, then the smallest id, rows without an id last."""
    return F.struct((-F.coalesce(F.length(text), F.lit(0))).alias("length"), doc_id.isNull().alias("no_id"),
                    doc_id.alias("doc_id"))


def group_equal_texts(docs: DataFrame) -> DataFrame:
    """Which document stands for each document's text.

    One row per row of ``docs``: ``doc_id``, ``keep_id`` (the document that
    stays), ``group_size`` (rows with an equal text), ``kept`` and
    ``text_sha256`` of the text without ASCII white space. Texts are equal if
    they are so without white space; null, empty and blank texts are all equal.
    The row with the most characters stays, then the one with the smallest id.
    Rows that repeat both the id and the text that stay are all marked as kept.
    """
    digest = F.sha2(normalised(F.col("text")), 256)
    rows = with_possible_repeats(docs.select("doc_id", "text")).select(
        "doc_id", digest.alias("text_sha256"), _preference(F.col("text"), F.col("doc_id")).alias("rank"), "__repeated")
    alone = rows.where(~F.col("__repeated")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"),
        "text_sha256")

    # a text with very many copies is counted and looked up in parts
    repeated = rows.where("__repeated").withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)))
    parts = repeated.groupBy("text_sha256", "salt").agg(F.min("rank").alias("best"), F.count("*").alias("n"))
    groups = parts.groupBy("text_sha256").agg(F.min("best").alias("best"), F.sum("n").alias("group_size"),
                                              F.collect_set("salt").alias("salts"))
    groups = groups.select("text_sha256", "best", "group_size", F.explode("salts").alias("salt"))
    grouped = repeated.join(groups, ["text_sha256", "salt"]).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", (F.col("rank") == F.col("best")).alias("kept"),
        "text_sha256")
    return alone.unionByName(grouped)


def keep_one_of_equals(docs: DataFrame) -> DataFrame:
    """One document of every group with equal texts, with its own columns.

    The rules are those of :func:`group_equal_texts`, but exactly one row of a
    group stays even where rows repeat an id. Copies combine before they move.
    """
    marked = with_possible_repeats(docs)
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns])
    best = (marked.where("__repeated").groupBy(F.sha2(normalised(F.col("text")), 256).alias("__digest"))
            .agg(F.min_by(row, _preference(F.col("text"), F.col("doc_id"))).alias("__row")))
    return marked.where(~F.col("__repeated")).select(*docs.columns).unionByName(best.select("__row.*"))
