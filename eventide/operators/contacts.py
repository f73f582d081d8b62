"""Pairs of numbers that call largely the same people.

Two numbers can only be alike enough if they share one of the rarest contacts
of each: with the contacts of every number ordered by how many numbers call
them, all but the last few must hold one that both have. Only there do numbers
meet, so a contact that everybody calls brings hardly any pairs together. The
contacts that a pair shares are then counted in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.calls import is_success

# Keeps rounding from asking for one shared contact too many.
_SLACK = 1e-9


def contact_sets(calls: DataFrame, least: int) -> DataFrame:
    """``number, contact, size`` of numbers with at least ``least`` contacts they reached."""
    reached = (calls.where(is_success(F.col("call_type")) & (F.col("call_in") != F.col("call_out")))
               .select(F.col("call_out").alias("number"), F.col("call_in").alias("contact")).distinct())
    sizes = reached.groupBy("number").agg(F.count("*").alias("size")).where(F.col("size") >= least)
    return reached.join(sizes, "number")


def _must_share(size: Column, other: Column, similarity: float) -> Column:
    """The fewest contacts that numbers with so many each share at this similarity."""
    return F.ceil((size + other) * (similarity / (1 + similarity)) - _SLACK)


def shared_contacts(calls: DataFrame, least: int = 5, similarity: float = 0.3) -> DataFrame:
    """``number_a, number_b, shared, similarity`` of every pair at least this similar.

    The similarity is the share of common contacts among those of either
    number. Contacts are the distinct others that a number reached; numbers
    with fewer than ``least`` are left out.
    """
    sets = contact_sets(calls, least)
    callers = sets.groupBy("contact").agg(F.count("*").alias("callers"))
    rarest = F.row_number().over(Window.partitionBy("number").orderBy("callers", "contact"))
    smallest_other = F.greatest(F.lit(least), F.ceil(F.col("size") * similarity - _SLACK))
    rare = (sets.join(callers, "contact").withColumn("place", rarest)
            .where(F.col("place") <= F.col("size") - _must_share(F.col("size"), smallest_other, similarity) + 1)
            .select("contact", "number", "size", (F.col("size") - F.col("place")).alias("left")))
    one, other = (rare.select("contact", *(F.col(c).alias(f"{c}_{side}") for c in ("number", "size", "left"))) for side in "ab")
    # at the rarest contact of both, those still to come must suffice
    enough = F.least("left_a", "left_b") + 1 >= _must_share(F.col("size_a"), F.col("size_b"), similarity)
    pairs = (one.join(other, "contact").where((F.col("number_a") < F.col("number_b")) & enough)
             .select("number_a", "number_b", "size_a", "size_b").distinct())

    own = sets.select(F.col("number").alias("number_a"), "contact")
    theirs = sets.select(F.col("number").alias("number_b"), "contact")
    counted = (pairs.join(own, "number_a").join(theirs, ["number_b", "contact"])
               .groupBy("number_a", "number_b", "size_a", "size_b").agg(F.count("*").alias("shared")))
    return (counted.select("number_a", "number_b", "shared",
                           (F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))).alias("similarity"))
            .where(F.col("similarity") >= similarity))
