"""Influence of phone numbers in the network of calls.

A number passes its influence on to the numbers it calls, in proportion to the
calls, and every number also gets the same small share from everybody. Numbers
that call nobody pass theirs on to all. That last part only scales the result,
so it is left out of the iteration and made up for at the end: the influence
``s(b) = 1 + damping * sum of s(a) * calls(a, b) / calls(a)`` is summed up from
below, and divided by its total.

What is still missing after a step is at most ``damping / (1 - damping)`` times
what the step added, all numbers together. Every ``s`` is at least 1, so once
that bound is below ``tolerance``, no number is off by a larger share. In a large
network another bound gets there sooner: where no ``s`` grew by more than a share
``e`` of itself, none is off by more than ``e`` times the largest ``s``, because
what is passed on of the final ``s`` falls short of it by 1 everywhere. That one
has to hold :data:`CLOSER` times as well, so that influences keep their first six
digits in networks of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.calls import is_success
from eventide.session import ensure_checkpoint_dir

# Callees of a number that are handled together; a number that calls more is split.
CALLEES_TOGETHER = 100_000
# How much closer than the tolerance a large network is solved.
CLOSER = 1000
# Steps between two checkpoints of the influence.
STEPS = 4


def call_network(calls: DataFrame) -> DataFrame:
    """``caller, callee, calls``: successful calls between different numbers."""
    between = is_success(F.col("call_type")) & F.col("call_in").isNotNull() & (F.col("call_in") != F.col("call_out"))
    return (calls.where(between).groupBy(F.col("call_out").alias("caller"), F.col("call_in").alias("callee"))
            .agg(F.count("*").alias("calls")))


def influence(network: DataFrame, damping: float = 0.85, tolerance: float = 0.0005) -> DataFrame:
    """``number, influence, callers`` for every number of a :func:`call_network`.

    All influences sum to 1. Numbers are counted through once, so that each
    iteration moves only an id per number and the influence that tasks have added
    up for each callee; the network itself is dealt and sorted by caller once and
    kept. A caller with very many callees is split.
    """
    spark = network.sparkSession
    ensure_checkpoint_dir(spark)
    network = network.checkpoint()
    made = network.groupBy(F.col("caller").alias("number")).agg(
        F.sum("calls").alias("made"), F.ceil(F.count("*") / CALLEES_TOGETHER).alias("parts"))
    received = network.groupBy(F.col("callee").alias("number")).agg(F.count("*").alias("callers"))
    names = (received.join(made, "number", "full_outer")
             .select(F.monotonically_increasing_id().alias("id"), "number", "made", "parts",
                     F.coalesce("callers", F.lit(0)).alias("callers")).checkpoint())
    callers = names.select(F.col("number").alias("caller"), F.col("id").alias("from"), "made", "parts")
    callees = names.select(F.col("number").alias("callee"), F.col("id").alias("to"))
    # a fixed number of partitions, or each iteration would deal the network again
    links = (network.join(callers, "caller").join(callees, "callee")
             .select("from", F.pmod(F.xxhash64("to"), "parts").alias("part"), "to", (F.col("calls") / F.col("made")).alias("share"))
             .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "from", "part")
             .sortWithinPartitions("from", "part").persist())
    numbers = names.select("id", "parts", F.lit(1.0).alias("s"), F.lit(0.0).alias("before"))
    try:
        while True:
            for _ in range(STEPS):
                given = numbers.where("parts is not null").select(
                    F.col("id").alias("from"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "s")
                passed = (links.join(given, ["from", "part"]).groupBy(F.col("to").alias("id"))
                          .agg(F.sum(F.col("s") * F.col("share")).alias("passed")))
                numbers = numbers.join(passed, "id", "left").select(
                    "id", "parts", (1 + damping * F.coalesce("passed", F.lit(0.0))).alias("s"), F.col("s").alias("before"))
            numbers = numbers.checkpoint()
            grown = F.col("s") - F.col("before")
            total, added, largest, pace = numbers.agg(F.sum("s"), F.sum(grown), F.max("s"), F.max(grown / F.col("s"))).first()
            if not total:
                break
            missing = added * damping / (1 - damping)
            if min(missing, CLOSER * pace * (largest + missing)) < tolerance:
                break
    finally:
        links.unpersist()
    return names.join(numbers, "id").select("number", (F.col("s") / total).alias("influence"), "callers")
