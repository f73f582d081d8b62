"""Connected components of large graphs given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.batches import discard, stored


def connected(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of every node: ``node``, ``root``.

    ``edges`` has the integer columns ``a`` and ``b``. In each round a node
    takes the smallest root among its neighbours and then the root of that
    root, which halves distances, so the number of rounds grows with the
    logarithm of the longest path. Roots combine before the shuffle, and a node
    with very many edges is split by adaptive joins.
    """
    directions = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = edges.select(F.explode(directions).alias("edge")).select("edge.*").distinct()
    both = stored(both, "component-edges")
    roots = stored(both.groupBy(F.col("a").alias("node"))
                   .agg(F.min(F.least("a", "b")).alias("root")), "component-roots")
    last = roots
    while True:
        near = (both.join(roots, both.b == roots.node).groupBy(F.col("a").alias("node"))
                .agg(F.min("root").alias("near")))
        taken = (roots.join(near, "node")
                 .select("node", F.col("root").alias("old"), F.least("root", "near").alias("root")))
        further = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
        moved = stored(taken.join(further, "root")
                       .select("node", F.least("root", "next").alias("root"), "old"), "component-roots")
        settled = moved.where("root <> old").isEmpty()
        discard(last)
        roots, last = moved.drop("old"), moved
        if settled:
            discard(both)
            return roots
