"""Exact search for the vectors with the highest inner products.

Vectors are packed into blocks, and each block of queries meets each block of
candidates once. A block keeps two score lists per query, one for each half of
the components, and the search runs in three phases:

1. the blocks with the longest vectors gather the best entries of their lists
   and their full scores; the k-th best of all is a safe cutoff for the query;
2. with the cutoff sent back, every block whose vectors are long enough for it
   collects the entries that reach half of it in one of the lists: a full score
   cannot reach the cutoff otherwise;
3. the full scores of the collected entries are resolved exactly and ranked.

Components are whole numbers, so sums in double precision are exact while
scores stay below 2**53.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.batches import stored

# Vectors per block of candidates and per block of queries.
BLOCK_ROWS = 1024
QUERY_ROWS = 1024
# Blocks cut at once from vectors sorted by length; the first of them leads.
SORTED_BLOCKS = 8


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Pack (vec_id, vector) rows into blocks of equal dimension and similar length.

    Gives ``dim``, ``ids``, ``data`` and ``leads``, true for the block with the
    longest vectors of those cut at once.
    """
    def run(batches):
        waiting: dict[int, list] = {}
        for batch in batches:
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                same = waiting.setdefault(len(vector), [])
                same.append((vec_id, vector))
                if len(same) == rows * SORTED_BLOCKS:
                    yield from _cut(waiting.pop(len(vector)), rows)
        for same in waiting.values():
            yield from _cut(same, rows)

    return vectors.mapInArrow(run, "dim long, ids array<long>, data binary, leads boolean")


def _cut(rows: list[tuple], size: int) -> Iterator[pa.RecordBatch]:
    ids, vectors = np.array([i for i, _ in rows], np.int64), np.array([v for _, v in rows], "<f8")
    order = np.argsort(-np.linalg.norm(vectors, axis=1), kind="stable")
    for start in range(0, len(order), size):
        part = order[start:start + size]
        yield pa.RecordBatch.from_arrays(
            [pa.array([vectors.shape[1]], pa.int64()), pa.array([ids[part]], pa.list_(pa.int64())),
             pa.array([vectors[part].tobytes()], pa.binary()), pa.array([start == 0])], ["dim", "ids", "data", "leads"])


def _unpack(ids: list[int], data: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.array(ids, np.int64), np.frombuffer(data, "<f8").reshape(len(ids), -1)


def within_reach(q: np.ndarray, x: np.ndarray, cutoffs: np.ndarray) -> np.ndarray:
    """Which queries may find a score at their cutoff among ``x``, by length alone.

    No product exceeds the product of both lengths, in either half.
    """
    half = (x.shape[1] + 1) // 2
    most = sum(np.linalg.norm(q[:, part], axis=1) * np.linalg.norm(x[:, part], axis=1).max()
               for part in (slice(half), slice(half, None)))
    return most * (1 + 1e-9) >= cutoffs


def _half_scores(queries: tuple, rows: tuple) -> tuple[np.ndarray, np.ndarray]:
    """The two score lists of each query; its own row is out of reach."""
    (query_ids, q), (ids, x) = queries, rows
    half = (x.shape[1] + 1) // 2
    first, second = q[:, :half] @ x[:, :half].T, q[:, half:] @ x[:, half:].T
    own = query_ids[:, None] == ids[None, :]
    first[own] = second[own] = -np.inf
    return first, second


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest finite scores, ties to smaller ids."""
    order = np.lexsort((ids, -scores))[:k]
    return order[np.isfinite(scores[order])]


def _local_lists(queries: tuple, rows: tuple, k: int) -> Iterator[tuple]:
    first, second = _half_scores(queries, rows)
    k = min(k, first.shape[1])
    heads = [np.argpartition(-scores, k - 1, axis=1)[:, :k] for scores in (first, second)]
    for n, query in enumerate(queries[0]):
        seen = np.unique(np.concatenate([head[n] for head in heads]))
        total = first[n, seen] + second[n, seen]
        for at in _best(seen, total, k):
            yield int(query), int(rows[0][seen[at]]), float(total[at])


def _resolved(queries: tuple, rows: tuple, cutoffs: np.ndarray, k: int) -> Iterator[tuple]:
    able = within_reach(queries[1], rows[1], cutoffs)
    if not able.any():
        return
    queries, cutoffs = (queries[0][able], queries[1][able]), cutoffs[able]
    first, second = _half_scores(queries, rows)
    reach = np.maximum(first, second) >= cutoffs[:, None] / 2
    for n, query in enumerate(queries[0]):
        near = np.flatnonzero(reach[n])
        total = first[n, near] + second[n, near]
        enough = total >= cutoffs[n]
        near, total = near[enough], total[enough]
        for at in _best(rows[0][near], total, k):
            yield int(query), int(rows[0][near[at]]), float(total[at])


_SCORED = "query_id long, vec_id long, score double"


def _scored(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    if found := list(rows):
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.float64()))],
            ["query_id", "vec_id", "score"])


def top_products(vectors: DataFrame, is_query, k: int = 5, scale: int = 256, id_column: str = "vec_id",
                 vector_column: str = "embedding") -> DataFrame:
    """The ``k`` highest inner products of every query with all other vectors.

    Components x are first turned into floor(``scale`` * x). ``is_query`` is a
    condition on ``id_column`` that picks the queries. Gives ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id, and a
    query with fewer candidates gets them all. Vectors that are null or hold a
    null or non-finite component take no part, and neither do rows without an
    id; vectors are compared with those of their own length. Rows that repeat
    an id count once each as candidates, but never for a query with that id.
    """
    x = F.col(vector_column)
    usable = x.isNotNull() & F.col(id_column).isNotNull() & F.forall(
        x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double"))
    rows = vectors.where(usable).select(F.col(id_column).alias("vec_id"), whole.alias("v"))
    candidates = _blocks(rows, BLOCK_ROWS)
    wanted = rows.where(is_query).groupBy("vec_id").agg(F.min("v").alias("v"))
    groups = max(1, -(-wanted.count() // QUERY_ROWS))
    # both passes must see the same query blocks, so these are written once
    queries = stored(_blocks(wanted.repartition(groups, F.col("vec_id")), QUERY_ROWS)
                     .select("dim", F.xxhash64("ids").alias("group"), F.col("ids").alias("query_ids"),
                             F.col("data").alias("query_data")), "query-blocks")
    # each candidate block is keyed by every query block of its dimension
    keys = queries.groupBy("dim").agg(F.collect_set("group").alias("groups"))
    pairs = (candidates.join(keys, "dim").withColumn("group", F.explode("groups")).drop("groups")
             .join(queries, ["dim", "group"]))

    def gather(batches):
        for batch in batches:
            for q, qd, i, d in zip(*(batch.column(c).to_pylist() for c in ("query_ids", "query_data", "ids", "data"))):
                yield from _scored(_local_lists(_unpack(q, qd), _unpack(i, d), k))

    local = pairs.where("leads").select("query_ids", "query_data", "ids", "data").mapInArrow(gather, _SCORED)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    cutoffs = (local.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
               .groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).otherwise(float("-inf")).alias("cutoff")))
    by_group = (queries.select("group", F.explode("query_ids").alias("query_id"))
                .join(cutoffs, "query_id").groupBy("group")
                .agg(F.map_from_entries(F.collect_list(F.struct("query_id", "cutoff"))).alias("cutoffs")))

    def resolve(batches):
        for batch in batches:
            columns = ("query_ids", "query_data", "ids", "data", "cutoffs")
            for q, qd, i, d, cut in zip(*(batch.column(c).to_pylist() for c in columns)):
                cut, asked = dict(cut), _unpack(q, qd)
                limits = np.array([cut.get(int(query), -np.inf) for query in asked[0]])
                yield from _scored(_resolved(asked, _unpack(i, d), limits, k))

    found = (pairs.join(by_group, "group").select("query_ids", "query_data", "ids", "data", "cutoffs")
             .mapInArrow(resolve, _SCORED))
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score")))
