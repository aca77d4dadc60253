"""Exact top-k search by inner product with pivot-table elimination.

Distances from every vector to a table of pivots are computed once. The triangle inequality turns
them into a lower bound of the distance between a query and a candidate, the largest over all
pivots, and that into an upper bound of their inner product. Each query evaluates its candidates
in the order of that bound and stops when no bound left reaches its k-th best score, so the result
is exact. The pivots' own scores give the first k-th best.

Queries and candidates meet in blocks of bounded size, one task's work each; a block returns at
most k rows per query.

Vectors that are null or hold nulls, NaN or infinities take no part. Shorter vectors count as
filled up with zeros. Rows that share an id are never each other's candidates, and ties go to the
smaller id. With no queries or candidates the result is empty.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 32
#: Rows of one side of a block at most.
BLOCK_ROWS = 4096
#: Candidate blocks wanted at least, where they still have some hundred rows.
MIN_BLOCKS = 24
#: Candidates evaluated between two looks at the stopping rule.
_STRIDE = 128


def usable(vector: Column) -> Column:
    """Whether the vector exists and all its components are finite numbers."""
    finite = lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x.cast("double"))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    lists = pa.concat_arrays(vectors.chunks)
    sizes = lists.value_lengths().to_numpy().astype(np.int64)
    out = np.zeros((len(lists), width), np.int64)
    rows = np.repeat(np.arange(len(lists)), sizes)
    out[rows, np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy()
    return out


def _as_exact(*parts: np.ndarray) -> list[np.ndarray]:
    """Floating point while every inner product stays exact in it, whole numbers otherwise."""
    most = max((float(np.abs(p).max()) for p in parts if p.size), default=0.0)
    exact = most * most * max(1, parts[0].shape[1]) < 2**52
    return [p.astype(np.float64) if exact else p for p in parts]


def _best_in_block(block: pa.Table, pivot_ids: np.ndarray, pivots: list[list[int]], k: int) -> pa.Table:
    width = max([1, *(len(p) for p in pivots), int(max(pc.list_value_length(block["vector"]).to_numpy()))])
    table = np.zeros((len(pivots), width), np.int64)
    for row, pivot in zip(table, pivots):
        row[: len(pivot)] = pivot
    vectors, table = _as_exact(_matrix(block["vector"], width), table)
    ids, is_query = block["id"].to_numpy(), block["is_query"].to_numpy(zero_copy_only=False)
    queries, candidates = vectors[is_query], vectors[~is_query]
    query_ids, candidate_ids = ids[is_query], ids[~is_query]
    norm = lambda v: (v.astype(np.float64) ** 2).sum(axis=1)
    to_pivots = lambda v: np.sqrt(np.maximum(norm(v)[:, None] + norm(table)[None] - 2.0 * (v @ table.T), 0)).astype(np.float32)
    near_q, near_c, norm_q, norm_c = to_pivots(queries), to_pivots(candidates), norm(queries), norm(candidates)
    pivot_scores = queries @ table.T
    repeated = len(np.unique(candidate_ids)) < len(candidate_ids)  # all rows of an id are in one block

    found = []
    for i, query in enumerate(queries):
        apart = np.abs(near_c - near_q[i]).max(axis=1).astype(np.float64)
        apart = np.maximum(apart * (1 - 1e-5) - 1e-3, 0)  # single precision may overstate a distance
        bound = (norm_q[i] + norm_c - apart * apart) / 2 + 1e-3
        first = np.sort(pivot_scores[i][pivot_ids != query_ids[i]])[::-1]
        kth = float(first[k - 1]) if len(first) >= k else -np.inf
        at = np.flatnonzero((bound >= kth) & (candidate_ids != query_ids[i]))
        at = at[np.argsort(-bound[at])]
        scores, taken = np.zeros(0, vectors.dtype), np.zeros(0, np.int64)
        for begin in range(0, len(at), _STRIDE):
            if bound[at[begin]] < kth:
                break
            some = at[begin : begin + _STRIDE]
            scores, taken = np.concatenate((scores, candidates[some] @ query)), np.concatenate((taken, some))
            order = np.lexsort((candidate_ids[taken], -scores))
            if repeated:  # an id's best row stands for all of them
                order = order[np.sort(np.unique(candidate_ids[taken[order]], return_index=True)[1])]
            scores, taken = scores[order[:k]], taken[order[:k]]
            if len(scores) == k:
                kth = max(kth, float(scores[-1]))
        found.append((np.full(len(taken), query_ids[i]), candidate_ids[taken], scores.astype(np.int64)))
    columns = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in (zip(*found) if found else ((), (), ()))]
    return pa.table(dict(zip(("query_id", "id", "score"), (pa.array(c, pa.int64()) for c in columns))))


def top_k(vectors: DataFrame, is_query: Column, k: int, key: str = "id", vector: str = "vector") -> DataFrame:
    """``query_id, rank, id, score``: each query row's k best others by inner product.

    ``vector`` holds whole numbers.
    """
    own = vectors.where(usable(F.col(vector)) & F.col(key).isNotNull()).select(
        F.col(key).alias("id"), F.col(vector).cast("array<bigint>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query")
    )
    counts = own.agg(F.count("*"), F.count_if("is_query")).first()
    parts = lambda n: max(1, -(-n // BLOCK_ROWS))
    query_blocks, candidate_blocks = parts(counts[1]), max(parts(counts[0]), min(MIN_BLOCKS, counts[0] // 256))
    pivots = list({p["id"]: p for p in own.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()}.values())
    pivot_ids, table = np.array([p["id"] for p in pivots], np.int64), [p["vector"] for p in pivots]

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n, seed: F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(n)).cast("int")
    queries = own.where("is_query").dropDuplicates(["id"]).select("id", "vector", "is_query", dealt(query_blocks, 1).alias("q"), every(candidate_blocks).alias("c"))
    candidates = own.select("id", "vector", F.lit(False).alias("is_query"), every(query_blocks).alias("q"), dealt(candidate_blocks, 2).alias("c"))
    best = queries.union(candidates).groupBy("q", "c").applyInArrow(
        lambda block: _best_in_block(block, pivot_ids, table, k), "query_id bigint, id bigint, score bigint"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = best.groupBy("query_id", "id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
