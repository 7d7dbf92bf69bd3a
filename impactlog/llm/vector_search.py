"""Exact k most similar vectors by inner product, with columnar branch and bound.

Vectors are packed into blocks that store one dimension after the other.  Queries and
candidates are cut into parts of bounded size, and every part of one side meets every part
of the other in a call of its own, so that memory does not grow with the tables.  There a
block of queries meets one block of candidates after the other and adds up products a few
dimensions at a time.  After each step a candidate whose score so far plus the most that its
remaining dimensions could add (the product of the remaining lengths) stays below the k-th
best score so far of every query is dropped, and the survivors are moved together.

Components are whole numbers and sums stay below 2**53, so scores are exact.  Vectors of
different length are never compared.  Null ids take no part; ties go to the smaller id.
Queries without any candidate return no row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 256
CANDIDATE_BLOCK = 4096
STEP = 16
#: Components of one side that one call holds, about; smaller parts serve to keep all cores busy.
PART_COMPONENTS = 1 << 23
SMALL_PART_COMPONENTS = 1 << 20


def _ends(dims: int) -> list[int]:
    """Where the steps over ``dims`` dimensions end; each is twice as long as the one before."""
    ends, step = [0], STEP
    while ends[-1] < dims:
        ends.append(min(ends[-1] + step, dims))
        step *= 2
    return ends[1:]


def _lengths_left(block: np.ndarray) -> list[np.ndarray]:
    """Length of what is left of every vector after each step but the last."""
    return [np.sqrt(np.square(block[end:], dtype=float).sum(0)).astype(block.dtype) for end in _ends(len(block))[:-1]]


def scores_in_block(
    queries: np.ndarray, candidates: np.ndarray, own: np.ndarray, least: np.ndarray, q_left: list, c_left: list
) -> tuple[np.ndarray, np.ndarray]:
    """(candidates, scores): those that may reach ``least`` for some query, with the scores of all queries.

    Both matrices hold one dimension per row.  ``own`` is each query's place among the
    candidates, or -1; a query never finds itself.
    """
    alive = np.arange(candidates.shape[1])
    total, begin = None, 0
    for step, end in enumerate(_ends(len(queries))):
        added = queries[begin:end].T @ candidates[begin:end]
        if total is None:
            total = added
            rows = np.flatnonzero(own >= 0)
            total[rows, own[rows]] = -np.inf
        else:
            total += added
        if end < len(queries) and np.isfinite(least).all():
            # A little more than the lengths allow, whatever is rounded.
            most = np.outer(q_left[step] * (1 + 1e-6), c_left[step])
            most += total
            keep = (most >= (least - np.abs(least) * 1e-6 - 2)[:, None].astype(most.dtype)).any(0)
            if keep.mean() < 0.8:
                alive, total, candidates = alive[keep], total[:, keep], candidates[:, keep]
                c_left = [x[keep] for x in c_left]
        begin = end
    return alive, total


def _first_k(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> list[np.ndarray]:
    """The ``k`` highest scores of every query, ties to the smaller id, ordered by query and rank."""
    order = np.lexsort((ids, -score, query))
    query = query[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return [query[kept], ids[order][kept], score[order][kept]]


def best_in_part(queries: list[tuple], candidates: list[tuple], k: int) -> list[list[np.ndarray]]:
    """[query id, id, score] of each query's ``k`` best; blocks are (ids, matrix with one dimension per row)."""
    longest = [max(np.square(m, dtype=float).sum(0).max() for _, m in side) ** 0.5 for side in (queries, candidates)]
    # Up to 2**24 single precision holds whole numbers, and no sum of products exceeds the product of the lengths.
    kind = np.float32 if longest[0] * longest[1] < 2**24 else np.float64
    ready = []
    for ids, matrix in candidates:
        matrix = matrix.astype(kind)
        ready.append((ids, matrix, _lengths_left(matrix), np.argsort(ids, kind="stable")))
    found = []
    for q_ids, matrix in queries:
        matrix = matrix.astype(kind)
        q_left, least = _lengths_left(matrix), np.full(len(q_ids), -np.inf)
        best = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        for ids, block, c_left, order in ready:
            at = order[np.minimum(np.searchsorted(ids, q_ids, sorter=order), len(ids) - 1)]
            own = np.where(ids[at] == q_ids, at, -1)
            alive, total = scores_in_block(matrix, block, own, least, q_left, c_left)
            floor = least
            if not np.isfinite(least).all() and len(alive) > k:
                floor = np.maximum(least, np.partition(total, len(alive) - k, axis=1)[:, len(alive) - k])
            query, column = np.nonzero((total >= floor[:, None]) & np.isfinite(total))
            if len(query):
                new = [query, ids[alive[column]], total[query, column].astype(float)]
                best = _first_k(*[np.concatenate(x) for x in zip(best, new)], k)
                last = np.flatnonzero(np.arange(len(best[0])) - np.searchsorted(best[0], best[0]) == k - 1)
                least[best[0][last]] = best[2][last]
        found.append([q_ids[best[0]], best[1], best[2].astype(np.int64)])
    return found


def _pack(vectors: DataFrame, size: int) -> DataFrame:
    """Blocks of at most ``size`` vectors of equal length: (dims, ids, values stored by dimension)."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            ids = batch.column("id").to_numpy()
            for dims in np.unique(lengths):
                rows = np.flatnonzero(lengths == dims)
                for begin in range(0, len(rows), size):
                    part = rows[begin : begin + size]
                    values = batch.column("vector").take(pa.array(part)).flatten().to_numpy()
                    if len(values) and np.abs(values).max() < 2**15:
                        values = values.astype(np.int16)
                    columns = np.ascontiguousarray(values.reshape(len(part), dims).T)
                    out = [[int(dims)], [ids[part].astype(np.int64).tobytes()], [columns.tobytes()]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(out[0], pa.int32()), *(pa.array(x, pa.binary()) for x in out[1:])], ["dims", "ids", "vectors"]
                    )

    return vectors.mapInArrow(pack, "dims int, ids binary, vectors binary")


def _unpack(blocks: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    found = []
    for dims, ids, values in zip(*(blocks[c].to_pylist() for c in ("dims", "ids", "vectors"))):
        ids = np.frombuffer(ids, np.int64)
        kind = np.int16 if len(values) == 2 * dims * len(ids) else np.float64
        found.append((ids, np.frombuffer(values, kind).reshape(dims, len(ids))))
    return found


def nearest_vectors(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` highest inner products: (query_id, rank, id, score).

    Both inputs hold (id long, vector array<double> of whole numbers without nulls).
    Blocks of one side are copied to every part of the other.
    """
    components = [x.agg(F.sum(F.size("vector").cast("long"))).first()[0] or 0 for x in (queries, candidates)]
    q_parts, c_parts = (n // PART_COMPONENTS + 1 for n in components)
    shuffles = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    c_parts = max(c_parts, min(components[1] // SMALL_PART_COMPONENTS + 1, shuffles))
    part = lambda n: F.pmod(F.xxhash64("ids"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["dims", "q_part", "c_part"]
    mine = _pack(queries.repartition("id"), QUERY_BLOCK).withColumn("q_part", part(q_parts)).withColumn("c_part", every(c_parts))
    theirs = _pack(candidates, CANDIDATE_BLOCK).withColumn("c_part", part(c_parts)).withColumn("q_part", every(q_parts))

    def compare(mine: pa.Table, theirs: pa.Table) -> pa.Table:
        found = best_in_part(_unpack(mine), _unpack(theirs), k) if len(mine) and len(theirs) else []
        columns = [np.concatenate([np.empty(0, np.int64), *x]) for x in zip(*found)] or [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(["query_id", "id", "score"], columns)))

    # Numbered partitions stay apart: the work is in comparing, not in the size of what is read.
    tasks = 2 * q_parts * c_parts
    spread = lambda blocks: blocks.repartition(tasks, *keys).groupBy(*keys)
    found = spread(mine).cogroup(spread(theirs)).applyInArrow(compare, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
