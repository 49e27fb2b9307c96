"""Exact top-k inner-product search with block bounds.

Vectors are packed into matrices and each matrix into blocks of like vectors.  A
block keeps the largest and smallest value of every component, so a query's
score with any vector of the block has an upper bound.  Each query visits blocks
by falling bound and stops once the next bound is below its k-th best score so
far; a task carries these scores from matrix to matrix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadforge.functions._shipping import ship_by_value
from leadforge.llm.tables import stored

ship_by_value(__name__)

PACK_ROWS = 4096
BLOCK_ROWS = 64
VISIT_BLOCKS = 8  # blocks scored at a time
PACK_BYTES = 2 << 20  # a matrix of long vectors has fewer rows
QUERY_BYTES = 64 << 20  # vectors of queries broadcast at a time
EXACT = float(1 << 53)  # sums of whole numbers below it are exact in double precision
PACK = "size int, number long, ids binary, vectors binary"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matrices of at most ``PACK_ROWS`` whole-number vectors of one length."""
    held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

    def out(size: int) -> pa.RecordBatch:
        ids, rows = (np.concatenate(x) for x in zip(*held.pop(size)))
        return pa.RecordBatch.from_arrays(
            [pa.array([size], pa.int32()), pa.array([int(ids.min())], pa.int64()), pa.array([ids.tobytes()]), pa.array([rows.tobytes()])],
            names=["size", "number", "ids", "vectors"],
        )

    for batch in batches:
        for first in range(0, batch.num_rows, PACK_ROWS):
            part = batch.slice(first, PACK_ROWS)
            ids, sizes = part.column(0).to_numpy(), part.column(1).value_lengths().to_numpy()
            flat, ends = part.column(1).flatten().to_numpy(), np.cumsum(sizes)
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                vectors = flat[(ends[rows] - size)[:, None] + np.arange(size)]
                held.setdefault(size, []).append((ids[rows], np.floor(256 * vectors)))
                if sum(len(x) for x, _ in held[size]) >= min(PACK_ROWS, max(BLOCK_ROWS, PACK_BYTES // (8 * size))):
                    yield out(size)
    for size in list(held):
        yield out(size)


class Blocks:
    """A matrix in blocks of like vectors, with each block's bounds."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        planes = np.random.default_rng(3).standard_normal((vectors.shape[1], 16))
        order = np.argsort((vectors @ planes > 0) @ (1 << np.arange(16)), kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        starts = np.arange(0, len(ids), BLOCK_ROWS)
        self.high, self.low = (f.reduceat(self.vectors, starts, axis=0) for f in (np.maximum, np.minimum))
        self.largest = np.abs(self.vectors).max(initial=0)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        found = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        return found + np.abs(found) * 1e-12 if found.size and np.abs(found).max() >= EXACT else found

    def scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Inner products as whole numbers, in 64-bit arithmetic where doubles would round them."""
        if self.largest * np.abs(query).max(initial=0) * len(query) < EXACT:
            return (self.vectors[rows] @ query).astype(np.int64)
        return self.vectors[rows].astype(np.int64) @ query.astype(np.int64)


def _merge(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    best = np.lexsort((ids, -scores))[:k]
    return scores[best], ids[best]


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple[int, int], list] = {}
        for batch in batches:
            for row in batch.to_pylist():
                size = row["size"]
                matrix = lambda raw: np.frombuffer(raw, np.float64).reshape(-1, size)
                blocks = Blocks(np.frombuffer(row["ids"], np.int64), matrix(row["vectors"]))
                own, queries = np.frombuffer(row["query_ids"], np.int64), matrix(row["queries"])
                none = (np.zeros(0, np.int64), np.zeros(0, np.int64))
                so_far = best.setdefault((size, row["query_number"]), [own, [none] * len(own)])[1]
                bounds = blocks.bounds(queries)
                for q, order in enumerate(np.argsort(-bounds, axis=1)):
                    scores, ids = so_far[q]
                    for first in range(0, len(order), VISIT_BLOCKS):
                        if len(scores) == k and bounds[q, order[first]] < scores[-1]:
                            break
                        rows = (order[first : first + VISIT_BLOCKS, None] * BLOCK_ROWS + np.arange(BLOCK_ROWS)).ravel()
                        rows = rows[rows < len(blocks.ids)]
                        found = blocks.scores(rows, queries[q])
                        good = (found >= scores[-1] if len(scores) == k else True) & (blocks.ids[rows] != own[q])
                        if good.any():
                            scores, ids = _merge(np.append(scores, found[good]), np.append(ids, blocks.ids[rows[good]]), k)
                    so_far[q] = scores, ids
        for own, found in best.values():
            columns = np.repeat(own, [len(s) for s, _ in found]), *(np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0]), pa.array(columns[2]), pa.array(columns[1])], names=["query_id", "vec_id", "score"]
            )

    return run


def nearest(vectors: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` best partners of each query: query_id, rank, vec_id, score.

    Components x of ``vectors(vec_id, embedding)`` become floor(256 x).  Queries are
    the rows whose vec_id is divisible by ``every``; all other rows are their
    candidates.  The score is the inner product, exact up to 64 bits; ties go to the smaller vec_id.

    Rows with a null vec_id, or a vector that is null, empty, or holds a null or
    non-finite component, take no part.  Vectors of different lengths never meet.
    Rows that repeat a vec_id are each a candidate for others, never for that
    vec_id; its smallest vector is the query.
    """
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("vector")).where(
        F.col("vec_id").isNotNull() & finite & (F.size(values) > 0)
    )
    packs = rows.mapInArrow(_pack, PACK)
    asked = rows.where(F.col("vec_id") % every == 0).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    queries = stored(asked.mapInArrow(_pack, PACK), "query-packs").select(
        "size", F.col("number").alias("query_number"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")
    )
    rounds = -(-(queries.agg(F.sum(F.octet_length("queries").cast("long"))).first()[0] or 0) // QUERY_BYTES)
    candidates = stored(packs, "vector-packs") if rounds > 1 else packs
    found = None
    for n in range(max(1, rounds)):
        some = queries.where(F.pmod(F.xxhash64("query_number"), F.lit(max(1, rounds))) == n)
        part = candidates.join(F.broadcast(some), "size").mapInArrow(_search(k), "query_id long, vec_id long, score long")
        found = part if found is None else found.union(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
