"""Nearest neighbours by a block matrix join of int8 vectors.

Queries and candidates are dealt into blocks, and every query block meets every
candidate block once.  In such a tile one matrix product of the int8 codes gives
all distances, each with a bound on its quantisation error.  Only pairs that the
bounds can't rule out are recomputed from the original vectors, a heap keeps the
nearest of each query, and the heaps of all tiles are merged.  The result is
exact.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edumart.llm.texts import read_table

FOUND = "query_id long, vec_id long, score double"
# Up to this many dimensions, sums of int8 products are whole numbers that a float32 holds exactly.
EXACT_DIMENSIONS = 1024


def usable(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """id and vector (array of double) of the rows that can take part.

    Left out are null ids and vectors that are null, empty, all zero or hold a
    null or non-finite component.  An id that repeats keeps its smallest vector.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    rows = rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    return rows.groupBy("id").agg(F.min("vector").alias("vector"))


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes, the scale of each vector, and the length of what its code leaves out."""
    scales = np.abs(vectors).max(axis=1, keepdims=True) / 127
    codes = np.rint(vectors / scales).astype(np.int8)
    return codes, scales, np.linalg.norm(vectors - codes * scales, axis=1)


def distance_bounds(queries: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds on the distance of every query and vector, from their int8 codes."""
    (a, a_scale, a_error), (b, b_scale, b_error) = quantise(queries), quantise(vectors)
    product = np.zeros((len(a), len(b)))
    for at in range(0, a.shape[1], EXACT_DIMENSIONS):
        part = slice(at, at + EXACT_DIMENSIONS)
        product += a[:, part].astype(np.float32) @ b[:, part].astype(np.float32).T
    a_square = ((a * a_scale) ** 2).sum(axis=1)[:, None]
    b_square = ((b * b_scale) ** 2).sum(axis=1)[None, :]
    square = a_square + b_square - 2 * a_scale * b_scale.T * product
    slack = 1e-12 * (a_square + b_square)  # rounding of the line above
    error = a_error[:, None] + b_error[None, :]
    low = np.sqrt(np.maximum(square - slack, 0)) - error
    high = np.sqrt(np.maximum(square, 0) + slack) + error
    return low * (1 - 1e-12), high * (1 + 1e-12)


def tile_nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple]:
    """(query id, id, distance) of the k nearest vectors of each query in one tile, ties to the smaller id."""
    low, high = distance_bounds(queries, vectors)
    own = query_ids[:, None] == ids[None, :]
    high[own] = low[own] = np.inf
    reach = np.partition(high, k - 1, axis=1)[:, k - 1] if len(ids) > k else np.full(len(queries), np.inf)
    found = []
    for row, query_id in enumerate(query_ids.tolist()):
        near = np.flatnonzero((low[row] <= reach[row]) & ~own[row])
        exact = np.sqrt(((vectors[near] - queries[row]) ** 2).sum(axis=1))
        best = heapq.nsmallest(k, zip(exact.tolist(), ids[near].tolist(), strict=True))
        found += [(query_id, vec_id, distance) for distance, vec_id in best]
    return found


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    column = table.column("vector").combine_chunks()
    return table.column("id").to_numpy(), column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 10, query_block: int = 2048, vector_block: int = 8192) -> DataFrame:
    """The k nearest vectors of every query by Euclidean distance: query_id, rank from 1, vec_id, score.

    Both inputs come from ``usable``.  A vector is no neighbour of the query with
    its own id, ties go to the smaller id, and vectors of different lengths never
    meet.  A query with fewer candidates gets them all; without candidates it gets
    no row.  Blocks hold about ``query_block`` and ``vector_block`` rows at any
    input size, which bounds a task's memory.
    """
    query_blocks = max(1, math.ceil(queries.count() / query_block))
    vector_blocks = max(1, math.ceil(vectors.count() / vector_block))

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Each row with its own block, once for every block of the other side."""
        return rows.select(
            "id", "vector", F.size("vector").alias("dimensions"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    tile = ["dimensions", "query_part", "vector_part"]
    left = dealt(queries, "query_part", query_blocks, "vector_part", vector_blocks).groupBy(*tile)
    right = dealt(vectors, "vector_part", vector_blocks, "query_part", query_blocks).groupBy(*tile)

    def meet(a: pa.Table, b: pa.Table) -> pa.Table:
        rows = tile_nearest(*_matrix(a), *_matrix(b), k) if len(a) and len(b) else []
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        types = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["query_id", "vec_id", "score"])

    found = left.cogroup(right).applyInArrow(meet, FOUND)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def hundredth_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors in ``embeddings`` for each row whose vec_id is divisible by 100."""
    vectors = usable(read_table(spark, folder, "embeddings"))
    return nearest(vectors.where(F.col("id") % 100 == 0), vectors)
