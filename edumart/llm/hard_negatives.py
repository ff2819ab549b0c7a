"""Hard negatives by a vertical scan of integer vectors.

Each block of vectors is laid out by dimension.  An anchor reads the dimensions in
the order of its own falling magnitude, so the first few decide most of each inner
product.  The least and largest values of the unread dimensions bound what they can
still add.  Rows whose bounds rule them out leave the scan, until the scores of the
few that stay are complete.  The result is exact.

A first scan finds each anchor's positives, the nearest rows of its own label.
Their scores span the windows in which a second scan looks for the highest rows of
other labels: near enough to be hard, but not as near as the positive.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STEP = 16  # dimensions that are read before rows are ruled out again
FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
# Codes stay below this, so that no score of up to 2,047 dimensions leaves the range of a long.
LARGEST = 1 << 26


def coded(vectors: DataFrame, steps: int = 256) -> DataFrame:
    """id, label and code of the rows that take part; a code holds floor(steps * x) for each component x.

    Left out are rows whose id, label or vector is null, empty vectors, and those with
    a component that is null, not finite or too large for a score to fit a long.  An
    id that repeats keeps its smallest label and vector.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), vector.alias("vector"))
    fits = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST / steps))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & fits)
    code = F.transform("vector", lambda x: F.floor(x * steps).cast("int")).alias("code")
    return rows.select("id", "label", code).groupBy("id").agg(F.min(F.struct("label", "code")).alias("row")).select("id", "row.*")


class Block:
    """Vectors by dimension, with the range of each dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, codes: np.ndarray, largest: int):
        order = np.argsort(ids)
        self.ids, self.labels = ids[order], labels[order]
        # Whole sums stay exact in a float as long as they fit its digits, and floats multiply faster.
        reach = codes.shape[1] * int(np.abs(codes).max()) * largest
        self.type = np.float32 if reach < 1 << 23 else np.float64 if reach < 1 << 52 else np.int64
        self.columns = np.ascontiguousarray(codes[order].T, dtype=self.type)
        self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)

    def highest(self, anchor: np.ndarray, rows: np.ndarray, windows: list[tuple[float, float]], k: int) -> list[list[tuple[int, int]]]:
        """For each window, (id, score) of its k highest of ``rows``, ties to the smaller id."""
        anchor = anchor.astype(self.type)
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = anchor * self.low, anchor * self.high
        # What the dimensions from each place of the order on can add at least and at most.
        least, most = (np.append(np.cumsum(f(*ends)[order][::-1])[::-1], 0) for f in (np.minimum, np.maximum))
        score = np.zeros(len(rows), self.type)
        whole = len(rows) == len(self.ids)
        for at in range(0, len(order), STEP):
            read = order[at : at + STEP]
            score += anchor[read] @ (self.columns[read] if whole else self.columns[np.ix_(read, rows)])
            low, high = score + least[min(at + STEP, len(order))], score + most[min(at + STEP, len(order))]
            stay = np.zeros(len(rows), bool)
            for bottom, top in windows:
                possible = (high >= bottom) & (low <= top)
                certain = low[(low >= bottom) & (high <= top)]
                if len(certain) > k:  # k rows of the window reach this score at least
                    possible &= high >= np.partition(certain, len(certain) - k)[len(certain) - k]
                stay |= possible
            if not stay.all():
                rows, score, whole = rows[stay], score[stay], False
        found = []
        for bottom, top in windows:
            inside = np.flatnonzero((score >= bottom) & (score <= top))
            best = inside[np.argsort(-score[inside], kind="stable")[:k]]
            found.append(list(zip(self.ids[rows[best]].tolist(), score[best].astype(np.int64).tolist(), strict=True)))
        return found


def _codes(table: pa.Table) -> np.ndarray:
    column = table.column("code").combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def _scan(anchors: DataFrame, vectors: DataFrame, k: int, window: tuple[int, int] | None, anchor_block: int, vector_block: int) -> DataFrame:
    """The k best rows of every anchor in each block: of its own label, or of other labels in the windows of its positives.

    Every block of anchors meets every block of vectors once.  Anchors are scanned one
    by one, so their blocks can be large and vectors are seldom sent twice.
    """
    anchor_blocks = max(1, math.ceil(anchors.count() / anchor_block))
    vector_blocks = max(1, math.ceil(vectors.count() / vector_block))

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        # Columns get new identities, for Spark confuses those that both sides take from one table.
        return rows.select(
            *[F.col(c).alias(c) for c in rows.columns], F.size("code").alias("dimensions"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        if len(left) and len(right):
            codes = _codes(left)
            block = Block(right.column("id").to_numpy(), right.column("label").to_numpy(), _codes(right), int(np.abs(codes).max()))
            positives = left.column("positives").to_pylist() if window else [None] * len(left)
            for anchor, label, code, own in zip(left.column("id").to_pylist(), left.column("label").to_pylist(), codes, positives, strict=True):
                if window is None:
                    rows = np.flatnonzero((block.labels == label) & (block.ids != anchor))
                    out += [(anchor, None, None, *found) for found in block.highest(code, rows, [(-np.inf, np.inf)], k)[0]]
                    continue
                # Whole scores with low * positive <= 100 * score <= high * positive.
                spans = [(-(-window[0] * p["score"] // 100), window[1] * p["score"] // 100) for p in own]
                for p, best in zip(own, block.highest(code, np.flatnonzero(block.labels != label), spans, k), strict=True):
                    out += [(anchor, p["id"], p["score"], *found) for found in best]
        columns = zip(*out, strict=True) if out else [[]] * 5
        names = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=names)

    tile = ["dimensions", "anchor_part", "vector_part"]
    left = dealt(anchors, "anchor_part", anchor_blocks, "vector_part", vector_blocks).groupBy(*tile)
    right = dealt(vectors, "vector_part", vector_blocks, "anchor_part", anchor_blocks).groupBy(*tile)
    return left.cogroup(right).applyInArrow(meet, FOUND)


def hard_negatives(anchors: DataFrame, vectors: DataFrame, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90),
                   anchor_block: int = 65_536, vector_block: int = 8192) -> DataFrame:
    """For each anchor and each of its nearest ``positives``, the highest ``negatives`` of other labels in the window.

    Both inputs come from :func:`coded`.  A score is the inner product of two codes,
    and the window spans two percentages of the positive's score.  Returns anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score.  Ties go
    to the smaller id, and vectors of different lengths never meet.  An anchor without
    positives, or a positive without negatives in its window, gets no row.
    """
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    near = _scan(anchors, vectors, positives, None, anchor_block, vector_block)
    near = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
    near = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(F.col("vec_id").alias("id"), "score")).alias("positives"))
    found = _scan(anchors.join(near, "id"), vectors, negatives, window, anchor_block, vector_block)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
