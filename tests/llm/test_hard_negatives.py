"""Hard negatives against a full sort of all scores, on vectors that these tests make up."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from edumart.llm import hard_negatives as hn

VECTORS = "vec_id long, embedding array<double>, label int, id string, code int"  # the last two clash with working names


def made(n, dimensions, spread, seed=0):
    rng = random.Random(seed)
    rows = [(i, [rng.gauss(0.2, spread) for _ in range(dimensions)], rng.randrange(3)) for i in range(n)]
    return rows + [(n + i, rows[7][1], i % 3) for i in range(12)]  # ties


def expected(rows, anchors, positives=5, negatives=10, window=(30, 90)):
    codes = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows}
    out = set()
    for a in anchors:
        label, code = codes[a]
        scores = [(-sum(x * y for x, y in zip(code, c, strict=True)), i, other == label)
                  for i, (other, c) in codes.items() if i != a and len(c) == len(code)]
        scores.sort()
        for p, pid in [(-s, i) for s, i, same in scores if same][:positives]:
            inside = [(-s, i) for s, i, same in scores if not same and window[0] * p <= -100 * s <= window[1] * p]
            out |= {(a, pid, rank, i, p, s) for rank, (s, i) in enumerate(inside[:negatives], 1)}
    return out


@pytest.mark.parametrize(("dimensions", "spread"), [(40, 0.3), (3, 0.5), (33, 5000.0), (20, 50000.0)])
def test_equals_a_full_sort(spark, dimensions, spread):
    rows = made(700, dimensions, spread)
    table = hn.coded(spark.createDataFrame([(*r, "x", 1) for r in rows], VECTORS))
    found = hn.hard_negatives(table.where(F.col("id") % 20 == 0), table, anchor_block=20, vector_block=150)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) > 100
    assert set(got) == expected(rows, [i for i, *_ in rows if i % 20 == 0])


def test_scores_beyond_a_float_stay_exact():
    big = hn.LARGEST - 1
    codes = np.array([[big, big - 1, 1], [big, big - 1, 2], [-big, 3, 4]], np.int32)
    block = hn.Block(np.arange(3), np.zeros(3, int), codes, big)
    assert block.type == np.int64
    found = block.highest(codes[0], np.arange(3), [(-np.inf, np.inf)], 2)[0]
    assert found == [(1, big**2 + (big - 1) ** 2 + 2), (0, big**2 + (big - 1) ** 2 + 1)]


def test_rows_that_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    odd = [(1, None, 1), (2, [], 1), (3, [1.0, None], 1), (4, [nan, 1.0], 1), (5, [1.0, inf], 1), (6, [1.0, 1.0], None),
           (None, [1.0, 1.0], 1), (7, [1e300, 1.0], 1), (8, [0.5, -0.001], 1), (8, [0.5, -0.001], 1), (9, [0.0, 0.0], 2), (10, [1.0], 1)]
    table = hn.coded(spark.createDataFrame([(*r, "x", 1) for r in odd], VECTORS))
    assert sorted(map(tuple, table.collect())) == [(8, 1, [128, -1]), (9, 2, [0, 0]), (10, 1, [256])]
    assert hn.hard_negatives(table, table).count() == 0
    assert hn.hard_negatives(table.limit(0), table.limit(0)).count() == 0
