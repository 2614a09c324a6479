"""Largest inner products against comparing every query with every vector."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from cairn.llm.nearest import largest_products


def expected(rows, k):
    whole = {}
    for i, v in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            v = [math.floor(256 * x) for x in v]
            whole[i] = min(whole.get(i, v), v)
    out = []
    for q in whole:
        if q % 7 == 0:
            found = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            out += [(q, rank, i, -score) for rank, (score, i) in enumerate(found[:k], 1)]
    return sorted(out)


def test_products_equal_all_pairs(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(12, 8)) * 3
    rows = [(int(i), (centres[i % 12] + draw.normal(size=8) * 0.2).tolist()) for i in draw.permutation(900)]
    rows += [(1000 + i, rows[5][1]) for i in range(40)] + rows[:3]  # copies of a vector, and repeated rows
    rows += [(2000, None), (2002, [0.5, None]), (2009, [float("nan")] * 8), (2016, [float("inf")] * 8), (2023, []),
             (2030, [1.0, -2.0]), (7, [9.0] * 8), (None, [1.0] * 8), (2037, [1e6] * 8), (2044, [-2e6] * 8)]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, embedding array<double>, id int, ring int")
    want = expected(rows, 5)
    asks = F.col("vec_id") % 7 == 0
    for ring_rows in (4096, 25):
        assert sorted(tuple(r) for r in largest_products(table, asks, ring_rows=ring_rows).collect()) == want
    few = [(0, [1.0]), (7, [2.0])]
    assert sorted(tuple(r) for r in largest_products(spark.createDataFrame(few, "vec_id int, embedding array<float>"),
                                                     asks).collect()) == expected(few, 5)
    assert largest_products(table.where("false"), asks).count() == 0
