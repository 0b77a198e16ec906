import math
import random

import numpy as np
from pyspark.sql import functions as F

from fraudlens.llm.nearest import block_neighbours, nearest


def brute(rows, is_query, k):
    good = {}
    for i, v in rows:
        if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v):
            good[i] = min(good.get(i, v), v)
    for q, v in good.items():
        if is_query(q):
            scored = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in good.items() if i != q and len(w) == len(v))
            yield from ((q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1))


def test_agrees_with_all_pairs(spark):
    rng = random.Random(2)
    # small whole numbers make many ties
    rows = [(i, [float(rng.randint(-3, 3)) for _ in range(6)]) for i in range(400)]
    rows += [(400 + i, [rng.gauss(0, 10 ** rng.randint(-3, 3)) for _ in range(6)]) for i in range(300)]
    rows += [(1000, None), (1001, []), (1002, [0.0] * 6), (1003, [1.0] * 5 + [None]), (1004, [math.nan] * 6), (1005, [math.inf] * 6),
             (None, [1.0] * 6), (1010, [1.0, 2.0]), (1020, [2.0, 1.0]), (1030, [9.0]), (20, [5.0] * 6), (20, [5.0] * 6)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("rank", F.lit("x"))
    got = sorted(tuple(r) for r in nearest(docs, F.col("vec_id") % 10 == 0, 7, query_rows=30, block_values=900).collect())
    want = sorted(brute(rows, lambda i: i % 10 == 0, 7))
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert all(math.isclose(g[3], w[3], rel_tol=1e-12, abs_tol=1e-12) for g, w in zip(got, want))


def test_empty_table(spark):
    assert nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).collect() == []


def test_tiles_of_a_block_agree_with_one_tile():
    rng = np.random.default_rng(5)
    ids, vectors = np.arange(900), rng.integers(-2, 3, (900, 5)).astype(float) + 0.125
    whole = block_neighbours(ids[:40], vectors[:40], ids, vectors, 9, tile_rows=900)
    for rows in (4, 50, 333):
        parts = block_neighbours(ids[:40], vectors[:40], ids, vectors, 9, tile_rows=rows)
        assert all((a == b).all() for a, b in zip(whole, parts))
