import math
import random

from pyspark.sql import functions as F

from fraudlens.llm.hard_negatives import hard_negatives


def brute(rows, is_anchor, positives, negatives, low=30, high=90):
    good = {}
    for i, vector, label in rows:
        if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            good[i] = min(good.get(i, ([math.inf], 0)), ([math.floor(256 * x) for x in vector], label))
    for anchor, (v, label) in good.items():
        if is_anchor(anchor):
            near = sorted((-sum(a * b for a, b in zip(v, w)), i, other == label) for i, (w, other) in good.items() if i != anchor and len(w) == len(v))
            for p, positive, _ in [x for x in near if x[2]][:positives]:
                fit = [(n, i) for n, i, same in near if not same and low * -p <= 100 * -n <= high * -p]
                yield from ((anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fit[:negatives], 1))


def odd_rows():
    rng = random.Random(6)
    # few different components make many ties, and every tenth row is a copy
    rows = [(i, [rng.choice([-0.5, -0.1, 0.0, 0.25, 0.3]) for _ in range(5)], rng.randrange(4)) for i in range(500)]
    rows += [(500 + i, [0.25, 0.3, 0.0, 0.0, -0.1], i % 3) for i in range(50)]
    return rows + [(1000, None, 1), (1010, [], 1), (1020, [0.0] * 5, 1), (1030, [1.0, None, 0.0, 0.0, 0.0], 1), (1040, [math.nan] * 5, 1), (1050, [1.0] * 5, None),
                   (None, [1.0] * 5, 1), (1060, [1.0, 2.0], 1), (1070, [2.0, 1.0], 2), (1080, [3.0, 1.0], 1), (1090, [], 2), (30, [0.3] * 5, 1), (30, [0.3] * 5, 1)]


def test_agrees_with_all_windows_searched_one_by_one(spark):
    rows = odd_rows()
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumns({"slot": F.lit("x"), "limits": F.lit(1)})
    for sizes in ({}, {"anchor_values": 100, "block_values": 400}):
        got = sorted(tuple(r) for r in hard_negatives(vectors, F.col("vec_id") % 10 == 0, positives=4, negatives=6, **sizes).collect())
        assert got == sorted(brute(rows, lambda i: i % 10 == 0, 4, 6))


def test_windows_without_rows(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives(empty, F.lit(True)).collect() == []
    alone = spark.createDataFrame([(0, [1.0], 1), (1, [1.0], 2)], "vec_id long, embedding array<float>, label int")
    assert hard_negatives(alone, F.lit(True)).collect() == []
