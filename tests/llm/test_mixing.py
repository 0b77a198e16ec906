import random
from collections import defaultdict

import pytest

from fraudlens.llm.mixing import mix_sources, word_count


def plain_targets(sizes, weights=(3, 1, 2), total=1.5, most=2.0):
    """Share by weight and hand on the excess until no source has too much."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, free = {}, total * sum(sizes.values()), set(names)
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level > most * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in free}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        free -= full
    return target


def test_words(spark):
    texts = ["", None, " ", "a", " a\tb\x0bc\x0cd\re\nf ", "é x", "\x1fa b\x85c"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(word_count("text")).collect()
    assert [r[0] for r in rows] == [0, 0, 0, 1, 6, 2, 2]


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    rows = [(i, "w " * int(rng.paretovariate(0.9) * 5 % 3000), rng.choice(["a"] * 8 + ["b", "B", "é", None, "z"]), 0) for i in range(6000)]
    rows += [(9000 + i, "w " * 40, "c", 0) for i in range(400)] + [(9999, None, "empty", 0), (9998, " ", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int").repartition(5)
    got = mix_sources(docs).collect()
    sizes, taken, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        longest[r.source] = max(longest[r.source], r.size)
        assert r.taken == r.copies * r.size and 0 <= r.taken <= 2 * r.size
    target = plain_targets(sizes)
    assert len(got) == len(rows)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(target[r.source], abs=1e-6)
    for source in sizes:
        assert abs(taken[source] - target[source]) <= max(3 * longest[source], 0.02 * target[source])
    again = mix_sources(docs.repartition(2)).collect()
    assert {(r.doc_id, r.copies) for r in again} == {(r.doc_id, r.copies) for r in got}


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
