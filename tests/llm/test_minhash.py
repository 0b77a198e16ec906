import random
import re

import numpy as np
import pyarrow as pa

from fraudlens.operators.components import connected_components
from fraudlens.llm.minhash import MINIMA, minima, near_duplicates, shingle_sets
from fraudlens.llm.words import word_hashes


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def shingles(text):
    words = words_of(text)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    root = {i: i for i, _ in rows}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, (i, x) in enumerate(sets):
        for j, y in sets[:k]:
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return sorted((i, len(x), top(i), top(i) == i) for i, x in sets)


def test_hashes_follow_words():
    texts = ["", None, " a\tB b\n", "É é é", "x" * 300_000 + " y", "Y a " + "X" * 300_000, "\x1fa a\x85"]
    hashes, bounds = word_hashes(pa.array(texts))
    words = [w for t in texts for w in words_of(t)]
    assert bounds.tolist() == np.cumsum([0, *(len(words_of(t)) for t in texts)]).tolist()
    same = {}
    for word, value in zip(words, hashes.tolist()):
        assert same.setdefault(word, value) == value
    assert len(set(same.values())) == len(same)
    sliced, _ = word_hashes(pa.array(texts).slice(2, 2))
    assert sliced.tolist() == hashes[:6].tolist()


def test_minima_estimate_similarity():
    rng = random.Random(1)
    x, y = ([f"w{rng.randrange(900)}" for _ in range(1500)] for _ in range(2))
    a, b = shingle_sets(pa.array([" ".join(x), " ".join(x[:1200] + y[:300])]))
    joint = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    assert abs((minima(a) == minima(b)).sum() / MINIMA - joint) < 0.15


def test_agrees_with_all_pairs(spark):
    rng = random.Random(9)
    vocabulary = [f"{a}{b}" for a in "abcdefghij" for b in "klmnopqrst"]
    rows, n = [], 0
    for size in (1, 1, 2, 2, 3, 5, 8, 150):
        base = [rng.choice(vocabulary) for _ in range(rng.choice((40, 120, 300)))]
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randint(0, len(base) // 45)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((n * 7 % 1009, " ".join(copy)))
            n += 1
    passage = " ".join(rng.choice(vocabulary) for _ in range(60))
    for _ in range(40):
        rows.append((n * 7 % 1009, passage + " " + " ".join(rng.choice(vocabulary) for _ in range(rng.randint(5, 60)))))
        n += 1
    for text in ("", None, "  ", "one two", "One  two", "one two three", "one two three four five", "one two three four five", "é É"):
        rows.append((n * 7 % 1009, text))
        n += 1
    docs = spark.createDataFrame([*rows, (None, rows[0][1])], "doc_id long, text string").selectExpr("*", "'x' set_id", "1 kept").repartition(5)
    got = [tuple(r) for r in near_duplicates(docs).collect()]
    assert [r[2:] for r in got if r[0] is None] == [(None, True)]
    assert sorted(r for r in got if r[0] is not None) == brute(rows)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 101), (103, 102), (101, 102), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 104)}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
