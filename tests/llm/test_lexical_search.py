import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from fraudlens.llm.lexical_search import ranked_search, share_sums

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def brute(docs, items, k):
    counts = [(i, Counter(terms(text))) for i, text, *_ in docs if i is not None]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    for item, own in asked.items():
        scored = []
        for i, c in counts:
            m = 50 + 50 * c.total() * n_docs // max(1, n_terms)
            scored.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in own), i))
        yield from ((item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scored if x[0] < 0)[:k], 1))


def odd_rows():
    rng = random.Random(4)
    words = ["Ab", "ñandú", "the", "THE", "x1", "ÄB", "äb", "42", "\U0001f642", "o'neil", "a_b", "semi;colon", *(f"w{i}" for i in range(60))]
    text = lambda n: rng.choice([" ", "\n", "-"]).join(rng.choice(words) for _ in range(n))
    docs = [(i, text(rng.randint(0, 40)), 1) for i in range(400)]
    docs += [(1000, None, 1), (1001, "", 1), (1002, "?! ", 1), (None, "the ab", 1), (7, "the ab", 1), (7, "the ab", 1), (1003, text(60_000), 1)]
    items = [(i, text(rng.randint(0, 25))) for i in range(40)] + [(100, None), (101, "..."), (102, "unheard of"), (3, "more words for 3"), (None, "the semi")]
    return docs, items + items[:2]


def test_agrees_with_every_document_scored_by_itself(spark):
    rows, asked = odd_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int").withColumn("rank", F.lit(1))
    items = spark.createDataFrame(asked, "item_id long, text string").withColumn("doc_id", F.lit(1))
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    for sizes in ({}, {"block_terms": 150}):
        got = sorted((tuple(r) for r in ranked_search(docs, items, 7, **sizes).collect()), key=order)
        assert got == sorted(brute(rows, asked, 7), key=order)


def test_no_documents_or_items(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a word")], "item_id long, text string")
    assert ranked_search(docs, items).collect() == []
    assert ranked_search(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).collect() == []


def test_shared_sums_add_up_and_save_additions():
    rng = np.random.default_rng(3)
    common = [sorted(rng.choice(60, 12, replace=False).tolist()) for _ in range(4)]
    items = [sorted({*common[i % 4], *common[i % 3], *rng.choice(np.arange(60, 200), 5).tolist(), *([i] if i >= 60 else [])}) for i in range(60)]
    used = sorted({t for own in items for t in own})
    items = [[used.index(t) for t in own] for own in items]
    plan = share_sums(items, len(used))
    values = rng.integers(1, 1000, (len(used), 9))
    term, doc = map(np.ravel, np.indices(values.shape))
    assert (plan.scores(term, doc, values.ravel(), 9) == np.array([values[own].sum(axis=0) for own in items])).all()
    additions = len(used) - len(set(plan.first.tolist())) + sum(len(s[0]) for s in plan.steps) + len(plan.parts) - len(items)
    assert additions < 0.7 * sum(len(own) - 1 for own in items)
