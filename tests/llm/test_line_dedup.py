import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from fraudlens.llm.line_dedup import LineTable, drop_repeated_lines

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def key(line):
    return line.strip(" \t\n\v\f\r").translate(LOWER)


def brute(rows):
    holders = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= 10:
                holders[key(line)].add(i)
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(key(x)) < 10 or min(holders[key(x)]) == i]
        yield i, len(lines), len(lines) - len(kept), "\n".join(kept)


def odd_rows():
    rng = random.Random(8)
    pool = [" ".join(rng.choice(["Ab", "ñandú", "x", "wort", "\U0001f642"]) for _ in range(rng.randint(1, 7))) for _ in range(60)]
    rows = [(i, "\n".join(rng.choice(["", " ", "\t"]) + rng.choice(pool) + rng.choice(["", "\r"]) for _ in range(rng.randint(0, 9))), 1) for i in range(300)]
    return rows + [(1000, None, 1), (1001, "", 1), (1002, "\n\n", 1), (None, "shared by many documents", 1), (2000, "shared by many documents", 1),
                   (2001, "Shared by Many Documents ", 1), (2002, "ÄHNLICH ABER ANDERS\nähnlich aber anders", 1), (2003, "ähnlich aber anders", 1),
                   (2004, "ééééééééé\nééééééééé", 1), (2005, "ééééééééé", 1), (2006, "only here twice\nonly here twice", 1), (2007, "same id, same text", 1),
                   (2007, "same id, same text", 1), (2008, "\n".join(f"line number {i} of a long text" for i in range(20_000)), 1),
                   (2009, "\n".join(f"line number {i} of a long text" for i in range(10_000, 30_000)), 1)]


def test_agrees_with_sets_of_lines(spark):
    rows = odd_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int").withColumn("place", F.lit(1))
    for lines in (1_000_000, 3_000):
        got = drop_repeated_lines(docs, shard_lines=lines)
        order = lambda r: (r[0] is None, r[0] or 0)
        assert sorted((tuple(r)[:4] for r in got.collect()), key=order) == sorted(brute(rows), key=order)
    most = {r["doc_id"]: r["most_documents"] for r in got.collect()}
    assert most[2000] == most[2001] == 2 and most[2006] is None and most[None] is None


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_table_gives_every_line_a_place_of_its_own():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 1000, 50_000):
        place = np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64))
        mark = rng.integers(0, 1 << 63, len(place))
        table = LineTable.build(place, mark, np.arange(len(place)), np.arange(len(place)))
        assert sorted(table.places(place)) == list(range(len(place)))
        assert (table.documents[table.find(place, mark)] == np.arange(len(place))).all()
        if n:
            assert (table.find(place, mark + 1) == -1).all()
            assert (table.find(rng.integers(0, 1 << 63, 1000).astype(np.uint64), rng.integers(0, 1 << 63, 1000)) == -1).all()
