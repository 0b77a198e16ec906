import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from fraudlens.llm import exact_dedup
from fraudlens.llm.exact_dedup import Fingerprint, find_copies, fingerprint


def test_fingerprints_of_pieces_join():
    rng = random.Random(3)
    text = rng.randbytes(200_001)
    whole = fingerprint(text)
    for cut in (0, 1, 65_536, 65_537, 150_000):
        assert fingerprint(text[:cut]).then(fingerprint(text[cut:])) == whole
    value = int.from_bytes(text[:50])
    assert Fingerprint.of(b"\x01\x02").first == (exact_dedup.BASES[0] + 2) % exact_dedup.PRIMES[0]
    assert value and fingerprint(b"") == Fingerprint()
    assert fingerprint(b"\0a") != fingerprint(b"a")


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        plain = "".join(c for c in text or "" if c not in " \t\n\v\f\r")
        groups[hashlib.sha256(plain.encode()).hexdigest()].append((doc_id, text or ""))
    for digest, members in groups.items():
        keep = min(members, key=lambda m: (-len(m[1]), m[0] is None, m[0] or 0))[0]
        yield from ((i, keep, len(members), i == keep, digest) for i, _ in members)


ROWS = [
    (5, "a b", 1), (3, "ab", 1), (9, "a  b", 1), (2, "a\nb\r\t\v\f", 1), (7, "", 1), (8, None, 1), (1, " ", 1),
    (None, "ab", 1), (11, "a b", 1), (12, "é\U0001f642 x", 1), (13, "é\U0001f642x", 1), (4, "a b", 1), (4, "a b", 1),
    (20, "long " * 50_000, 1), (21, "long" * 50_000, 1), (22, "long" * 49_999 + "lonG", 1),
]


def key(row):
    return tuple((x is None, x) for x in row)


def test_copies(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, group_size int").repartition(4)
    got = [tuple(r) for r in find_copies(docs).collect()]
    assert sorted(got, key=key) == sorted(expected(ROWS), key=key)


def test_equal_fingerprints_of_different_texts(spark):
    texts = spark.createDataFrame([(b"abc", 1), (b"abd", 1), (b"xyz", 2), (b"xyz", 2)], "plain binary, fingerprint long")
    texts = texts.select(F.lit(3).cast("long").alias("n_bytes"), "fingerprint", "plain")
    assert [r.fingerprint for r in exact_dedup.differing(texts).collect()] == [1]


def test_empty_table(spark):
    assert find_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []
