"""Near duplicates by b-bit MinHash, confirmed on full sets of shingles.

Every text becomes the set of its runs of five words. 200 hash functions give a
set 200 minima. Five at a time form a band, and texts that share a band are
candidates. Of each minimum two bits are kept; two packed signatures are
compared by counting equal bits, corrected for pairs that agree by chance. Only
likely pairs are compared in full.

Large groups of near copies are joined without looking at all their pairs. First
every text is compared with its most similar group leaders. Whatever then still
lies outside the main component of a band is compared in full with all texts of
that component's bands, in blocks of bounded size. A block returns no pairs, but
only the links that join components.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.operators.components import connected_components
from fraudlens.llm.words import mixed, word_hashes
from fraudlens.session import stage_table

SHINGLE_WORDS = 5
#: At the least similarity of 0.75 a pair shares no band once in 50,000 cases.
BANDS, BAND_ROWS = 40, 5
MINIMA = BANDS * BAND_ROWS
#: Estimates have a standard error of 0.04; likely pairs may lie five below the least similarity.
ESTIMATE_SLACK = 0.2
#: Shingles on each side of a block.
BLOCK_SHINGLES = 1 << 21

_STEPS = np.array([0x9E37_79B9_7F4A_7C15, 0xC2B2_AE3D_27D4_EB4F, 0x1656_67B1_9E37_79F9, 0x27D4_EB2F_1656_67C5, 0x85EB_CA77_C2B2_AE63], np.uint64)
_random = np.random.default_rng(75)
_FLIPS = _random.integers(0, 1 << 32, (MINIMA, 1), np.uint32)
_FACTORS = _random.integers(0, 1 << 31, (MINIMA, 1), np.uint32) * np.uint32(2) + np.uint32(1)
_BAND_STEPS = _random.integers(0, 1 << 63, BAND_ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of five words.

    A text of fewer words is one shingle as a whole; one without words has none.
    """
    words, bounds = word_hashes(texts)
    n = max(0, len(words) - SHINGLE_WORDS + 1)
    runs = mixed(sum((words[i:i + n] * step for i, step in enumerate(_STEPS)), np.zeros(n, np.uint64)))
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            sets.append(np.unique(runs[a:b - SHINGLE_WORDS + 1]))
        else:
            sets.append(mixed((words[a:b] * _STEPS[:b - a]).sum(keepdims=True) + np.uint64(b - a)) if b > a else words[:0])
    return sets


def set_id(shingles: np.ndarray) -> bytes | None:
    """A digest that only equal sets share; the empty set has none."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    parts = [((short[i:i + 1024] ^ _FLIPS) * _FACTORS).min(axis=1) for i in range(0, len(short), 1024)]
    return np.minimum.reduce(parts)


def bands(least: np.ndarray) -> np.ndarray:
    """One key for each band of minima."""
    rows = least.astype(np.uint64).reshape(BANDS, BAND_ROWS)
    return mixed((rows * _BAND_STEPS).sum(axis=1) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def signature(least: np.ndarray) -> np.ndarray:
    """Two bits of each minimum, the lower ones packed before the higher ones, in eight numbers."""
    spread = least ^ least >> np.uint32(16)
    planes = np.zeros((2, 256), np.uint8)
    planes[0, :MINIMA], planes[1, :MINIMA] = spread & 1, spread >> 1 & 1
    return np.packbits(planes, axis=1, bitorder="little").view(np.int64).ravel()


def differing(a: Column, b: Column) -> Column:
    """How many of the bit pairs of two signatures differ."""
    return sum(F.bit_count(a[i].bitwiseXOR(b[i]).bitwiseOR(a[i + 4].bitwiseXOR(b[i + 4]))) for i in range(4))


def most_differing(least: float) -> int:
    """The differing bit pairs at a similarity; one pair in four agrees by chance."""
    return math.floor((1 - least) * 0.75 * MINIMA)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
            sets = shingle_sets(part.column("text"))
            least = [minima(s) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "n_shingles": pa.array([*map(len, sets)], pa.int64()),
                "set_id": pa.array([*map(set_id, sets)], pa.binary()),
                "signature": pa.array([None if m is None else signature(m) for m in least], pa.list_(pa.int64())),
                "bands": pa.array([None if m is None else bands(m) for m in least], pa.list_(pa.int64()))})


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
            sets = shingle_sets(part.column("text"))
            yield pa.RecordBatch.from_pydict({"set_id": pa.array([*map(set_id, sets)], pa.binary()),
                                              "shingles": pa.array([s.tobytes() for s in sets], pa.binary())})


NO_LINKS = pa.table({"a": pa.array([], pa.binary()), "b": pa.array([], pa.binary())})


def joining_links(table: pa.Table, percent: int) -> pa.Table:
    """Pairs of components that a block's full sets link; none between components that others join already.

    The rows that ask are compared with all rows that do not. Numbering the shingles of
    the latter lets one pass over them give a set's overlap with each.
    """
    asks = table["asks"].combine_chunks()
    asked, others = table.filter(asks), table.filter(pc.invert(asks))
    if not len(asked) or not len(others):
        return NO_LINKS
    sets = [np.frombuffer(v, np.uint64) for v in others["shingles"].to_pylist()]
    sizes = np.array([*map(len, sets)])
    known, number = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    roots = others["root"].to_pylist()
    above: dict[bytes, bytes] = {}

    def top(root: bytes) -> bytes:
        while root in above:
            root = above[root]
        return root

    links = []
    for root, shingles in zip(asked["root"].to_pylist(), asked["shingles"].to_pylist()):
        own = np.frombuffer(shingles, np.uint64)
        held = np.zeros(len(known) + 1, bool)
        place = np.searchsorted(known, own)
        held[place[known[np.minimum(place, len(known) - 1)] == own]] = True
        joint = np.add.reduceat(held[number], starts, dtype=np.int64)
        for i in np.flatnonzero(100 * joint >= percent * (len(own) + sizes - joint)).tolist():
            a, b = top(root), top(roots[i])
            if a != b:
                above[a] = b
                links.append((root, roots[i]))
    return pa.table({"a": pa.array([a for a, _ in links], pa.binary()), "b": pa.array([b for _, b in links], pa.binary())})


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (left, right))
                joint = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * joint >= percent * (len(x) + len(y) - joint))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("right"))
    return pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(compare, "a binary, b binary")


def near_duplicates(docs: DataFrame, percent: int = 75, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents linked by a similarity of at least ``percent`` hundredths.

    Returns a row for each row: doc_id, n_shingles, component_id (the smallest id
    that links lead to, the row's own included) and kept (whether that is the
    row's own id). Null and blank texts have no shingles and are linked with
    nothing. Rows without an id are linked with nothing either; their component is
    null and they are kept. Repeated rows share a component. Other columns are
    ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    described = stage_table(texts.mapInArrow(
        _describe, "doc_id long, n_shingles long, set_id binary, signature array<long>, bands array<long>"), "shingle-sets")
    # equal sets are one node of the graph, so thousands of copies take part once
    nodes = stage_table(described.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"), F.first("bands").alias("bands")), "nodes")
    marks = nodes.select("set_id", "signature")
    placed = nodes.select("set_id", F.explode("bands").alias("band"))
    heads = placed.groupBy("band").agg(F.min(F.struct(F.xxhash64("band", "set_id").alias("order"), "set_id")).alias("head"), F.count("*").alias("n"))
    heads = stage_table(heads.where("n > 1").select("band", F.col("head.set_id").alias("head")), "band-heads")
    members = stage_table(placed.join(heads, "band"), "band-members")

    likely = F.lit(most_differing(percent / 100 - ESTIMATE_SLACK))
    led = (members.where("set_id <> head").select(F.col("set_id").alias("a"), F.col("head").alias("b")).distinct()
           .join(marks.toDF("a", "mark_a"), "a").join(marks.toDF("b", "mark_b"), "b")
           .select("a", "b", differing(F.col("mark_a"), F.col("mark_b")).alias("differ")).where(F.col("differ") <= likely))
    best = F.row_number().over(Window.partitionBy("a").orderBy("differ", "b"))
    first = stage_table(led.withColumn("place", best).where("place <= 2").select("a", "b"), "likely-pairs")

    def texts_of(sets: DataFrame) -> DataFrame:
        """A document's text for each of some sets."""
        wanted = sets.distinct().join(nodes.select("set_id", "doc_id"), "set_id").select("doc_id").distinct()
        return texts.join(wanted, "doc_id", "left_semi").select("text")

    def full_sets(sets: DataFrame) -> DataFrame:
        """The shingles of some sets, cut again from the documents."""
        return stage_table(texts_of(sets).mapInArrow(_full_sets, "set_id binary, shingles binary").dropDuplicates(["set_id"]), "full-sets")

    links = stage_table(confirmed(first, full_sets(first.select(F.explode(F.array("a", "b")).alias("set_id"))), percent), "links")
    roots = connected_components(links)

    rooted = members.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "band", "set_id", F.coalesce("root", "set_id").alias("root"))
    sizes = rooted.groupBy("band", "root").count()
    main = sizes.groupBy("band").agg(F.max(F.struct("count", "root")).getField("root").alias("main"), F.count("*").alias("roots")).where("roots > 1")
    # every text of a band with several components, once for each main component of its bands
    split = rooted.join(main.select("band", "main"), "band").groupBy("main", "set_id").agg(F.first("root").alias("root"))
    split = stage_table(split.join(nodes.select("set_id", "n_shingles"), "set_id"), "split-bands")
    merged = None
    if not split.isEmpty():
        outside = F.col("root") != F.col("main")
        blocks = lambda n: F.ceil(F.sum(n) / F.lit(BLOCK_SHINGLES)).cast("int")
        grid = split.groupBy("main").agg(blocks(F.when(outside, F.col("n_shingles"))).alias("rows"), blocks(F.col("n_shingles")).alias("columns"))
        dealt, every = lambda n: F.pmod(F.xxhash64("set_id"), F.col(n)), lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
        cells = split.join(grid, "main")
        asked = cells.where(outside).select("main", "set_id", "root", dealt("rows").alias("row"), every("columns").alias("column"), F.lit(True).alias("asks"))
        others = cells.select("main", "set_id", "root", every("rows").alias("row"), dealt("columns").alias("column"), F.lit(False).alias("asks"))
        tiles = asked.unionByName(others).join(full_sets(split.select("set_id")), "set_id")
        joined = tiles.groupBy("main", "row", "column").applyInArrow(lambda table: joining_links(table, percent), "a binary, b binary")
        # the graph of components is far smaller than that of texts
        merged = connected_components(joined).toDF("root", "above")

    rooted = nodes.select("set_id", "doc_id").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    if merged is not None:
        rooted = rooted.join(merged, "root", "left").withColumn("root", F.coalesce("above", "root"))
    least = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = stage_table(rooted.join(least, "root").select("set_id", "component_id"), "components")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return described.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
