"""Nearest neighbours by largest inner product, from blocks of products in 8 bits.

Vectors are rounded to whole numbers from -127 to 127 with a scale of their own.
A tile multiplies a block of queries with a block of candidates in one matrix
product, and bounds how far rounding can have moved each value. Only candidates
whose upper bound reaches the k-th best lower bound are computed again from the
original vectors, in double precision. Heaps merge the best of all tiles.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.session import stage_table

NEIGHBOUR = "query_id long, rank int, vec_id long, score double"


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """One row for each id with a vector that is finite and not zero."""
    vector = F.col(vector_col).cast("array<double>")
    return (vectors.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector"))
            .where(F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
                   & F.exists("vector", lambda x: x != 0))
            .groupBy("vec_id").agg(F.min("vector").alias("vector")))


def _rounded(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole numbers (as floats, for the matrix product), scales, and sums of their sizes."""
    scale = np.abs(x).max(axis=1) / 127
    whole = np.rint(x / scale[:, None]).astype(np.int8)
    return whole.astype(np.float32), scale, np.abs(whole.astype(np.int32)).sum(axis=1)


def best_of_each(row: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first ``k`` of each row by score, ties to the smaller id."""
    order = np.lexsort((ids, -score, row))
    row, ids, score = row[order], ids[order], score[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[kept], ids[kept], score[kept]


def block_neighbours(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
                     tile_rows: int = 2048) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's best ``k`` of a block: places of queries, ids of candidates, and scores.

    The block is multiplied tile by tile. What earlier tiles have found raises the
    value that later candidates must be able to reach.
    """
    q, q_scale, q_sum = _rounded(queries)
    width = q.shape[1]
    found = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    reached = np.full(len(q), -np.inf)
    for start in range(0, len(ids), tile_rows):
        tile_ids, tile = ids[start:start + tile_rows], vectors[start:start + tile_rows]
        c, c_scale, c_sum = _rounded(tile)
        # float sums of whole numbers are exact below 2 ** 24, that is for 1,040 components at a time
        product = sum((q[:, i:i + 1024] @ c[:, i:i + 1024].T).astype(np.float64) for i in range(0, width, 1024))
        unit = q_scale[:, None] * c_scale[None, :]
        slack = (0.5 * (q_sum[:, None] + c_sum[None, :]) + 0.25 * width) * unit * (1 + 1e-9)
        product *= unit
        own = query_ids[:, None] == tile_ids[None, :]
        if k < len(tile_ids):
            low = np.where(own, -np.inf, product - slack)
            reached = np.maximum(reached, np.partition(low, -k, axis=1)[:, -k])
        row, column = np.nonzero(~own & (product + slack >= reached[:, None]))
        score = np.empty(len(row))
        for i in range(0, len(row), step := max(1, 2_000_000 // width)):
            score[i:i + step] = (queries[row[i:i + step]] * tile[column[i:i + step]]).sum(axis=1)
        found = best_of_each(*map(np.concatenate, zip(found, (row, tile_ids[column], score))), k)
        last = np.flatnonzero(np.bincount(found[0], minlength=len(q)) == k)
        reached[last] = np.maximum(reached[last], found[2][np.searchsorted(found[0], last, side="right") - 1])
    return found


def nearest(vectors: DataFrame, is_query, k: int = 20, *, id_col: str = "vec_id", vector_col: str = "embedding",
            query_rows: int = 2048, block_values: int = 1 << 21) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row that ``is_query`` selects.

    ``is_query`` is a condition on ``vec_id``. Returns query_id, rank (from 1),
    vec_id and score, nearest first and ties to the smaller id; fewer rows where
    there are fewer candidates. Null, zero or empty vectors and those with null or
    non-finite components take no part, nor do rows without an id. Of rows that
    share an id, the one with the smallest vector stands for all. Vectors are only
    compared with those of as many components. Other columns are ignored.

    Queries are dealt into blocks of about ``query_rows`` rows and candidates into
    blocks of about ``block_values`` components. Each pair of blocks is one group of
    bounded size, and gives ``k`` rows for each of its queries.
    """
    rows = stage_table(usable(vectors, id_col, vector_col).withColumn("width", F.size("vector")).withColumn("asks", is_query), "vectors")
    values, asked_rows = rows.agg(F.coalesce(F.sum("width"), F.lit(0)), F.count_if("asks")).first()
    columns, lines = max(1, -(-values // block_values)), max(1, -(-asked_rows // query_rows))
    block = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = rows.where("asks").withColumn("line", block(lines, 1)).withColumn("column", every(columns))
    offered = rows.withColumn("asks", F.lit(False)).withColumn("column", block(columns, 2)).withColumn("line", every(lines))
    tiles = asked.select("width", "line", "column", "asks", "vec_id", "vector").unionByName(offered.select("width", "line", "column", "asks", "vec_id", "vector"))

    def search(table: pa.Table) -> pa.Table:
        width = table["width"][0].as_py()
        asks = table["asks"].to_numpy()
        ids = table["vec_id"].to_numpy()
        values = table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, width)
        found = block_neighbours(ids[asks], values[asks], ids[~asks], values[~asks], k)
        return pa.table({"query_id": ids[asks][found[0]], "vec_id": found[1], "score": found[2]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep the best of each query in a heap; a query's rows follow each other."""
        query, heap = None, []

        def best() -> pa.RecordBatch:
            ranked = sorted(heap, reverse=True)
            return pa.RecordBatch.from_pydict({
                "query_id": pa.array([query] * len(ranked), pa.int64()), "rank": pa.array(range(1, len(ranked) + 1), pa.int32()),
                "vec_id": pa.array([-i for _, i in ranked], pa.int64()), "score": pa.array([s for s, _ in ranked], pa.float64())})

        for batch in batches:
            for asked_id, vec_id, score in zip(*(c.to_pylist() for c in batch.columns)):
                if asked_id != query:
                    if heap:
                        yield best()
                    query, heap = asked_id, []
                (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (score, -vec_id))
        if heap:
            yield best()

    found = tiles.groupBy("width", "line", "column").applyInArrow(search, "query_id long, vec_id long, score double")
    return found.repartition("query_id").sortWithinPartitions("query_id").mapInArrow(merge, NEIGHBOUR)

