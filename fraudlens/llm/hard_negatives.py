"""Hard negatives: rows of another label that are close to an anchor, but less than a positive.

Each of an anchor's positives asks for the best negatives in a window of scores
below its own. The windows overlap, so they are not searched one by one. Their
upper limits cut the scores into slots that do not. Every task keeps the best
negatives of each slot, and so does the merge of all tasks. A window's answer then
comes from its own slot and, from high to low, the slots below it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.llm.nearest import best_of_each
from fraudlens.session import stage_table

#: Anchors and rows that one matrix product compares.
ANCHOR_ROWS, TILE_ROWS = 1024, 2048


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers. Sums in double precision are exact while they stay below 2 ** 53."""
    return (anchors.astype(np.float64) @ rows.T.astype(np.float64)).astype(np.int64)


def best_positives(ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, row_ids: np.ndarray, row_labels: np.ndarray, rows: np.ndarray,
                   k: int, tile_rows: int = TILE_ROWS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each anchor's best ``k`` other rows of its label: places of anchors, ids and scores."""
    found = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    for start in range(0, len(rows), tile_rows):
        tile = slice(start, start + tile_rows)
        anchor, row = np.nonzero((labels[:, None] == row_labels[tile]) & (ids[:, None] != row_ids[tile]))
        scores = _scores(anchors, rows[tile])[anchor, row]
        found = best_of_each(*map(np.concatenate, zip(found, (anchor, row_ids[tile][row], scores))), k)
    return found


def best_of_slots(labels: np.ndarray, anchors: np.ndarray, limits: np.ndarray, least: np.ndarray, row_ids: np.ndarray, row_labels: np.ndarray,
                  rows: np.ndarray, k: int, tile_rows: int = TILE_ROWS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best ``k`` rows of other labels in each slot: numbers of slots, ids and scores.

    ``limits`` has a row for each anchor, the slots' upper limits in falling order. Slot
    ``j`` of anchor ``i`` has the number ``i * slots + j`` and holds the scores up to its
    limit and above the next one. Scores below ``least`` are in no anchor's windows.
    """
    slots = limits.shape[1]
    found = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    reached = np.full(limits.size, np.iinfo(np.int64).min)
    for start in range(0, len(rows), tile_rows):
        tile = slice(start, start + tile_rows)
        scores = _scores(anchors, rows[tile])
        anchor, row = np.nonzero((labels[:, None] != row_labels[tile]) & (scores <= limits[:, :1]) & (scores >= least[:, None]))
        scores = scores[anchor, row]
        slot = anchor * slots + (scores[:, None] <= limits[anchor]).sum(axis=1) - 1
        good = scores >= reached[slot]
        found = best_of_each(*map(np.concatenate, zip(found, (slot[good], row_ids[tile][row[good]], scores[good]))), k)
        full = np.flatnonzero(np.bincount(found[0], minlength=limits.size) == k)
        reached[full] = found[2][np.searchsorted(found[0], full, side="right") - 1]
    return found


def usable(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """One row for each id with a label and finite components, which become whole 256ths."""
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"), vector.alias("vector"))
    whole = F.transform("vector", lambda x: F.floor(256 * x).cast("long"))
    return (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
            .select("vec_id", "label", whole.alias("vector")).groupBy("vec_id").agg(F.min(F.struct("vector", "label")).alias("r"))
            .select("vec_id", "r.label", "r.vector", F.size("r.vector").alias("width")))


NO_POSITIVES = pa.table({c: pa.array([], pa.int64()) for c in ("anchor_id", "positive_id", "positive_score")})
NO_NEGATIVES = pa.table({c: pa.array([], pa.int64()) for c in ("vec_id", "slot", "negative_id", "negative_score")})


def parts(n: int) -> list[slice]:
    return [slice(i, i + ANCHOR_ROWS) for i in range(0, n, ANCHOR_ROWS)]


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), width)


def hard_negatives(vectors: DataFrame, is_anchor, *, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                   anchor_values: int = 1 << 21, block_values: int = 1 << 20) -> DataFrame:
    """The best negatives for each anchor and each of its positives.

    ``is_anchor`` is a condition on ``vec_id``. Components become ``floor(256 * x)`` and a
    score is an inner product of these. Higher scores come first, ties by smaller id. An
    anchor's positives are its first other rows of the same label. A negative has another
    label and a score from ``low`` to ``high`` hundredths of the positive's.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score; fewer rows, or none, where there are fewer negatives. Rows without an
    id, label or vector take no part, nor do those with null or non-finite components. Of
    rows that share an id, the one with the smallest vector and label stands for all.
    Vectors are only compared with those of as many components. Other columns are ignored.

    Anchors are dealt into blocks of ``anchor_values`` components and rows into blocks of
    ``block_values``; each pair of blocks is one group of bounded size.
    """
    rows = stage_table(usable(vectors, id_col, vector_col, label_col).withColumn("asks", is_anchor), "labelled-vectors")
    values, asked_values = rows.agg(F.coalesce(F.sum("width"), F.lit(0)), F.coalesce(F.sum(F.when(F.col("asks"), F.col("width"))), F.lit(0))).first()
    columns, lines = max(1, -(-values // block_values)), max(1, -(-asked_values // anchor_values))
    block = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    offered = rows.withColumn("column", block(columns, 2)).withColumn("line", every(lines)).withColumn("limits", F.lit(None).cast("array<long>")).withColumn("least", F.lit(None).cast("long"))
    shape = ["width", "line", "column", "vec_id", "label", "vector", "limits", "least"]

    def tiles(anchors: DataFrame):
        """Every block of anchors beside every block of rows."""
        asked = anchors.withColumn("line", block(lines, 1)).withColumn("column", every(columns))
        return asked.select(*shape, F.lit(True).alias("asks")).unionByName(offered.select(*shape, F.lit(False).alias("asks"))).groupBy("width", "line", "column")

    def sides(table: pa.Table) -> tuple[pa.Table, pa.Table, int]:
        asks = table["asks"].combine_chunks()
        return table.filter(asks), table.filter(pc.invert(asks)), table["width"][0].as_py()

    def find_positives(table: pa.Table) -> pa.Table:
        asked, others, width = sides(table)
        ids = asked["vec_id"].to_numpy()
        labels, anchors = asked["label"].to_numpy(), _matrix(asked, width)
        rows = others["vec_id"].to_numpy(), others["label"].to_numpy(), _matrix(others, width)
        found = []
        for part in parts(len(ids)):
            anchor, row_ids, scores = best_positives(ids[part], labels[part], anchors[part], *rows, positives)
            found.append(pa.table({"anchor_id": ids[part][anchor], "positive_id": row_ids, "positive_score": scores}))
        return pa.concat_tables(found) if found else NO_POSITIVES

    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    anchors = rows.where("asks").withColumns({"limits": F.lit(None).cast("array<long>"), "least": F.lit(None).cast("long")})
    chosen = tiles(anchors).applyInArrow(find_positives, "anchor_id long, positive_id long, positive_score long")
    chosen = stage_table(chosen.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives), "positives")
    # whole-number limits of 100 * score <= high * positive and 100 * score >= low * positive
    upper = F.expr(f"({high} * positive_score - pmod({high} * positive_score, 100)) div 100")
    lower = F.expr(f"({low} * positive_score + pmod(-{low} * positive_score, 100)) div 100")
    windows = chosen.withColumns({"upper": upper, "lower": lower}).where("lower <= upper")
    cut = stage_table(windows.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_set("upper"), asc=False).alias("limits"), F.min("lower").alias("least"),
                                                                               F.collect_list(F.struct("positive_id", "positive_score", "lower", "upper")).alias("windows")), "score-slots")

    def find_negatives(table: pa.Table) -> pa.Table:
        asked, others, width = sides(table)
        ids, own = asked["vec_id"].to_numpy(), asked["limits"].to_pylist()
        slots = max(map(len, own), default=1)
        # slots below an anchor's last one start under its least score and stay empty
        limits = np.array([x + [least - 1] * (slots - len(x)) for x, least in zip(own, asked["least"].to_pylist())], np.int64).reshape(len(own), slots)
        labels, anchors, least = asked["label"].to_numpy(), _matrix(asked, width), asked["least"].to_numpy().astype(np.int64)
        rows = others["vec_id"].to_numpy(), others["label"].to_numpy(), _matrix(others, width)
        found = []
        for part in parts(len(ids)):
            slot, row_ids, scores = best_of_slots(labels[part], anchors[part], limits[part], least[part], *rows, negatives)
            found.append(pa.table({"vec_id": ids[part][slot // slots], "slot": limits[part].reshape(-1)[slot], "negative_id": row_ids, "negative_score": scores}))
        return pa.concat_tables(found) if found else NO_NEGATIVES

    best = tiles(rows.where("asks").join(cut.drop("windows"), "vec_id")).applyInArrow(find_negatives, "vec_id long, slot long, negative_id long, negative_score long")
    in_slot = Window.partitionBy("vec_id", "slot").orderBy(F.desc("negative_score"), "negative_id")
    best = best.withColumn("place", F.row_number().over(in_slot)).where(F.col("place") <= negatives)
    ranked = best.groupBy("vec_id").agg(F.sort_array(F.collect_list(F.struct((-F.col("slot")).alias("slot"), (-F.col("negative_score")).alias("score"), "negative_id"))).alias("found"))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for anchor_id, asked, found in zip(*(batch.column(c).to_pylist() for c in ("vec_id", "windows", "found"))):
                first = {}
                for place, row in enumerate(found):
                    first.setdefault(-row["slot"], place)
                for window in asked:
                    # slots hold falling scores, so what follows the window's own slot is already in order
                    start = min((place for limit, place in first.items() if limit <= window["upper"]), default=len(found))
                    for rank, row in enumerate(found[start:start + negatives], 1):
                        if -row["score"] < window["lower"]:
                            break
                        out.append((anchor_id, window["positive_id"], rank, row["negative_id"], window["positive_score"], -row["score"]))
            names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(types)], names)

    return cut.join(ranked, "vec_id").select("vec_id", "windows", "found").mapInArrow(
        answer, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
