"""Ranked search of all documents for many items at once.

A document's score for an item adds up a value for each of the item's terms. Many
items share terms, so the sums are planned first: terms that occur in the same
items form one set, and sets that several items need together are joined, the most
shared pair first. The plan is a graph in which every sum is made once per document
and then used by all items above it. Only a task's best documents for each item
leave the task.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.llm.nearest import best_of_each
from fraudlens.llm.words import slices, word_hashes
from fraudlens.session import stage_table

#: Bytes between terms: all of ASCII but digits and letters.
GAPS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
#: Sums held at once, over all documents of a slice.
SUMS_AT_ONCE = 1 << 22
#: Groups in which a first merge ranks the tasks' best documents.
MERGE_GROUPS = 16


class SharedSums(NamedTuple):
    """Which sums to make for a document, in order."""

    first: np.ndarray  #: for each term, the sum that takes its value directly
    size: int  #: how many sums there are
    steps: list[tuple[np.ndarray, np.ndarray, np.ndarray]]  #: sums made of two others: result, left, right
    parts: np.ndarray  #: the sums that make up the items' scores, item by item
    starts: np.ndarray  #: where each item's parts start

    def scores(self, term: np.ndarray, doc: np.ndarray, value: np.ndarray, docs: int) -> np.ndarray:
        """The score of each item (rows) for each document (columns), from the values of terms in documents."""
        sums = np.zeros((self.size, docs), np.int64)
        np.add.at(sums.reshape(-1), self.first[term] * docs + doc, value)
        for result, left, right in self.steps:
            sums[result] = sums[left] + sums[right]
        return np.add.reduceat(sums[self.parts], self.starts, axis=0)


def share_sums(items: list[list[int]], terms: int) -> SharedSums:
    """Plan the sums for items, each given as a list of at least one of ``terms`` terms."""
    found_in = defaultdict(list)
    for i, own in enumerate(items):
        for term in own:
            found_in[term].append(i)
    sets: dict[tuple[int, ...], int] = {}
    first = np.array([sets.setdefault(tuple(found_in[t]), len(sets)) for t in range(terms)], np.int64)
    users = [set(held) for held in sets]
    needs: list[set[int]] = [set() for _ in items]
    for node, held in enumerate(users):
        for i in held:
            needs[i].add(node)
    together = Counter(pair for own in needs for pair in combinations(sorted(n for n in own if len(users[n]) > 1), 2))
    queue = [(-n, pair) for pair, n in together.items() if n > 1]
    heapq.heapify(queue)
    depth, steps = [0] * len(users), defaultdict(list)
    while queue:
        n, (a, b) = heapq.heappop(queue)
        both = users[a] & users[b]
        if len(both) != -n:  # earlier joins have taken some of these items
            if len(both) > 1:
                heapq.heappush(queue, (-len(both), (a, b)))
            continue
        node = len(users)
        depth.append(1 + max(depth[a], depth[b]))
        steps[depth[node]].append((node, a, b))
        users.append(both)
        users[a], users[b] = users[a] - both, users[b] - both
        beside: Counter[int] = Counter()
        for i in both:
            needs[i] -= {a, b}
            beside.update(x for x in needs[i] if len(users[x]) > 1)
            needs[i].add(node)
        for other, times in beside.items():
            if times > 1:
                heapq.heappush(queue, (-times, (other, node)))
    parts = [sorted(own) for own in needs]
    return SharedSums(first, len(users), [tuple(np.array(steps[d]).T) for d in sorted(steps)],
                      np.array([p for own in parts for p in own], np.int64), np.cumsum([0, *map(len, parts)])[:-1])


def _known_terms(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of some texts: all terms' number, and for each pair of text and known term: both places and how often it occurs."""
    hashes, bounds = word_hashes(texts, GAPS)
    place = np.searchsorted(terms, hashes)
    known = terms[np.minimum(place, len(terms) - 1)] == hashes
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    pairs, times = np.unique(text[known] * len(terms) + place[known], return_counts=True)
    return np.diff(bounds), pairs // len(terms), pairs % len(terms), times


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            hashes, bounds = word_hashes(part.column("text"), GAPS)
            item = np.repeat(np.arange(len(part)), np.diff(bounds))
            yield pa.RecordBatch.from_pydict({"item_id": part.column("item_id").take(pa.array(item)), "term": pa.array(hashes.view(np.int64))})


def _weights(texts: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, int, int]:
    """Each term's weight, the number of documents with terms, and the number of all their terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, docs, length = np.zeros(len(terms), np.int64), 0, 0
        for batch in batches:
            for part in slices(batch, "text"):
                sizes, _, term, _ = _known_terms(part.column("text"), terms)
                held += np.bincount(term, minlength=len(terms))
                docs, length = docs + int((sizes > 0).sum()), length + int(sizes.sum())
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_pydict({"term": pa.array([*some, -1, -2], pa.int64()), "n": pa.array([*held[some], docs, length], pa.int64())})

    found = {r["term"]: r["n"] for r in texts.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    docs, length = found.get(-1, 0), found.get(-2, 0)
    weights = [math.floor(1000 * math.log((2 * docs + 2) / (2 * found.get(t, 0) + 1))) for t in range(len(terms))]
    return np.array(weights, np.int64), docs, length


def _search_block(texts: DataFrame, rows: list, k: int) -> DataFrame:
    """The best documents for the items of one block."""
    terms, places = np.unique(np.array([t for r in rows for t in r["terms"]], np.int64).view(np.uint64), return_inverse=True)
    bounds = np.cumsum([0, *(len(r["terms"]) for r in rows)])
    plan = share_sums([places[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])], len(terms))
    ids = pa.array([r["item_id"] for r in rows], pa.int64())
    weights, all_docs, all_terms = _weights(texts, terms)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
        reached = np.ones(len(ids), np.int64)
        for batch in batches:
            for part in slices(batch, "text", max(1, SUMS_AT_ONCE // max(plan.size, len(plan.parts)))):
                sizes, doc, term, times = _known_terms(part.column("text"), terms)
                length = 50 + 50 * sizes * all_docs // max(1, all_terms)
                value = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * length[doc]))
                scores = plan.scores(term, doc, value, len(part))
                item, column = np.nonzero(scores >= reached[:, None])
                doc_ids = part.column("doc_id").to_numpy()
                best = best_of_each(*map(np.concatenate, zip(best, (item, doc_ids[column], scores[item, column]))), k)
                full = np.flatnonzero(np.bincount(best[0], minlength=len(ids)) == k)
                reached[full] = best[2][np.searchsorted(best[0], full, side="right") - 1]
        yield pa.RecordBatch.from_pydict({"item_id": ids.take(pa.array(best[0])), "doc_id": pa.array(best[1]), "score": pa.array(best[2])})

    found = texts.mapInArrow(search, "item_id long, doc_id long, score long")
    order = F.desc("score"), F.asc("doc_id")
    group = F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_GROUPS))
    found = found.withColumn("part", group).withColumn("rank", F.row_number().over(Window.partitionBy("item_id", "part").orderBy(*order))).where(F.col("rank") <= k)
    return (found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order))).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 50, *, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", block_terms: int = 200_000) -> DataFrame:
    """The ``k`` documents that match each item best: item_id, rank (from 1), doc_id and score.

    Terms are runs of ASCII letters, digits and all characters beyond ASCII, with A-Z
    in lower case. Rare terms weigh more, repeats add less and less, and long
    documents need more of them. Scores are whole numbers; ties go to the smaller id,
    and only scores above 0 count, so an item can have fewer rows or none.

    Null and empty texts have no terms. Documents without an id take no part; each
    row of a repeated id is ranked by itself. Items that share an id (or lack one)
    are one item with all of their terms. Texts of any length are read whole. Other
    columns are ignored. Terms are told apart by 64-bit hashes.

    Items are searched in blocks of about ``block_terms`` terms. The plan of one block
    passes through the driver, and every block reads all documents.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).where("doc_id is not null")
    asked = items.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).cast("string").alias("text"))
    asked = stage_table(asked.mapInArrow(_item_terms, "item_id long, term long").distinct(), "item-terms")
    blocks = max(1, -(-asked.count() // block_terms))
    found = None
    for block in range(blocks):
        rows = (asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).groupBy("item_id")
                .agg(F.sort_array(F.collect_list("term")).alias("terms")).orderBy("item_id").collect())
        if rows:
            best = _search_block(texts, rows, k)
            found = best if found is None else found.unionByName(best)
    if found is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return found
