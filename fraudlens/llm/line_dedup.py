"""Repeated lines, found through perfect hash tables instead of a join of lines.

Every text gives the hashes of its lines. Those of lines found in more than one
document are dealt into shards, and each shard becomes a file: a minimal perfect
hash function gives every line a place of its own, where arrays hold its
fingerprint, its number of documents and the document that keeps it. Documents
then look their lines up in these arrays. A line that is in no array lands on
some other line's place, and the fingerprint tells them apart.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.storage import new_file, open_file
from fraudlens.llm.words import mixed, slices
from fraudlens.session import stage_table, work_dir

WHITE_SPACE = b" \t\n\v\f\r"
#: Places for each line that has none yet, on every level of the hash function.
SPREAD = 2


def line_key(line: str, least: int) -> bytes | None:
    """A 128-bit hash of a line without outer white space and with A-Z in lower case; None if under ``least`` characters."""
    plain = line.encode(errors="surrogatepass").strip(WHITE_SPACE)
    if len(plain) < least or len(plain) < 4 * least and len(plain.decode(errors="surrogatepass")) < least:
        return None
    return hashlib.blake2b(plain.lower(), digest_size=16).digest()


def _spots(place: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mixed(place + np.uint64(0x9E37_79B9_7F4A_7C15 * (level + 1) & (1 << 64) - 1)) % np.uint64(size)).astype(np.int64)


class LineTable:
    """Arrays about lines at the places that a minimal perfect hash function gives them.

    On each level lines go to spots by their hash. A line alone on its spot stays there,
    the others go on to the next level. A line's place is the number of lines that stay
    on earlier spots, so ``n`` lines have the places 0 to ``n - 1``.
    """

    def __init__(self, levels: list[np.ndarray], mark: np.ndarray, documents: np.ndarray, keeper: np.ndarray):
        self.levels, self.mark, self.documents, self.keeper = levels, mark, documents, keeper
        self.before, taken = [], 0
        for bits in levels:
            ones = np.bitwise_count(bits).astype(np.int64)
            self.before.append(taken + np.cumsum(ones) - ones)
            taken += int(ones.sum())

    @classmethod
    def build(cls, place: np.ndarray, mark: np.ndarray, documents: np.ndarray, keeper: np.ndarray) -> LineTable:
        """The table of lines with distinct hashes ``place``."""
        levels, left = [], place
        while len(left):
            size = -(-max(64, SPREAD * len(left)) // 64) * 64
            spots = _spots(left, len(levels), size)
            alone = np.bincount(spots, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            left = left[~alone[spots]]
        table = cls(levels, mark, documents, keeper)
        order = np.argsort(table.places(place))
        table.mark, table.documents, table.keeper = mark[order], documents[order], keeper[order]
        return table

    def places(self, place: np.ndarray) -> np.ndarray:
        """Each line's place, or -1 for some of the lines that the table lacks."""
        found, left = np.full(len(place), -1), np.arange(len(place))
        for level, bits in enumerate(self.levels):
            spots = _spots(place[left], level, 64 * len(bits))
            word, bit = spots >> 6, (spots & 63).astype(np.uint64)
            here = (bits[word] >> bit & np.uint64(1)).astype(bool)
            lower = np.bitwise_count(bits[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[here]] = (self.before[level][word] + lower)[here]
            left = left[~here]
        return found

    def find(self, place: np.ndarray, mark: np.ndarray) -> np.ndarray:
        """Each line's place, or -1 if the table lacks it."""
        found = self.places(place)
        return np.where((found >= 0) & (self.mark[found] == mark), found, -1)

    def write(self, uri: str) -> None:
        data = io.BytesIO()
        np.savez(data, *self.levels, mark=self.mark, documents=self.documents, keeper=self.keeper)
        with new_file(uri) as out:
            out.write(data.getvalue())

    @classmethod
    def read(cls, uri: str) -> LineTable:
        with open_file(uri) as file, np.load(io.BytesIO(file.read())) as data:
            return cls([data[f"arr_{i}"] for i in range(len(data.files) - 3)], data["mark"], data["documents"], data["keeper"])


def drop_repeated_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", least_characters: int = 10,
                        shard_lines: int = 1_000_000) -> DataFrame:
    """Drop lines that an earlier document has too.

    Lines end at ``\\n`` and are equal if they differ only in outer ASCII white space or
    the case of A-Z. A line of at least ``least_characters`` characters that several
    documents hold stays, with its repeats, in the one with the smallest id alone.

    Returns a row for each row: doc_id, n_lines (before), n_dropped, text (the lines
    that stay) and most_documents (in how many rows its most frequent line occurs, null
    if it shares none). Null and empty texts are one empty line. Rows with the same id
    are one document; rows without an id stay whole and take no line from others. Texts
    of any length are read whole. Other columns are ignored.

    Each file holds about ``shard_lines`` lines. Lookups are dealt out in the order of
    files and documents, so that a task reads few files and a very frequent line is
    looked up in many tasks.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                ids, keys = [], []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text")):
                    own = {line_key(line, least_characters) for line in text.as_py().split("\n")} - {None}
                    ids += [doc_id] * len(own)
                    keys += own
                both = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array(ids, pa.int64()), "place": pa.array(both[:, 0]), "mark": pa.array(both[:, 1])})

    found = stage_table(texts.where("doc_id is not null").mapInArrow(lines, "doc_id long, place long, mark long"), "lines")
    repeated = found.groupBy("place", "mark").agg(F.count("*").alias("documents"), F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last"))
    # of two lines with the same place, which 64 bits make all but impossible, one is enough for the table
    repeated = stage_table(repeated.where("keeper < last").drop("last").dropDuplicates(["place"]), "repeated-lines")
    shards = max(1, -(-repeated.count() // shard_lines))
    shard = F.pmod(F.xxhash64("place"), F.lit(shards)).cast("int").alias("shard")
    folder = work_dir(spark, "line-tables")

    def build(table: pa.Table) -> pa.Table:
        place, mark, documents, keeper = (table[c].to_numpy() for c in ("place", "mark", "documents", "keeper"))
        LineTable.build(place.view(np.uint64), mark, documents, keeper).write(f"{folder}/{table['shard'][0].as_py()}.lines")
        return table.select(["shard"]).slice(0, 1)

    written = {r["shard"] for r in repeated.select("*", shard).groupBy("shard").applyInArrow(build, "shard int").collect()}

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, table = None, None
        for batch in batches:
            wanted = batch.column("shard").to_numpy()
            for part in np.split(np.arange(len(wanted)), np.flatnonzero(np.diff(wanted)) + 1):
                if not len(part) or wanted[part[0]] not in written:
                    continue
                if wanted[part[0]] != number:
                    number = wanted[part[0]]
                    table = LineTable.read(f"{folder}/{number}.lines")
                rows = batch.slice(part[0], len(part))
                ids, place, mark = (rows.column(c).to_numpy() for c in ("doc_id", "place", "mark"))
                at = table.find(place.view(np.uint64), mark)
                here = at >= 0
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array(ids[here]), "place": pa.array(place[here]), "documents": pa.array(table.documents[at[here]]),
                                                  "drop": pa.array(table.keeper[at[here]] != ids[here])})

    asked = found.select(shard, "doc_id", "place", "mark").repartitionByRange("shard", "doc_id").sortWithinPartitions("shard")
    hits = asked.mapInArrow(look_up, "doc_id long, place long, documents long, drop boolean")
    known = hits.groupBy("doc_id").agg(F.collect_set(F.when(F.col("drop"), F.col("place"))).alias("dropped"), F.max("documents").alias("most_documents"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                n_lines, n_dropped, kept = [], [], []
                for text, dropped in zip(part.column("text"), part.column("dropped").to_pylist()):
                    every = stay = text.as_py().split("\n")
                    if dropped:
                        gone = {place.to_bytes(8, "little", signed=True) for place in dropped}
                        stay = [line for line in every if (line_key(line, least_characters) or b"")[:8] not in gone]
                    n_lines.append(len(every))
                    n_dropped.append(len(every) - len(stay))
                    kept.append("\n".join(stay))
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64()),
                                                  "text": pa.array(kept, pa.string()), "most_documents": part.column("most_documents")})

    return texts.join(known, "doc_id", "left").mapInArrow(keep, "doc_id long, n_lines long, n_dropped long, text string, most_documents long")
