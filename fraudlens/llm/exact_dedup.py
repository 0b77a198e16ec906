"""Exact duplicates by polynomial fingerprints, confirmed on the texts themselves.

A text is read as the digits of a number modulo two primes. The fingerprint of
two joined pieces follows from theirs: shift the left one by the right one's
length and add. So a text of any length is hashed piece by piece, in any order
of joining. Texts whose fingerprints agree are then compared, piece by piece.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.session import stage_table

#: Deleted before texts are compared.
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"

PIECE_BYTES = 1 << 16
PRIMES = (2_147_483_647, 2_147_483_629)
BASES = (1_103_515_245, 1_299_709_573)


def _powers(base: int, prime: int) -> np.ndarray:
    out = np.ones(PIECE_BYTES, np.uint64)
    for i in range(1, PIECE_BYTES):
        out[i] = int(out[i - 1]) * base % prime
    return out[::-1].copy()


#: Powers of each base, highest first. A piece's sum stays below 2 ** 55.
_POWERS = [_powers(b, p) for b, p in zip(BASES, PRIMES)]


class Fingerprint(NamedTuple):
    """The number of bytes and their value modulo each prime."""

    length: int = 0
    first: int = 0
    second: int = 0

    @staticmethod
    def of(piece: bytes) -> Fingerprint:
        """The fingerprint of at most ``PIECE_BYTES`` bytes."""
        digits = np.frombuffer(piece, np.uint8).astype(np.uint64)
        n = len(digits)
        return Fingerprint(n, *(int(digits @ powers[PIECE_BYTES - n:]) % p for powers, p in zip(_POWERS, PRIMES)))

    def then(self, right: Fingerprint) -> Fingerprint:
        """The fingerprint of this text followed by another."""
        return Fingerprint(self.length + right.length, *(
            (mine * pow(base, right.length, p) + other) % p
            for mine, other, base, p in zip(self[1:], right[1:], BASES, PRIMES)))

    @property
    def value(self) -> int:
        return self.first << 31 | self.second


def pieces(text: bytes) -> list[bytes]:
    return [text[i:i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]


def fingerprint(text: bytes) -> Fingerprint:
    return reduce(Fingerprint.then, map(Fingerprint.of, pieces(text)), Fingerprint())


def normalised(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass").translate(None, WHITE_SPACE)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Length, fingerprint and digest of each row's text."""
    for batch in batches:
        texts = batch.column("text").to_pylist()
        plain = [normalised(t) for t in texts]
        marks = [fingerprint(t) for t in plain]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(t or "") for t in texts], pa.int64()),
             pa.array([m.length for m in marks], pa.int64()), pa.array([m.value for m in marks], pa.int64()),
             pa.array([hashlib.sha256(t).hexdigest() for t in plain], pa.string())],
            names=["doc_id", "n_chars", "n_bytes", "fingerprint", "text_sha256"])


def _distinct_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of each batch without those equal to an earlier one of the batch."""
    for batch in batches:
        first: dict[Fingerprint, bytes] = {}
        rows = []
        for text in map(normalised, batch.column("text").to_pylist()):
            mark = fingerprint(text)
            if first.setdefault(mark, text) is text or first[mark] != text:
                rows.append((mark.length, mark.value, text))
        columns = list(zip(*rows)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.binary())],
            names=["n_bytes", "fingerprint", "plain"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each piece of each text."""
    for batch in batches:
        for length, mark, text in zip(*(c.to_pylist() for c in batch.columns)):
            cut = pieces(text)
            yield pa.RecordBatch.from_arrays(
                [pa.array([length] * len(cut), pa.int64()), pa.array([mark] * len(cut), pa.int64()),
                 pa.array(range(len(cut)), pa.int64()), pa.array(cut, pa.binary())],
                names=["n_bytes", "fingerprint", "piece", "content"])


def unequal_fingerprints(texts: DataFrame, shared: DataFrame) -> DataFrame:
    """Those of the ``shared`` fingerprints that different texts have.

    Every piece must have one content only. Its smallest and largest are found
    in each task before rows are exchanged, so thousands of copies cost no more
    than one for each task.
    """
    key = ["n_bytes", "fingerprint"]
    candidates = texts.mapInArrow(_distinct_texts, "n_bytes long, fingerprint long, plain binary")
    return differing(candidates.join(shared, key, "left_semi").select(*key, "plain"))


def differing(texts: DataFrame) -> DataFrame:
    """The fingerprints that have more than one text, compared piece by piece."""
    key = ["n_bytes", "fingerprint"]
    cut = texts.mapInArrow(_cut, "n_bytes long, fingerprint long, piece long, content binary")
    return (cut.groupBy(*key, "piece").agg(F.min("content").alias("low"), F.max("content").alias("high"))
            .where("low <> high").select(*key).distinct())


def find_copies(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts that are equal without ASCII white space, and name the row that stays.

    Returns a row for each row: doc_id, keep_id, group_size, kept and text_sha256
    of the normalised text. The longest original text stays (in code points), of
    equally long ones the smallest id. Null texts count as empty, and all empty
    texts are equal. A null id stays only where no other row could. Repeated rows
    are copies of each other; as they share an id, ``kept`` is true for all of
    them if that id stays. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    described = stage_table(texts.mapInArrow(
        _describe, f"doc_id {id_type}, n_chars long, n_bytes long, fingerprint long, text_sha256 string"), "fingerprints")
    key = ["n_bytes", "fingerprint"]
    shared = described.groupBy(*key).count().where("count > 1").select(*key)
    unequal = stage_table(unequal_fingerprints(texts.select("text"), shared), "unequal-fingerprints")
    # texts that only share a fingerprint are told apart by their digest
    marked = described.join(unequal.withColumn("unequal", F.lit(True)), key, "left").withColumn(
        "apart", F.when(F.col("unequal"), F.col("text_sha256")).otherwise("")).drop("unequal")
    groups = stage_table(marked.groupBy(*key, "apart").agg(
        F.count("*").alias("group_size"),
        F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id")).getField("doc_id").alias("keep_id")), "copy-groups")
    return marked.join(groups, [*key, "apart"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
