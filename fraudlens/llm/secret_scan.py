"""Secrets in whole texts: a keyword automaton, then anchored patterns, then checksums.

One Aho-Corasick pass finds every keyword that can begin a secret. The pattern
of a kind is tried only where one of its keywords stands. Some services end
their tokens with a checksum of the rest; such a token counts only if it is
right. Long runs of hexadecimal digits have no keyword and are searched for
directly.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Span(NamedTuple):
    """A secret's kind and place, in code points; the end is exclusive."""

    kind: str
    start: int
    end: int

    def __str__(self) -> str:
        return f"{self.kind}:{self.start}:{self.end}"


#: Kinds by pattern alone, in the order in which spans with one start are listed.
PLAIN_KINDS = ("assign", "access", "hex")
#: Kinds whose tokens carry a checksum.
CHECKED_KINDS = ("github", "npm")

_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_CHECKED = re.compile(r"[A-Za-z0-9]{36}(?![A-Za-z0-9])")
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

KEYWORDS = {
    **dict.fromkeys(("password", "passwd", "secret", "token", "apikey", "api_key"), "assign"),
    "akia": "access",
    **dict.fromkeys(("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), "github"),
    "npm_": "npm",
}


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


_keywords: list[ahocorasick.Automaton] = []


def checksum(body: str) -> str:
    """CRC-32 of a token's body in six digits to the base 62."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _DIGITS[digit] + digits
    return digits


def find_secrets(text: str | None) -> list[Span]:
    """All secrets of a text, by start and then kind. Null has none.

    Of one kind, matches are taken from the left and don't overlap; one that is
    too short still covers its characters. Assigned values need 8 characters,
    access keys 16, hexadecimal runs 32.
    """
    if not text:
        return []
    if not _keywords:
        _keywords.append(_automaton())
    spans = [Span("hex", *m.span()) for m in _HEX.finditer(text)]
    # the one letter that lower-casing makes longer would shift what follows
    hits = sorted((end + 1 - length, kind) for end, (kind, length) in _keywords[0].iter(text.replace("İ", "i").lower()))
    free = {"assign": 0, "access": 0}
    for start, kind in hits:
        if kind in CHECKED_KINDS:
            token = _CHECKED.match(text, start + 4)
            if token and text[start:start + 4].islower() and checksum(token[0][:30]) == token[0][30:]:
                spans.append(Span(kind, start, token.end()))
        elif start >= free[kind] and (match := (_ASSIGN if kind == "assign" else _ACCESS).match(text, start)):
            free[kind] = match.end()
            if len(match[1]) >= 8 if kind == "assign" else match.end() - start >= 16:
                spans.append(Span(kind, start, match.end()))
    order = {k: i for i, k in enumerate(PLAIN_KINDS + CHECKED_KINDS)}
    return sorted(spans, key=lambda s: (s.start, order[s.kind]))


def scan_secrets(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the secrets of every text.

    Returns a row for each row: doc_id, n_assign, n_access, n_hex, base_sha256 (of
    the spans of these three kinds as kind:start:end, joined by commas) and spans
    (all kinds, joined alike). Null and empty texts have none. Other columns are
    ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_secrets(t) for t in batch.column(1).to_pylist()]
            plain = [[s for s in spans if s.kind in PLAIN_KINDS] for spans in found]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0),
                **{f"n_{kind}": pa.array([sum(s.kind == kind for s in spans) for spans in plain], pa.int64()) for kind in PLAIN_KINDS},
                "base_sha256": pa.array([hashlib.sha256(",".join(map(str, spans)).encode()).hexdigest() for spans in plain], pa.string()),
                "spans": pa.array([",".join(map(str, spans)) for spans in found], pa.string())})

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(scan, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_assign long, n_access long, "
                                  "n_hex long, base_sha256 string, spans string")
