"""Byte-pair encoding of whole texts with an index of where each pair occurs.

A chunk of texts is cut into words, and the distinct pieces of its new words are
laid out as one sequence of symbols. The index maps each pair that the
vocabulary can merge to all its positions. Pairs are merged in ascending rank,
each at all its positions at once; only the pairs beside a merge change, and go
into the lists of their own ranks.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.tokenizing import NOT_WHITE, WORD_PATTERN, byte_letters, encodes_by_word

#: White space as the tokenizers see it.
_WHITE = regex.compile(r"\s+")

#: Latin letters that stay as they are when composed, then marks that form one piece.
_SIMPLE = re.compile(r"([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([!-&(-/:;=-@\[-`{-~]*)").fullmatch


class PairEncoder:
    """Encodes and decodes with a vocabulary that marks word ends."""

    def __init__(self, tokenizer_file: str, cache_words: int = 600_000):
        with open(tokenizer_file, encoding="utf-8") as f:
            definition = json.load(f)
        if not encodes_by_word(definition) or definition.get("decoder") or definition.get("post_processor"):
            raise ValueError(f"{tokenizer_file} does not encode word by word")
        model = definition["model"]
        vocabulary = model["vocab"]
        self._end = model["end_of_word_suffix"]
        self._special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self._cut_special = re.compile("(" + "|".join(map(re.escape, self._special)) + ")").split if self._special else lambda w: [w]
        self._pieces = regex.compile(WORD_PATTERN).findall
        self.tokens = [""] * (1 + max([*vocabulary.values(), *self._special.values()]))
        for token, i in [*vocabulary.items(), *self._special.items()]:
            self.tokens[i] = token
        letters = byte_letters()
        self._inner = np.array([vocabulary[c] for c in letters], np.int32)
        self._last = np.array([vocabulary[c + self._end] for c in letters], np.int32)
        self._size = len(vocabulary)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left, right = (np.array([vocabulary[p[k]] for p in pairs], np.int64) for k in (0, 1))
        self._merged = np.array([vocabulary["".join(p)] for p in pairs], np.int32)
        self._left, self._right = left.astype(np.int32), right.astype(np.int32)
        keys = left * self._size + right
        self._rank = np.argsort(keys)
        self._keys = np.append(keys[self._rank], -1)
        self._rank = np.append(self._rank, 0)
        self._ids: dict[str, bytes] = {}
        self._cache_words = cache_words

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or -1 where the vocabulary has no merge."""
        key = left.astype(np.int64) * self._size + right
        at = np.searchsorted(self._keys[:-1], key)
        return np.where(self._keys[at] == key, self._rank[at], -1)

    def merge(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces (non-empty, normalised), and where each piece's end."""
        data = [p.encode() for p in pieces]
        ends = np.cumsum([len(d) for d in data]) - 1
        raw = np.frombuffer(b"".join(data), np.uint8)
        symbol = self._inner[raw]
        symbol[ends] = self._last[raw[ends]]
        n = len(symbol)
        after, before = np.arange(1, n + 1, dtype=np.int32), np.arange(-1, n - 1, dtype=np.int32)
        after[ends] = -1
        before[0] = -1
        before[ends[:-1] + 1] = -1
        merging = np.zeros(n, bool)
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def index(at: np.ndarray) -> None:
            """Add the pairs that begin at these positions to the lists of their ranks."""
            rank = self._ranks(symbol[at], symbol[after[at]])
            known = rank >= 0
            at, rank = at[known], rank[known]
            if not len(at):
                return
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
            for r, start, end in zip(rank[np.append(0, cuts)].tolist(), [0, *cuts.tolist()], [*cuts.tolist(), len(at)]):
                if r not in places:
                    places[r] = []
                    heapq.heappush(active, r)
                places[r].append(at[start:end])

        index(np.flatnonzero(after >= 0).astype(np.int32))
        while active:
            rank = heapq.heappop(active)
            found = places.pop(rank)
            at = found[0] if len(found) == 1 else np.concatenate(found)
            left, right = self._left[rank], self._right[rank]
            next_at = after[at]
            at = at[(symbol[at] == left) & (next_at >= 0) & (symbol[next_at] == right)]
            if left == right and len(at) > 1:  # of overlapping pairs the leftmost goes first
                at, chosen, last = np.unique(at), [], -1
                for a in at.tolist():
                    if a != last:
                        chosen.append(a)
                        last = int(after[a])
                at = np.array(chosen, np.int32)
            if not len(at):
                continue
            gone = after[at]
            symbol[at], symbol[gone] = self._merged[rank], -1
            beyond = after[gone]
            after[at] = beyond
            linked = beyond >= 0
            before[beyond[linked]] = at[linked]
            # a neighbour that merged as well begins its new pair itself
            merging[at] = True
            previous = before[at]
            previous = previous[previous >= 0]
            index(np.concatenate([previous[~merging[previous]], at[linked]]))
            merging[at] = False
        kept = symbol >= 0
        return symbol[kept], np.cumsum(kept)[ends]

    def _normalised(self, part: str) -> str:
        """Composed and lower-cased letter by letter."""
        part = unicodedata.normalize("NFC", part)
        return part.lower() if "Σ" not in part else part.replace("Σ", "σ").lower()

    def _learn(self, words: set[str]) -> None:
        """Encode words not met before. A piece is a word of its own, and is kept as one."""
        known = self._ids
        cut: dict[str, tuple[str | int, ...]] = {}
        new = set()
        for word in words:
            if simple := _SIMPLE(word):
                name, mark = simple.groups()
                parts = (name.lower(), mark) if mark else (name.lower(),)
            else:
                parts = tuple(self._parts(word))
            if parts != (word,):
                cut[word] = parts
            new.update(parts)
        names = [p for p in new if isinstance(p, str) and p not in known]
        if names:
            symbols, ends = self.merge(names)
            data, start = symbols.astype("<u4").tobytes(), 0
            for name, end in zip(names, (4 * ends).tolist()):
                known[name] = data[start:end]
                start = end
        for word, parts in cut.items():
            known[word] = b"".join([known[p] if isinstance(p, str) else p.to_bytes(4, "little") for p in parts])

    def _parts(self, word: str) -> Iterator[str | int]:
        """The pieces of a word, and the ids of special tokens in it."""
        for part in self._cut_special(word) if "<" in word else (word,):
            if part in self._special:
                yield self._special[part]
            elif part:
                yield from self._pieces(self._normalised(part))

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text, 32 bits each, little-endian."""
        split = [() if not t else [w for w in _WHITE.split(t) if w] if any(c in t for c in NOT_WHITE) else t.split() for t in texts]
        words = {*()}.union(*split)
        if len(self._ids) + len(words) > self._cache_words:
            self._ids.clear()
        self._learn(words.difference(self._ids))
        for s in split:
            yield b"".join(map(self._ids.__getitem__, s))

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids with a blank between them; such vocabularies have no other decoder."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_encoders: dict[str, PairEncoder] = {}


def encode_documents(docs: DataFrame, tokenizer_file: str, *, id_col: str = "doc_id", text_col: str = "text",
                     with_ids: bool = False) -> DataFrame:
    """Encode every whole text, decode the ids again, and describe both.

    Returns a row for each row: doc_id, n_tokens, ids_sha256 (of the ids as
    little-endian unsigned 32-bit integers), decoded_sha256 (of the decoded text
    in UTF-8), and with ``with_ids`` the ids themselves. Null texts count as
    empty and have no ids. Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_file not in _encoders:
            _encoders[tokenizer_file] = PairEncoder(tokenizer_file)
        for batch in batches:
            ids, counts, decoded, kept = [], [], [], []
            encoder = _encoders[tokenizer_file]
            for data in encoder.encode(batch.column(1).to_pylist()):
                counts.append(len(data) // 4)
                ids.append(hashlib.sha256(data).hexdigest())
                decoded.append(hashlib.sha256(encoder.decode(data).encode()).hexdigest())
                if with_ids:
                    kept.append(np.frombuffer(data, "<u4").astype(np.int32))
            columns = {"doc_id": batch.column(0), "n_tokens": pa.array(counts, pa.int64()),
                       "ids_sha256": pa.array(ids, pa.string()), "decoded_sha256": pa.array(decoded, pa.string())}
            if with_ids:
                columns["ids"] = pa.array(kept, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(encode, f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string"
                            + ", ids array<int>" * with_ids)
