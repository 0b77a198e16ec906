"""Token ids of whole texts from a tokenizer file of the tokenizers library.

A tokenizer that lower-cases, drops white space and marks word ends encodes each
word on its own, so every distinct word goes through the library once and its
ids are reused. Any other tokenizer encodes each text as a whole.
"""

from __future__ import annotations

import json
import re

import numpy as np

#: The normaliser and the split pattern of tokenizers that encode word by word.
WORD_NORMALIZER = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}, {"type": "Lowercase"}]}
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

#: Characters at which str.split() cuts though the tokenizers see no white space.
NOT_WHITE = "\x1c\x1d\x1e\x1f"

#: Latin letters whose lower-case form is one letter and already composed.
_LATIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-įı-ɏ]+").fullmatch


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies use for each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in set(printable))
    letters = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
    return [letters[b] for b in range(256)]


def encodes_by_word(definition: dict) -> bool:
    """Whether a tokenizer file encodes each word apart from its neighbours."""
    splits = (definition.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
    return (definition.get("normalizer") == WORD_NORMALIZER and len(splits) == 2
            and splits[0].get("pattern") == {"Regex": WORD_PATTERN} and splits[0].get("invert") is True
            and splits[1].get("type") == "ByteLevel" and not splits[1].get("use_regex")
            and not splits[1].get("add_prefix_space")
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"]
                        for t in definition["added_tokens"]))


class TextEncoder:
    """Encodes texts to little-endian ids; remembers up to ``cache_words`` words."""

    def __init__(self, tokenizer_file: str, cache_words: int = 1_000_000):
        from tokenizers import Tokenizer

        with open(tokenizer_file, encoding="utf-8") as f:
            source = f.read()
        definition = json.loads(source)
        self._library = Tokenizer.from_str(source)
        self._library.no_truncation()
        self._library.no_padding()
        self.dtype = np.dtype("<u2" if self._library.get_vocab_size() < 1 << 16 else "<u4")
        self.bits = int(self._library.get_vocab_size()).bit_length()
        self._by_word = encodes_by_word(definition)
        self._letters = dict(enumerate(byte_letters()))
        self._words: dict[str, bytes] = {}
        self._cache_words = cache_words

    def encode(self, text: str | None) -> bytes:
        """The ids of a text, in ``dtype``; null counts as empty."""
        if not text:
            return b""
        if not self._by_word or any(c in text for c in NOT_WHITE):
            return self._whole(text)
        words, known = text.split(), self._words
        for word in {*words}.difference(known):
            known[word] = self._word(word)
        ids = b"".join(map(known.__getitem__, words))
        if len(known) > self._cache_words:
            known.clear()
        return ids

    def _whole(self, text: str) -> bytes:
        return np.array(self._library.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def _word(self, word: str) -> bytes:
        if not _LATIN_WORD(word):
            # a single mark after a letter is a token of its own
            if len(word) > 1 and word[-1] in ".,;:!?" and _LATIN_WORD(word[-2]):
                return self._known(word[:-1]) + self._known(word[-1])
            return self._whole(word)
        lower = word.lower()
        if lower != word:
            return self._known(lower)
        if not word.isascii():
            lower = lower.encode().decode("latin-1").translate(self._letters)
        return np.array([t.id for t in self._library.model.tokenize(lower)], self.dtype).tobytes()

    def _known(self, word: str) -> bytes:
        ids = self._words.get(word)
        if ids is None:
            ids = self._words[word] = self._word(word)
        return ids


_encoders: dict[str, TextEncoder] = {}


def shared_encoder(tokenizer_file: str) -> TextEncoder:
    """One encoder for each Python worker, so that its words serve all its tasks."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = TextEncoder(tokenizer_file)
    return _encoders[tokenizer_file]
