"""Hashes of the words of many texts at once.

Words are runs of anything but ASCII white space, with A-Z in lower case. They
are hashed straight from the bytes of an Arrow column: a running sum of byte
values times powers of an odd base gives every word's hash as a difference of
two places, so no Python object is made for a word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at once. Longer words get a digest instead.
_SPAN = 1 << 17
_BASE = 0x9E37_79B9_7F4A_7C15 | 5

_random = np.random.default_rng(2_024)
_VALUES = _random.integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_VALUES[ord("A"):ord("Z") + 1] = _VALUES[ord("a"):ord("z") + 1]
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True


def _powers(base: int) -> np.ndarray:
    factors = np.full(_SPAN + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8_FEB8_6659_FD93)
    x = (x ^ x >> np.uint64(29)) * np.uint64(0xD6E8_FEB8_6659_FD93)
    return x ^ x >> np.uint64(32)


def slices(batch: pa.RecordBatch, column: str, rows: int = 1000, size: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """A batch in slices of at most ``rows`` rows and about ``size`` bytes of text; a longer text is alone."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy()
    ends = np.cumsum(lengths, dtype=np.int64)
    start = 0
    while start < len(batch):
        before = ends[start] - lengths[start]
        stop = min(start + rows, max(start + 1, int(np.searchsorted(ends, before + size, side="right"))))
        yield batch.slice(start, stop - start)
        start = stop


def word_hashes(texts: pa.Array, gaps: np.ndarray = _WHITE) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of each word, and for each text (and the end) its first word's place.

    Null texts have no words. ``gaps`` tells of each byte value whether it stands between words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]] if bounds[-1] > bounds[0] else np.empty(0, np.uint8)
    bounds = bounds - bounds[0]
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    white = gaps[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= white[:-1]
    after[:-1] |= white[1:]
    starts, ends = np.flatnonzero(~white & before), np.flatnonzero(~white & after) + 1
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = int(np.searchsorted(ends, starts[i] + _SPAN, side="right"))
        if j <= i:
            word = data[starts[i]:ends[i]].tobytes().lower()
            hashes[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest())
            i += 1
            continue
        first, last = starts[i], ends[j - 1]
        sums = np.zeros(last - first + 1, np.uint64)
        np.cumsum(_VALUES[data[first:last]] * _UP[:last - first], out=sums[1:])
        a, b = starts[i:j] - first, ends[i:j] - first
        hashes[i:j] = (sums[b] - sums[a]) * _DOWN[a]
        i = j
    return mixed(hashes), np.searchsorted(starts, bounds)
