"""Words of whole Arrow text columns as numpy arrays of 64-bit hashes.

A word is a run of digits, letters a-z and characters from U+0080 on, after lower-casing
A-Z. Texts are handled as UTF-8 bytes in slices of bounded size, never word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; a longer single text forms a slice of its own. The arrays of a slice take
# many times that, and a worker process keeps much of the most that it ever held.
SLICE_BYTES = 500_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[48:58] = _IS_WORD[97:123] = _IS_WORD[128:] = True


@dataclass
class Words:
    """Words of consecutive texts: text i has words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.first) - 1

    def text_of(self) -> np.ndarray:
        """Index of each word's text."""
        return np.repeat(np.arange(self.texts), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, made longer when a text needs it."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 1)
            powers = []
            for base in (_BASE, _INVERSE):
                x = np.full(size, base, dtype=np.uint64)
                x[0] = 1
                powers.append(np.cumprod(x))
            if size > 4 * SLICE_BYTES:  # not kept: one very long text shouldn't hold memory
                return powers[0], powers[1]
            self.up, self.down = powers
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def _hash_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    data = _LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _IS_WORD[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    up, down = _POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(data * up[:-1], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(hashes, np.searchsorted(starts, offsets))


def slices(texts: pa.Array) -> Iterator[Words]:
    """Words of the column's texts in order, a slice at a time. A null text has no words."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        yield _hash_words(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def grams(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` consecutive words; the last n - 1 positions have none."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(count, dtype=np.uint64)
    for i in range(n):
        out *= np.uint64(_BASE)
        out += words[i : i + count]
    return mix(out)
