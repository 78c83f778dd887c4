"""Multisets of word shingles, their weighted MinHash signatures and their overlap."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidelake.llm.words import Words, grams, mix, slices

SHINGLE = 5
# Bytes of text in pairs that are compared at once.
PAIR_BYTES = 2_000_000
_STEP = np.uint64(0xD1342543DE82EF95)


def shingles_of(part: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every run of five words; a text of fewer words is one shingle itself."""
    text_of = part.text_of()
    hashes = grams(part.hashes, SHINGLE)
    whole = text_of[: len(hashes)] == text_of[SHINGLE - 1 :]
    owners, found = [text_of[: len(hashes)][whole]], [hashes[whole]]
    sizes = np.diff(part.first)
    for n in range(1, SHINGLE):
        short = np.flatnonzero(sizes == n)
        if len(short):
            owners.append(short)
            value = np.full(len(short), n, dtype=np.uint64)
            for i in range(n):
                value = mix(value * _STEP + part.hashes[part.first[short] + i])
            found.append(value)
    return np.concatenate(owners), np.concatenate(found)


def multiset(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, hash and count of every different shingle of each text."""
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    fresh = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])]) if len(owner) else np.zeros(0, np.int64)
    return owner[fresh], hashes[fresh], np.diff(np.r_[fresh, len(owner)])


def bag_minhash(owner: np.ndarray, hashes: np.ndarray, counts: np.ndarray, texts: int, slots: int) -> np.ndarray:
    """Weighted MinHash signatures (texts x slots) of multisets, by BagMinHash.

    Counts are discretised into the unit cells 0, 1, 2, ... Every element has an independent
    Poisson process of points on each of the blocks [0, 1), [1, 2), [2, 4), [4, 8), ... of
    cells, with a rate in proportion to the block's width. A point falls into one cell of its
    block, found by halving, and counts if the cell lies below the element's count. It also
    falls into one slot, which keeps its earliest point. Two multisets agree in a slot with a
    probability equal to their weighted Jaccard similarity.

    Points are drawn in order of time and only until every slot of a text is filled. A text
    without shingles has infinite values.
    """
    best = np.full((texts, slots), np.inf)
    total = np.bincount(owner, counts, texts)
    until = slots * (np.log(slots) + 2) / np.maximum(total, 1)
    open_ = total > 0
    while open_.any():
        mine = open_[owner]
        _draw(owner[mine], hashes[mine], counts[mine], until, best)
        open_ &= np.isinf(best).any(axis=1)
        until[open_] *= 2
    return best


def _draw(owner: np.ndarray, hashes: np.ndarray, counts: np.ndarray, until: np.ndarray, best: np.ndarray) -> None:
    flat, slots = best.reshape(-1), best.shape[1]
    start, width = 0, 1
    while len(owner):
        time = np.zeros(len(owner))
        who, seed, count = owner, mix(hashes + np.uint64(start * int(_STEP) % 2**64)), counts
        while len(who):
            seed = seed + _STEP
            draw = mix(seed)
            time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / width
            kept = time <= until[who]
            who, seed, count, time, draw = who[kept], seed[kept], count[kept], time[kept], draw[kept]
            more = mix(draw ^ np.uint64(0x5851F42D4C957F2D))
            slot = ((more >> np.uint64(32)) * np.uint64(slots)) >> np.uint64(32)
            inside = start + (more & np.uint64(width - 1)).astype(np.int64) < count
            np.minimum.at(flat, (who * slots + slot.astype(np.int64))[inside], time[inside])
        start, width = start + width, width if start == 0 else 2 * width
        left = counts > start
        owner, hashes, counts = owner[left], hashes[left], counts[left]


def in_runs(compare: Callable[[list[pa.Array]], np.ndarray], left: pa.Array, right: pa.Array, size: int) -> np.ndarray:
    """What ``compare`` returns for each pair of texts, taking runs of about ``size`` bytes of text, which bounds the memory."""
    sides = [pc.fill_null(side.cast(pa.large_string()), "") for side in (left, right)]
    upto = np.cumsum(pc.add(*map(pc.binary_length, sides)).to_numpy())
    cuts = np.flatnonzero(np.diff(upto // size)) + 1
    runs = zip([0, *cuts.tolist()], [*cuts.tolist(), len(left)])
    return np.concatenate([compare([side[at:to] for side in sides]) for at, to in runs])


def similarity(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the shingles of each pair of texts; 0 where neither has a word."""
    return in_runs(_similarity, left, right, PAIR_BYTES)


def _similarity(sides: list[pa.Array]) -> np.ndarray:
    """A text that occurs in several pairs is cut into shingles once."""
    n = len(sides[0])
    coded = pa.concat_arrays(sides).dictionary_encode()
    a, b = np.split(coded.indices.to_numpy(), [n])
    texts, found = 0, [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for part in slices(coded.dictionary):
        owner, hashes, counts = multiset(*shingles_of(part))
        found.append((owner + texts, hashes, counts))
        texts += part.texts
    owner, hashes, counts = (np.concatenate(x) for x in zip(*found))
    first = np.searchsorted(owner, np.arange(texts + 1))
    total = np.bincount(owner, counts, texts)
    known, shingle = np.unique(hashes, return_inverse=True)

    shared = np.zeros(n)
    here = np.zeros(len(known), dtype=np.int64)  # counts of the left text's shingles
    order = np.argsort(a, kind="stable")
    for mine in np.split(order, np.flatnonzero(np.diff(a[order])) + 1) if n else []:
        own = slice(first[a[mine[0]]], first[a[mine[0]] + 1])
        here[shingle[own]] = counts[own]
        start, size = first[b[mine]], first[b[mine] + 1] - first[b[mine]]
        at = np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)
        shared[mine] = np.bincount(np.repeat(np.arange(len(mine)), size), np.minimum(here[shingle[at]], counts[at]), len(mine))
        here[shingle[own]] = 0
    return shared / np.maximum(total[a] + total[b] - shared, 1)


def elements(texts: pa.Array) -> pa.Array:
    """Each text's multiset of shingles as a set: the second, third ... copy of a shingle is an element of its own."""
    found, ends = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
    for part in slices(texts):
        owner, hashes, counts = multiset(*shingles_of(part))
        copy = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        found.append(mix(np.repeat(hashes, counts) + copy.astype(np.uint64) * _STEP).view(np.int64))
        ends.append(ends[-1][-1] + np.cumsum(np.bincount(owner, counts, part.texts).astype(np.int64)))
    return pa.ListArray.from_arrays(pa.array(np.concatenate(ends), pa.int32()), np.concatenate(found))


def signatures(texts: pa.Array, slots: int) -> np.ndarray:
    """BagMinHash signatures of whole texts, as 64-bit integers. A null text has no shingles."""
    found = []
    for part in slices(texts):
        found.append(bag_minhash(*multiset(*shingles_of(part)), part.texts, slots))
    return np.concatenate(found).view(np.int64) if found else np.zeros((0, slots), np.int64)
