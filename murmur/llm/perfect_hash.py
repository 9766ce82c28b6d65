"""Minimal perfect hash over distinct 32-byte digests, built level by level.

Each level hashes the digests that are left into a bit array of twice their
number.  A digest that has its bit to itself is placed; the others go on to
the next level.  The rank of a digest's bit among all set bits is its slot,
so ``n`` digests fill slots 0 to n-1 with about four bits of index each.
"""

from __future__ import annotations

import numpy as np

_MIX = 0x9E3779B97F4A7C15


def _positions(words: np.ndarray, level: int, size: int) -> np.ndarray:
    h = words[:, level % 4] ^ np.uint64((level + 1) * _MIX % 2**64)
    h = (h ^ (h >> np.uint64(31))) * np.uint64(_MIX) + words[:, (level + 1) % 4]
    return ((h ^ (h >> np.uint64(29))) % np.uint64(size)).astype(np.int64)


def _words(digests: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(digests).view("<u8").reshape(-1, 4)


def assign_slots(digests: np.ndarray) -> tuple[list[int], bytes, np.ndarray]:
    """Index ``digests`` (n x 32 bytes, all different).

    Returns the level sizes, the packed bits of all levels, and the slot of each digest.
    """
    words, left = _words(digests), np.arange(len(digests))
    sizes, bits, places, base = [], [], np.zeros(len(digests), np.int64), 0
    while len(left):
        size = max(64, 2 * len(left))
        at = _positions(words[left], len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        fits = alone[at]
        places[left[fits]] = base + at[fits]
        sizes.append(size)
        bits.append(alone)
        base += size
        left = left[~fits]
    taken = np.concatenate(bits) if bits else np.zeros(0, bool)
    return sizes, np.packbits(taken).tobytes(), np.cumsum(taken)[places] - 1


def find_slots(sizes: list[int], packed: bytes, digests: np.ndarray) -> np.ndarray:
    """The slot each digest may hold, or -1. The caller compares the slot's full digest."""
    taken = np.unpackbits(np.frombuffer(packed, np.uint8), count=int(sum(sizes))).astype(bool)
    rank, words = np.cumsum(taken), _words(digests)
    found, left, base = np.full(len(digests), -1, np.int64), np.arange(len(digests)), 0
    for level, size in enumerate(sizes):
        at = base + _positions(words[left], level, int(size))
        hit = taken[at]
        found[left[hit]] = rank[at[hit]] - 1
        left = left[~hit]
        base += int(size)
    return found
