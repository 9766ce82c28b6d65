"""Sets of five-word shingles of whole texts, as 64-bit hashes computed with arrays."""

from __future__ import annotations

import numpy as np

#: Words in a shingle.
WORDS = 5

#: ASCII white space separates words: space and 0x09 to 0x0D.
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE = np.random.default_rng(2024).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)

#: Letters hashed at once, unless a single word has more; each takes 32 bytes meanwhile.
_LETTERS = 1 << 18


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly; different seeds give unrelated results."""
    h = values ^ np.uint64((seed + 1) * 0xD1B54A32D192ED03 % 2**64)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased, and each text's first word (and the end)."""
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = _LOWER[np.frombuffer(b" ".join(encoded) + b" ", np.uint8)]
    begins = np.cumsum([0, *(len(e) + 1 for e in encoded)])
    inside = ~_SPACE[data]
    change = np.flatnonzero(np.diff(inside, prepend=False))
    starts, lengths = change[::2], change[1::2] - change[::2]
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(begins), np.int64)
    data = data[inside]
    ends = np.cumsum(lengths)
    power = np.cumprod(np.full(int(lengths.max()), _STEP))
    hashes = np.empty(len(ends), np.uint64)
    edges = [0, *(np.flatnonzero(np.diff(ends // _LETTERS)) + 1).tolist(), len(ends)]
    for a, b in zip(edges, edges[1:]):
        begin = ends[a] - lengths[a]
        first = ends[a:b] - lengths[a:b] - begin
        letters = _BYTE[data[begin:ends[b - 1]]]
        letters *= power[np.arange(len(letters)) - np.repeat(first, lengths[a:b])]
        hashes[a:b] = np.add.reduceat(letters, first)
    return mix(hashes), np.searchsorted(starts, begins)


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """Each text's distinct shingles, sorted.

    A text with fewer than five words has its whole word sequence as its only
    shingle; a text without words has none.
    """
    words, first = word_hashes(texts)
    padded = np.concatenate([words, np.zeros(WORDS, np.uint64)])
    rolled = np.zeros(len(words), np.uint64)
    for k in range(WORDS):
        rolled = rolled * _STEP + padded[k:k + len(words)]
    rolled = mix(rolled)
    sets = []
    for a, b in zip(first.tolist(), first[1:].tolist()):
        if b - a >= WORDS:
            sets.append(np.unique(rolled[a:b - WORDS + 1]))
        elif b > a:
            value = np.array([b - a], np.uint64)
            for word in words[a:b]:
                value = value * _STEP + word
            sets.append(mix(value, 1))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
