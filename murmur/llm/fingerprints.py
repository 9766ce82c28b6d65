"""Context-triggered piecewise hashing: fingerprints that survive local edits.

A rolling hash over seven bytes marks piece boundaries, so they depend on the
bytes around them and not on their place in the text.  Each piece becomes one
character of the signature.  The block size is the smallest power of two that
leaves at most 64 pieces; a fingerprint holds the signatures at this size and at
its next doublings, so that texts of different length can be compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

#: Pieces in a signature, at most.
PIECES = 64

#: Block sizes in a fingerprint, each twice the one before.
LEVELS = 5

#: Characters that two signatures must have in common in one run.
COMMON_RUN = 7

_ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
_RANDOM = np.random.default_rng(7)
_ROLLING = _RANDOM.integers(0, 2**32, (7, 256), dtype=np.uint32)
_LETTER = _RANDOM.integers(0, 2**63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _signature(letters: np.ndarray, ends: np.ndarray) -> str:
    """One character for each piece of ``letters``; pieces end at ``ends``."""
    starts = np.concatenate([[0], ends[:-1]])
    lengths = ends - starts
    power = np.cumprod(np.full(int(lengths.max()), _STEP))
    sums = np.add.reduceat(letters * power[np.arange(len(letters)) - np.repeat(starts, lengths)], starts)
    sums = (sums ^ (sums >> np.uint64(32))) * _STEP
    return _ALPHABET[(sums >> np.uint64(58)).astype(np.int64)].tobytes().decode()


def text_fingerprint(text: str | None) -> str:
    """``block size:signature:...`` with a signature for each level; null and empty texts have none."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    n = len(data)
    if not n:
        return "1" + ":" * LEVELS
    rolling = _ROLLING[0][data]
    for back in range(1, min(7, n)):
        rolling[back:] ^= _ROLLING[back][data[:-back]]

    def cuts(block: int, among: np.ndarray | None = None) -> np.ndarray:
        """Offsets after bytes whose rolling hash is a multiple of ``block``."""
        if among is None:
            return np.flatnonzero((rolling & np.uint32(block - 1)) == 0) + 1
        return among[(rolling[among - 1] & np.uint32(block - 1)) == 0]

    def pieces(at: np.ndarray) -> int:
        return len(at) + (not len(at) or at[-1] != n)

    block = 1 << max(0, (n // PIECES).bit_length() - 2)
    at = cuts(block)
    if pieces(at) <= PIECES:  # fewer boundaries than usual: look from the smallest size on
        block, at = 1, np.arange(1, n + 1)
    while pieces(at) > PIECES and block < 1 << 31:
        block *= 2
        at = cuts(block, at)
    if pieces(at) > PIECES:  # a long repetition that hits the same boundary each time
        at = at[:0]
    letters, signatures = _LETTER[data], []
    for level in range(LEVELS):
        at = cuts(min(block << level, 1 << 31), at) if level else at
        ends = at if len(at) and at[-1] == n else np.append(at, n)
        signatures.append(_signature(letters, ends))
    return f"{block}:{':'.join(signatures)}"


def _common_length(a: str, b: str) -> int:
    """Length of the longest common subsequence, by bit-parallel dynamic programming."""
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for c in b:
        hit = row & places.get(c, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


def fingerprint_likeness(a: str | None, b: str | None) -> float:
    """Likeness of two fingerprints from 0 to 1, by edit distance at a common block size.

    Equal fingerprints give 1.  Without a common block size, or without a run
    of common characters, the result is 0.  Null is like nothing.
    """
    if a is None or b is None:
        return 0.0
    if a == b:
        return 1.0
    sides = []
    for fingerprint in (a, b):
        block, *signatures = fingerprint.split(":")
        sides.append({int(block) << level: s for level, s in enumerate(signatures) if s})
    best = 0.0
    for block in sides[0].keys() & sides[1].keys():
        x, y = sides[0][block], sides[1][block]
        run = min(COMMON_RUN, len(x), len(y))
        seen = {x[i:i + run] for i in range(len(x) - run + 1)}
        if any(y[i:i + run] in seen for i in range(len(y) - run + 1)):
            distance = len(x) + len(y) - 2 * _common_length(x, y)
            best = max(best, 1 - distance / (len(x) + len(y)))
    return best


@F.pandas_udf(StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """Fingerprint of each whole text; equal texts have equal fingerprints."""
    return texts.map(text_fingerprint, na_action=None)


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Likeness of fingerprints, row by row."""
    return pd.Series([fingerprint_likeness(x, y) for x, y in zip(a, b)], dtype=float)
