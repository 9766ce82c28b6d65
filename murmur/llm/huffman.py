"""Canonical Huffman codes of limited length for token ids, as array operations.

Codes follow from their lengths alone: ids sorted by (length, id) take
consecutive code values.  Texts start on byte boundaries.  Within a text the
bit offset of every 512th id is a checkpoint, and all stretches between
checkpoints are decoded side by side with one table lookup per id.
"""

from __future__ import annotations

import numpy as np

#: Ids between two bit-offset checkpoints.
CHECKPOINT = 512


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Optimal code lengths of at most ``limit`` bits for positive counts (package-merge)."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    if n > 1 << limit:
        raise ValueError(f"{n} ids do not fit codes of {limit} bits")
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.int64)
    merged, levels = leaves, [np.ones(n, bool)]
    for _ in range(limit - 1):
        even = len(merged) // 2 * 2
        both = np.concatenate([leaves, merged[:even:2] + merged[1:even:2]])
        by_weight = np.argsort(both, kind="stable")
        merged = both[by_weight]
        levels.append(by_weight < n)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for is_leaf in reversed(levels):
        chosen = int(is_leaf[:take].sum())
        lengths[:chosen] += 1
        take = 2 * (take - chosen)
    result = np.empty(n, np.int64)
    result[order] = lengths
    return result


class Codebook:
    """Encoding and decoding tables of one set of (id, code length)."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = np.asarray(ids)[order].astype(np.int64), np.asarray(lengths)[order].astype(np.int64)
        self.bits = int(lengths.max()) if len(ids) else 1
        room = np.left_shift(1, self.bits - lengths)
        codes = (np.cumsum(room) - room) >> (self.bits - lengths)
        top = int(ids.max()) + 1 if len(ids) else 0
        self.code, self.length = np.zeros(top, np.uint64), np.zeros(top, np.int64)
        self.code[ids], self.length[ids] = codes, lengths
        self.table_id = np.zeros(1 << self.bits, np.uint32)
        self.table_length = np.ones(1 << self.bits, np.int64)
        self.table_id[:room.sum()] = np.repeat(ids, room)
        self.table_length[:room.sum()] = np.repeat(lengths, room)

    def encode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode texts of ``counts`` ids each, which lie one after another in ``ids``.

        Returns all bytes, the first byte of each text (and the end), and the bit
        offset of every id within its text.
        """
        length = self.length[ids]
        upto = np.concatenate([[0], np.cumsum(length)])
        first = np.concatenate([[0], np.cumsum(counts)])
        text_bits = upto[first[1:]] - upto[first[:-1]]
        text_bytes = np.concatenate([[0], np.cumsum((text_bits + 7) // 8)])
        within = upto[:-1] - np.repeat(upto[first[:-1]], counts)
        at = within + np.repeat(text_bytes[:-1] * 8, counts)
        word = at >> 5
        value = self.code[ids] << (64 - length - (at & 31)).astype(np.uint64)
        size = int(text_bytes[-1]) // 4 + 2
        # The codes in a 32-bit word never overlap, so their sum is exact in a double.
        total = np.bincount(word, (value >> np.uint64(32)).astype(np.float64), size)
        total += np.bincount(word + 1, (value & np.uint64(0xFFFFFFFF)).astype(np.float64), size)
        return total.astype(np.uint64).astype(">u4").view(np.uint8), text_bytes, within

    def decode(self, data: bytes, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Decode stretches of ``counts`` ids that begin at bit offsets ``starts``."""
        raw = np.concatenate([np.frombuffer(data, np.uint8), np.zeros(8, np.uint8)]).astype(np.int64)
        window = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
        order = np.argsort(-counts, kind="stable")
        at, left = starts[order].astype(np.int64), counts[order]
        to = (np.cumsum(counts) - counts)[order]
        out, mask = np.empty(int(counts.sum()), np.uint32), (1 << self.bits) - 1
        for step in range(int(left[0]) if len(left) else 0):
            active = int(np.searchsorted(-left, -step, "left"))
            here = at[:active]
            key = (window[here >> 3] >> (32 - self.bits - (here & 7))) & mask
            out[to[:active] + step] = self.table_id[key]
            at[:active] = here + self.table_length[key]
        return out
