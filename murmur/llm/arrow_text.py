"""Texts as Arrow batches inside tasks: bounded slices, words, worker-wide caches."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once in a task; a longer text is handled alone.
SLICE_BYTES = 8 << 20


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of ``column``."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // size
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def worker_cache(name: str, make: Callable[[], object]) -> object:
    """An object that the Python worker keeps from one task to the next."""
    store = sys.modules.setdefault("murmur_worker_cache", types.ModuleType("murmur_worker_cache"))
    if not hasattr(store, name):
        setattr(store, name, make())
    return getattr(store, name)


class RecentWords:
    """A bounded map from words to encoded bytes that keeps the words in use.

    When the younger half is full it becomes the older half; words found in the
    older half move back to the younger one.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], half: int = 400_000):
        self.encode, self.half, self.young, self.old = encode, half, {}, {}

    def __call__(self, words: list[str]) -> list[bytes]:
        young = self.young
        missing = [w for w in words if w not in young]
        young.update(zip(missing, map(self.old.get, missing)))
        new = [w for w in dict.fromkeys(missing) if young[w] is None]
        for start in range(0, len(new), 5000):
            part = new[start:start + 5000]
            young.update(zip(part, self.encode(part)))
        found = [*map(young.get, words)]
        if len(young) > self.half:
            self.young, self.old = {}, young
        return found


def gather(codes: list[bytes], index: np.ndarray, item: str) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``codes[i]`` for each ``i`` in ``index``; also return each length in items."""
    width = np.dtype(item).itemsize
    lengths = np.fromiter(map(len, codes), np.int64, len(codes)) // width
    flat, starts = np.frombuffer(b"".join(codes), item), np.cumsum(lengths) - lengths
    taken = lengths[index]
    shift = starts[index] - (np.cumsum(taken) - taken)
    return flat[np.repeat(shift, taken) + np.arange(int(taken.sum()))], taken


def per_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``offsets``."""
    upto = np.concatenate([[0], np.cumsum(values)])
    return upto[offsets[1:]] - upto[offsets[:-1]]
