"""Tests of the arrays behind shingle sets."""

from __future__ import annotations

import tracemalloc

import numpy as np

from murmur.llm.shingles import word_hashes


def test_words_are_hashed_in_little_memory_and_alike_wherever_they_stand():
    # Made-up words; the long one is larger than a block of letters.
    words = [f"word{n % 5000}" for n in range(400_000)] + ["x" * 600_000, "word1"]
    text = " ".join(words)
    tracemalloc.start()
    hashes, first = word_hashes([text, None, "WORD1 word2"])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 16 * len(text)
    assert first.tolist() == [0, len(words), len(words), len(words) + 2]
    assert len(np.unique(hashes)) == 5001
    assert np.array_equal(hashes[:5000], hashes[395_000:400_000])
    assert hashes[-1] == hashes[2] and hashes[-2] == hashes[1] == hashes[len(words) - 1]
