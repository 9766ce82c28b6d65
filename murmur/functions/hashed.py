"""Look words up in long literal lists at one cost per word."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def hashed_lookup(values: dict[str, float]) -> Callable[[Column], Column]:
    """A function from a word column to its value, null if it has none.

    Spark scans the keys of a map one by one, so the words are dealt to as many
    small maps as there are words, by checksum.
    """
    size = max(1, len(values))
    maps: list[dict[str, float]] = [{} for _ in range(size)]
    for word, value in values.items():
        maps[zlib.crc32(word.encode()) % size][word] = float(value)
    table = F.from_json(F.lit(json.dumps(maps)), "array<map<string,double>>")
    return lambda word: F.element_at(F.get(table, (F.crc32(word) % size).cast("int")), word)
