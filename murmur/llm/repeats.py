"""Passages that repeat across documents, found with sparse suffix arrays.

A suffix starts at every position that is the minimiser of some 50-word window:
its 16-word phrase, the seed, has the smallest hash there.  Equal windows have
their minimiser at the same place, so texts that share a passage have suffixes
that start with the same seed.  These are sorted, near neighbours are compared,
and what they share is extended to the right and to the left of the seed.

Sorting goes by the words to the right, so the text that shares most words to the
left may stand far away.  Where that is possible, the suffixes of the seed are
sorted again, from further left.  A seed with very many suffixes is not sorted in
one task: its windows are aggregated to their smallest and largest document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.llm.arrow_text import text_slices
from murmur.llm.shingles import mix, word_hashes
from murmur.llm.storage import saved

#: Shortest passage that is reported, in words.
PASSAGE = 50

#: Words in the phrase that suffixes must start with to be compared.
SEED = 16

#: Suffixes of one seed that are sorted in one task; others are compared by window.
SORTED = 20_000

#: Neighbours on either side that a sorted suffix is compared with.
NEAR = 6

_REACH = PASSAGE - SEED
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPAN = "doc_id long, start_word long, end_word long"


def passage_windows(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All windows of ``PASSAGE`` words: first word, minimiser, hash of its seed, hash of the window.

    ``first`` holds the first word of each text and the end of the last one.
    """
    n = max(0, len(words) - PASSAGE + 1)
    phrases = np.zeros(n + _REACH if n else 0, np.uint64)
    for k in range(SEED):
        phrases = phrases * _STEP + words[k:k + len(phrases)]
    phrases = mix(phrases, 3)
    seeds, places, windows = phrases[:n].copy(), np.arange(n), np.zeros(n, np.uint64)
    for k in range(1, _REACH + 1):
        smaller = np.flatnonzero(phrases[k:k + n] < seeds)
        seeds[smaller], places[smaller] = phrases[smaller + k], smaller + k
    for k in (*range(0, _REACH, SEED), _REACH):
        windows = mix(windows * _STEP + phrases[k:k + n], 4)
    ends = np.repeat(first[1:], np.diff(first))[:n]
    whole = np.flatnonzero(np.arange(n) + PASSAGE <= ends)
    return whole, places[whole], seeds[whole].view(np.int64), windows[whole].view(np.int64)


def _minimisers(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct minimisers of all windows: index of the text, word, hash of the seed."""
    _, places, seeds, _ = passage_windows(words, first)
    places, at = np.unique(places, return_index=True)
    return np.searchsorted(first, places, "right") - 1, places, seeds[at]


def _seeds(docs: DataFrame) -> DataFrame:
    """Seeds of each document and how many suffixes start with them: doc_id, seed, n."""
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            text, _, seeds = _minimisers(*word_hashes(batch.column("text").to_pylist()))
            rows = pa.table({"doc_id": batch.column("doc_id").take(pa.array(text)), "seed": seeds})
            counts = rows.group_by(["doc_id", "seed"]).aggregate([([], "count_all")])
            yield from counts.select(["doc_id", "seed", "count_all"]).rename_columns(["doc_id", "seed", "n"]).to_batches()

    return docs.mapInArrow(select, "doc_id long, seed long, n long")


def _suffixes(docs: DataFrame) -> DataFrame:
    """Suffixes that start with one of the ``seeds`` of their row: doc_id, place, seed, context.

    ``context`` has 32 bits for each of the 50 words from the seed on, then for
    the 34 words before it, the nearest first; 0 stands beyond the text's ends.
    """
    around = np.concatenate([np.arange(PASSAGE), -np.arange(1, _REACH + 1)])

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, first = word_hashes(batch.column("text").to_pylist())
            text, places, seeds = _minimisers(words, first)
            short = (words >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
            wanted = np.flatnonzero(np.isin(seeds, batch.column("seeds").flatten().to_numpy()))
            for start in range(0, len(wanted), 10_000):
                some = wanted[start:start + 10_000]
                owner, at = text[some], places[some, None] + around
                inside = (at >= first[owner, None]) & (at < first[owner + 1, None])
                context = np.where(inside, short[np.clip(at, 0, len(short) - 1)], np.uint32(0))
                ends = np.arange(len(some) + 1, dtype=np.int32) * np.int32(4 * len(around))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(pa.array(owner)), pa.array(places[some] - first[owner]), pa.array(seeds[some]),
                    pa.Array.from_buffers(pa.binary(), len(some), [None, pa.py_buffer(ends), pa.py_buffer(context.tobytes())]),
                ], ["doc_id", "place", "seed", "context"])

    return docs.mapInArrow(select, "doc_id long, place long, seed long, context binary")


def _in_common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many first words the rows of ``a`` and ``b`` have in common."""
    same = (a == b) & (a != 0)
    return np.where(same.all(axis=1), same.shape[1], same.argmin(axis=1))[:, None]


def shared_windows(seed: np.ndarray, doc: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Which windows around each sorted suffix another document has too.

    Column k is the window that starts k words before the seed.  All suffixes of
    a seed must be given.
    """
    n, before = len(seed), np.arange(_REACH + 1)
    right, left = context[:, :PASSAGE], context[:, PASSAGE:]
    exists = (before <= (left != 0).sum(axis=1)[:, None]) & (PASSAGE - before <= (right != 0).sum(axis=1)[:, None])
    shared, beyond = np.zeros((n, len(before)), bool), np.zeros((n, 1), np.int64)
    for step in range(1, min(NEAR, n - 1) + 1):
        a, b = slice(0, n - step), slice(step, n)
        same = (seed[a] == seed[b])[:, None]
        to_right = np.where(same, _in_common(right[a], right[b]), 0)
        both = (before <= _in_common(left[a], left[b])) & (PASSAGE - before <= to_right) & (doc[a] != doc[b])[:, None]
        shared[a] |= both
        shared[b] |= both
        if step == NEAR:  # suffixes further away have no more words to the right in common
            beyond[a] = to_right
            beyond[b] = np.maximum(beyond[b], to_right)
    unsettled = exists & ~shared & (PASSAGE - before <= beyond)
    for k in np.flatnonzero(unsettled.any(axis=0)):
        rows = np.flatnonzero(exists[:, k] & np.isin(seed, seed[unsettled[:, k]]))
        window = np.zeros(len(rows), np.uint64)
        for column in (*range(PASSAGE - k), *range(PASSAGE, PASSAGE + k)):
            window = window * _STEP + context[rows, column]
        order = np.lexsort((doc[rows], window, seed[rows]))
        rows, window = rows[order], window[order]
        new = np.flatnonzero((np.diff(window, prepend=~window[:1]) != 0) | (np.diff(seed[rows], prepend=~seed[rows[:1]]) != 0))
        sizes = np.diff(new, append=len(rows))
        shared[rows, k] |= np.repeat(doc[rows[new]] != doc[rows[new + sizes - 1]], sizes)
    return shared


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans that sorted suffixes share with other documents; reads whole seeds at a time."""
    def spans(rows: pa.Table) -> pa.RecordBatch:
        seed, doc, place = (rows.column(c).to_numpy() for c in ("seed", "doc_id", "place"))
        context = np.frombuffer(b"".join(rows.column("context").to_pylist()), np.uint32).reshape(len(seed), PASSAGE + _REACH)
        shared = shared_windows(seed, doc, context)
        found = np.flatnonzero(shared.any(axis=1))
        shared, place = shared[found], place[found]
        # All these windows hold the seed, so together they are one span.
        return pa.RecordBatch.from_arrays([
            pa.array(doc[found]), pa.array(place - (_REACH - shared[:, ::-1].argmax(axis=1))),
            pa.array(place - shared.argmax(axis=1) + PASSAGE)], ["doc_id", "start_word", "end_word"])

    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows])
        seeds = rows.column("seed").to_numpy()
        cut = int(np.searchsorted(seeds, seeds[-1])) if len(seeds) else 0
        if cut:
            yield spans(rows.slice(0, cut))
        held = rows.slice(cut)
    if held is not None and held.num_rows:
        yield spans(held)


def _windows(docs: DataFrame) -> DataFrame:
    """Windows whose seed is among the ``frequent`` seeds of their row: doc_id, start_word, seed, passage."""
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, first = word_hashes(batch.column("text").to_pylist())
            start, _, seeds, windows = passage_windows(words, first)
            kept = np.flatnonzero(np.isin(seeds, batch.column("frequent").flatten().to_numpy()))
            text = np.searchsorted(first, start[kept], "right") - 1
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(text)), pa.array(start[kept] - first[text]),
                pa.array(seeds[kept]), pa.array(windows[kept])], ["doc_id", "start_word", "seed", "passage"])

    return docs.mapInArrow(select, "doc_id long, start_word long, seed long, passage long")


def _of_several_documents(rows: DataFrame, *keys: str, **sums: str) -> DataFrame:
    """Keys that occur in more than one document; aggregates before the shuffle."""
    ends = [F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), *(F.sum(c).alias(name) for name, c in sums.items())]
    # Read back from files, both sides of a join are plain shuffles, and Spark can split a frequent key among tasks.
    return saved(rows.groupBy(*keys).agg(*ends).where("a <> b").drop("a", "b"), "shared")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of at least 50 words that other documents have too: doc_id, start_word, end_word.

    Words are runs without ASCII white space, compared with A-Z lower-cased, and
    numbered from 0; ``end_word`` is exclusive.  Overlapping passages are joined.
    Null, empty and short texts have none, and rows without an id are left out.
    Rows that repeat an id count as one document.  Other columns are not read.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    seeds = saved(_seeds(docs), "seeds")
    shared = seeds.drop("n").join(_of_several_documents(seeds, "seed", suffixes="n"), "seed")
    frequent = F.col("suffixes") > SORTED
    by_document = shared.groupBy("doc_id").agg(F.collect_set(F.when(~frequent, F.col("seed"))).alias("seeds"),
                                               F.collect_set(F.when(frequent, F.col("seed"))).alias("frequent"))
    marked = saved(docs.join(by_document, "doc_id"), "marked")
    sorted_suffixes = _suffixes(marked.where("size(seeds) > 0")).repartition("seed").sortWithinPartitions("seed", "context")
    windows = saved(_windows(marked.where("size(frequent) > 0")), "windows")
    found = sorted_suffixes.mapInArrow(_compare_neighbours, _SPAN).unionByName(
        windows.join(_of_several_documents(windows, "seed", "passage"), ["seed", "passage"])
        .select("doc_id", "start_word", (F.col("start_word") + PASSAGE).alias("end_word")))
    order = Window.partitionBy("doc_id").orderBy("start_word", "end_word")
    reached = F.max("end_word").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (found.withColumn("fresh", F.when(F.col("start_word") <= reached, 0).otherwise(1))
            .withColumn("passage", F.sum("fresh").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "passage")
            .agg(F.min("start_word").alias("start_word"), F.max("end_word").alias("end_word"))
            .drop("passage"))
