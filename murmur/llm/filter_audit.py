"""How text filters interact: what each removes first, and what others would have removed anyway.

Each filter keeps sorted lists of the document ids that fail it, one list for
each part of the corpus and range of ids.  An order of filters is then a chain of
set operations: a filter removes what is in its list and not in the union of the
lists before it.  Unions and differences search the shorter list in the longer
one, range by range, and their sizes add up over the ranges.  All orders share
the unions of the same filters, so n filters need 2^n unions and not n! chains.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.llm.arrow_text import text_slices
from murmur.llm.storage import saved

#: Limits of the text filters; see ``text_failures``.
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITAL_PERCENT, SYMBOLS = 200, 50, 2, b"#$%&*|"

_CAPITALS = bytes(range(65, 91))


def _failures(text: bytes) -> int:
    words = text.split()  # at ASCII white space
    chars = len(text.translate(None, bytes(range(0x80, 0xC0))))  # without bytes that continue a character
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    return ((len(words) < MIN_WORDS) | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
            | (100 * capitals > MAX_CAPITAL_PERCENT * chars) << 2 | (len(text.translate(None, SYMBOLS)) < len(text)) << 3)


def text_failures(docs: DataFrame) -> DataFrame:
    """Which of five filters each document fails: part, doc_id, fails (bit k for the k-th filter).

    A document fails A with under 200 words, B if under 50 % of its words are
    distinct, C if over 2 % of its characters are capitals A-Z, D if it holds one
    of ``#$%&*|``, and E if a smaller id has the same text anywhere in the table.
    Parts are the sources; null sources and texts count as empty.  Rows without
    an id are left out.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = [t.encode("utf-8", "surrogatepass") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("part"), batch.column("doc_id"), pa.array(map(_failures, texts), pa.int32()),
                 pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())], ["part", "doc_id", "fails", "digest"])

    empty = F.lit("")
    rows = saved(docs.where("doc_id is not null").select(
        F.coalesce("source", empty).alias("part"), F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", empty).alias("text")).mapInArrow(read, "part string, doc_id long, fails int, digest binary"), "failures")
    repeated = saved(rows.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
                     .where("first_id < last_id").select("digest", "first_id"), "repeated-texts")
    copy = F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False)).cast("int")
    return rows.join(repeated, "digest", "left").select(
        "part", "doc_id", F.col("fails").bitwiseOR(F.shiftleft(copy, 4)).alias("fails"))


def missing(some: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Members of one sorted list that another lacks; the shorter one is searched in the longer."""
    if not len(some) or not len(among):
        return some
    short, long = (some, among) if len(some) <= len(among) else (among, some)
    at = np.searchsorted(long, short)
    found = long[np.minimum(at, len(long) - 1)] == short
    return some[~found] if short is some else np.delete(some, at[found])


def union(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Members of either sorted list, sorted."""
    a, b = (a, b) if len(a) >= len(b) else (b, a)
    new = missing(b, a)
    return np.insert(a, np.searchsorted(a, new), new)


def failing_lists(rows: DataFrame, filters: int, marks: int) -> DataFrame:
    """Sorted ids per part and id range: part, documents, failing and marked (one list for each filter and mark).

    ``rows`` are (part, doc_id, fails, marks).  Ids that repeat within a part
    count once and fail what any of their rows fails.
    """
    def lists(ids: np.ndarray, bits: np.ndarray, n: int) -> list[np.ndarray]:
        return [ids[np.flatnonzero(bits >> k & 1)] for k in range(n)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_lists = pa.list_(pa.list_(pa.int64()))
        for batch in batches:
            parts = batch.column("part").dictionary_encode()
            edges = [0, *(np.flatnonzero(np.diff(parts.indices)) + 1).tolist(), batch.num_rows]
            ids, fails, marked = (batch.column(c).to_numpy() for c in ("doc_id", "fails", "marks"))
            ranges = [slice(a, b) for a, b in zip(edges, edges[1:]) if b > a]
            yield pa.RecordBatch.from_arrays([
                batch.column("part").take(pa.array([r.start for r in ranges], pa.int64())),
                pa.array([r.stop - r.start for r in ranges], pa.int64()),
                pa.array([lists(ids[r], fails[r], filters) for r in ranges], of_lists),
                pa.array([lists(ids[r], marked[r], marks) for r in ranges], of_lists)],
                ["part", "documents", "failing", "marked"])

    return (rows.repartitionByRange("part", "doc_id").groupBy("part", "doc_id")
            .agg(F.bit_or("fails").alias("fails"), F.bit_or("marks").alias("marks"))
            .sortWithinPartitions("part", "doc_id")
            .mapInArrow(cut, "part string, documents long, failing array<array<long>>, marked array<array<long>>"))


def removals(lists: DataFrame, filters: int, marks: Sequence[str]) -> DataFrame:
    """What each filter removes after each set of others, over all ranges of a part.

    Rows (part, filter, before) with the sizes: ``before`` has a bit for each
    filter applied earlier; ``kept`` documents remain, ``removed`` go now,
    ``failing`` fail the filter at all, and ``<mark>_lost`` are removed ones with the mark.
    """
    counts = ["kept", "failing", "removed", *(f"{m}_lost" for m in marks)]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, documents, *both in zip(*batch.columns):
                failing, marked = ([one.values.to_numpy() for one in of] for of in both)
                unions = [np.zeros(0, np.int64)]
                for several in range(1, 1 << filters):
                    last = several.bit_length() - 1
                    unions.append(union(unions[several ^ 1 << last], failing[last]))
                rows = []
                for k in range(filters):
                    for before in range(1 << filters):
                        if not before >> k & 1:
                            gone = missing(failing[k], unions[before])
                            rows.append([k, before, documents.as_py() - len(unions[before | 1 << k]), len(failing[k]), len(gone),
                                         *(len(gone) - len(missing(gone, m)) for m in marked)])
                yield pa.RecordBatch.from_arrays([pa.array([part.as_py()] * len(rows), pa.string()), *map(pa.array, zip(*rows))],
                                                 ["part", "filter", "before", *counts])

    schema = ", ".join(["part string", *(f"{c} long" for c in ("filter", "before", *counts))])
    return lists.mapInArrow(merge, schema).groupBy("part", "filter", "before").agg(*[F.sum(c).alias(c) for c in counts])


def audit_orders(rows: DataFrame, filters: str, marks: Sequence[str]) -> DataFrame:
    """Effect of every filter at every step of every order, for each part.

    ``rows`` are (part, doc_id, fails, marks) with a bit for each letter of
    ``filters`` and each name in ``marks``.  Result: part, filter_order, step and
    the number of documents kept after the step, removed by it, redundant (its
    filter fails them, but an earlier one removed them), failing only its filter,
    removed with each mark, and removed by its filter over all orders together
    (``shapley``).  Without rows there is no part and no result.
    """
    n = len(filters)
    sizes = removals(failing_lists(rows, n, len(marks)), n, marks)
    of_filter = Window.partitionBy("part", "filter")
    orders_with = F.element_at(F.array(*[F.lit(factorial(k) * factorial(n - 1 - k)) for k in range(n)]),
                               F.bit_count("before") + 1)  # orders that apply just these filters before
    alone = F.bit_count("before") == n - 1
    sizes = sizes.withColumns({"unique_fails": F.max(F.when(alone, F.col("removed"))).over(of_filter),
                               "shapley": F.sum(F.col("removed") * orders_with).over(of_filter)})
    steps = [("".join(filters[k] for k in order), at + 1, k, sum(1 << b for b in order[:at]))
             for order in permutations(range(n)) for at, k in enumerate(order)]
    steps = rows.sparkSession.createDataFrame(steps, "filter_order string, step int, filter long, before long")
    return sizes.join(F.broadcast(steps), ["filter", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", (F.col("failing") - F.col("removed")).alias("redundant"),
        "unique_fails", *[f"{m}_lost" for m in marks], "shapley")


def audit_text_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``audit_orders`` of the five text filters, with documents labelled good or toxic as marks.

    Ids that repeat in ``labels`` have the marks of all their rows.  Labels of
    unknown documents and null labels are ignored, as are other columns.
    """
    flag = lambda c: F.coalesce((F.col(c) == 1).cast("int"), F.lit(0))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.bit_or(flag("quality").bitwiseOR(F.shiftleft(flag("toxic"), 1))).alias("marks"))
    rows = text_failures(docs).join(marks, "doc_id", "left")
    return audit_orders(rows.select("part", "doc_id", "fails", F.coalesce("marks", F.lit(0)).alias("marks")),
                        "ABCDE", ["good", "toxic"])
