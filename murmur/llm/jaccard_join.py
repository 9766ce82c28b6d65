"""Near-duplicate documents: a self-join of shingle sets by Jaccard similarity.

Two sets with similarity of at least 80 % share one of the first fifth of
their shingles under any order that is the same for all sets, and a tenth of
their shingles among the first three tenths.  Candidates must pass these
filters under several orders before their whole sets are compared:

1. Summarise every set.  Equal sets are represented by one document.
2. Count common shingles.  All orders put these last, so that passages which
   many documents share do not make candidates.  Any counts give right
   results; good ones give fewer candidates.
3. Under the first order, find shingles in the prefixes of different sets.
   Sets that share too few of theirs with any others have no partner.
4. Link each set to the most typical set that it shares prefixes with.  This
   settles large groups of near copies with one comparison for each.
5. Compare what is left: pairs that are not yet connected and whose first shared
   shingle comes early enough in both, if they pass the filter of the other
   orders too.

Links within a component that is already connected are not looked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.llm.arrow_text import text_slices
from murmur.llm.graph import components
from murmur.llm.shingles import mix, shingle_sets
from murmur.llm.storage import saved, shuffle_partitions

#: Smallest similarity of linked documents, in per cent.
PERCENT = 80

#: Shingles whose counts shape the orders; bounds what is sent to the tasks (3 MB).
COMMON_SHINGLES = 200_000

#: Prefix shingles that one bucket holds on average.
BUCKET_SHINGLES = 500_000

#: Text bytes whose sets a task holds at once when it also sorts them into prefixes.
PREFIX_TEXT = 2 << 20

ORDERS = 3

#: Similar sets share one in so many of their shingles within longer prefixes.
TENTH = 10


def _prefix(shingles: np.ndarray, common: np.ndarray, counts: np.ndarray, order: int,
            least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of which a similar set must share ``least``, and how many of the set precede each."""
    size = len(shingles) - -(-PERCENT * len(shingles) // 100) + least
    rank = mix(shingles, order) >> np.uint64(24)
    if len(common):
        at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        rank |= np.where(common[at] == shingles, counts[at], 0).astype(np.uint64) << np.uint64(40)
    if size < len(shingles):
        first = np.argpartition(rank, size - 1)[:size]
        shingles, rank = shingles[first], rank[first]
    return shingles, np.searchsorted(np.sort(rank), rank)


def _summaries(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, n_shingles, set_id, check) per document and (shingle, copies) per task."""
    schema = pa.schema([(c, pa.int64()) for c in ("doc_id", "n_shingles", "set_id", "check", "shingle", "copies")])

    def merge(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found, at = np.unique(keys, return_inverse=True)
        return found, np.bincount(at, counts, len(found)).astype(np.int64)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in text_slices(batches):
            sets = shingle_sets(batch.column("text").to_pylist())
            sums = [np.array([f(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
                    for f in (lambda s: s, lambda s: mix(s, 77))]
            none = pa.nulls(len(sets), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 *map(pa.array, sums), none, none], schema=schema)
            found, n = np.unique(np.concatenate(sets), return_counts=True)
            keys, counts = merge(np.concatenate([keys, found[n > 1]]), np.concatenate([counts, n[n > 1]]))
            if len(keys) > 2 * COMMON_SHINGLES:
                top = np.sort(np.argpartition(-counts, COMMON_SHINGLES)[:COMMON_SHINGLES])
                keys, counts = keys[top], counts[top]
        none = pa.nulls(len(keys), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [none, none, none, none, pa.array(keys.view(np.int64)), pa.array(counts)], schema=schema)

    return docs.mapInArrow(summarise, "doc_id long, n_shingles long, set_id long, check long, "
                                      "shingle long, copies long")


def _shared_prefixes(docs: DataFrame, common: np.ndarray, counts: np.ndarray, buckets: int) -> DataFrame:
    """Rows (shingle, set_id, place): first-order prefix shingles that different sets have.

    Shingles travel in packed arrays, dealt to buckets by their value.  Common
    ones need no search for a partner, so they are dealt at random.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=PREFIX_TEXT):
            sets = [s for s in shingle_sets(batch.column("text").to_pylist()) if len(s)]
            if not sets:
                continue
            prefixes = [_prefix(s, common, counts, 0, max(1, len(s) // TENTH)) for s in sets]
            keys, places = (np.concatenate(part) for part in zip(*prefixes))
            owner = np.repeat(np.array([s.sum(dtype=np.uint64) for s in sets]), [len(p) for p, _ in prefixes])
            bucket = (mix(keys, 9) % np.uint64(buckets)).astype(np.int64)
            if len(common):
                at = np.minimum(np.searchsorted(common, keys), len(common) - 1)
                bucket = np.where(common[at] == keys, -1 - (mix(owner, 8) % np.uint64(buckets)).astype(np.int64), bucket)
            order = np.argsort(bucket, kind="stable")
            names, first = np.unique(bucket[order], return_index=True)
            pieces = [order[a:b] for a, b in zip(first, [*first[1:], len(order)])]
            yield pa.RecordBatch.from_arrays([
                pa.array(names), *(pa.array([values[p].tobytes() for p in pieces], pa.binary())
                                   for values in (keys, owner, places.astype(np.int32)))],
                ["bucket", "shingles", "sets", "places"])

    def search(table: pa.Table) -> pa.Table:
        keys, owner, places = (np.frombuffer(b"".join(table.column(c).to_pylist()), kind) for c, kind in (
            ("shingles", np.uint64), ("sets", np.uint64), ("places", np.int32)))
        order = np.lexsort((owner, keys))
        keys, owner, places = keys[order], owner[order], places[order]
        new = np.diff(keys, prepend=~keys[:1]) != 0
        different = new | (np.diff(owner, prepend=~owner[:1]) != 0)  # equal sets count once
        keys, owner, places = keys[different], owner[different], places[different]
        if table.column("bucket")[0].as_py() >= 0:
            first = np.flatnonzero(new[different])
            size = np.diff([*first, len(keys)])
            keep = np.repeat(size > 1, size)
            keys, owner, places = keys[keep], owner[keep], places[keep]
        return pa.table({"shingle": keys.view(np.int64), "set_id": owner.view(np.int64), "place": places})

    return (docs.select("text").mapInArrow(deal, "bucket long, shingles binary, sets binary, places binary")
            .groupBy("bucket").applyInArrow(search, "shingle long, set_id long, place int"))


def _full_sets(docs: DataFrame, common: np.ndarray, counts: np.ndarray) -> DataFrame:
    """Whole sets and the prefixes under the other orders, of rows (doc_id, text, hub)."""
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        longs = pa.list_(pa.int64())
        for batch in text_slices(batches, size=PREFIX_TEXT):
            sets = shingle_sets(batch.column("text").to_pylist())
            filters = [[(_prefix(s, common, counts, k)[0] >> np.uint64(32)).astype(np.uint32).view(np.int32)
                        for s in sets] for k in range(1, ORDERS)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("hub"), pa.array([s.view(np.int64) for s in sets], longs),
                 pa.array(list(zip(*filters)), pa.list_(pa.list_(pa.int32())))], ["doc_id", "hub", "shingles", "prefixes"])

    return docs.select("doc_id", "text", "hub").mapInArrow(
        expand, "doc_id long, hub long, shingles array<long>, prefixes array<array<int>>")


def _pass_other_orders(a: str, b: str) -> Column:
    tests = [F.arrays_overlap(F.col(a)[k], F.col(b)[k]) for k in range(ORDERS - 1)]
    return tests[0] if len(tests) == 1 else tests[0] & tests[1]


def _similar(a: str, b: str) -> Column:
    shared = F.size(F.array_intersect(a, b))
    return 100 * shared >= PERCENT * (F.size(a) + F.size(b) - shared)


def _near_size(a: str, b: str) -> Column:
    return (100 * F.col(a) >= PERCENT * F.col(b)) & (100 * F.col(b) >= PERCENT * F.col(a))


def _prefix_size(size: Column) -> Column:
    """Length of the first-order prefix of a set."""
    return size - F.ceil(size * PERCENT / 100) + F.greatest(F.lit(1), F.floor(size / TENTH))


def _share_enough(a: str, b: str) -> Column:
    """Whether sets of sizes ``a`` and ``b`` that share ``n`` prefix shingles can be similar.

    The prefix that ends first in the order has all its shared shingles counted
    in ``n``, so only what follows a prefix can add to the intersection.
    """
    most = F.col("n") + F.greatest(F.col(a) - _prefix_size(F.col(a)), F.col(b) - _prefix_size(F.col(b)))
    return 100 * most >= PERCENT * (F.col(a) + F.col(b) - most)


def _early_enough(suffix: str) -> Column:
    """Whether a shingle can be the first that a set shares with a similar one.

    Compares two rows of a join.  All that the sets share then lies at or after
    its place in either, which bounds their intersection.
    """
    sizes = F.col("n_shingles"), F.col(f"n_shingles{suffix}")
    most = F.least(sizes[0] - F.col("place"), sizes[1] - F.col(f"place{suffix}"))
    return 100 * most >= PERCENT * (sizes[0] + sizes[1] - most)


def link_documents(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document's own included.  Documents without words link with nothing.  Rows
    that repeat an id are one document: a link of either text is a link of both.
    A row without an id takes the component of an equal set, else null.  An empty
    table gives an empty result; other columns are not read.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = saved(_summaries(docs), "shingle-summaries")
    sets = found.where("n_shingles is not null").drop("shingle", "copies")
    top = (found.where("shingle is not null").groupBy("shingle").agg(F.sum("copies").alias("n"))
           .orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).toPandas().sort_values("shingle"))
    keys = top["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    common, counts = keys[order], np.minimum(top["n"].to_numpy(np.int64)[order], (1 << 24) - 1)

    owners = saved(sets.where("n_shingles > 0 and doc_id is not null").groupBy("set_id", "check", "n_shingles")
                   .agg(F.min("doc_id").alias("owner")), "set-owners")
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(shuffle_partitions(spark), total // 5 // BUCKET_SHINGLES)
    shared = saved(_shared_prefixes(docs, common, counts, buckets), "shared-prefixes")

    # A set is typical if most of its prefix is shared, as that of an unedited original is.
    size = F.col("n_shingles")
    typical = (shared.groupBy("set_id").agg(F.count(F.lit(1)).alias("hits")).join(owners, "set_id")
               .where(F.col("hits") >= F.floor(size * PERCENT / (100 * TENTH)))
               .select("set_id", "owner", "n_shingles", (F.col("hits") / (size + 1)).alias("score")))
    rows = saved(shared.join(typical, "set_id").drop("set_id"), "prefix-rows")
    hubs = rows.groupBy("shingle").agg(F.max(F.struct("score", -F.col("owner"), "n_shingles")).alias("top")).select(
        "shingle", (-F.col("top.col2")).alias("hub"), F.col("top.n_shingles").alias("hub_size"))
    nearest = (rows.join(hubs, "shingle").where(_near_size("n_shingles", "hub_size")).groupBy("owner", "hub", "n_shingles", "hub_size")
               .agg(F.count(F.lit(1)).alias("n")).where(_share_enough("n_shingles", "hub_size"))
               .groupBy("owner").agg(F.max(F.struct("n", -F.col("hub"))).alias("best"))
               .select(F.col("owner").alias("doc_id"), (-F.col("best.col2")).alias("hub")))
    nearest = rows.select(F.col("owner").alias("doc_id")).distinct().join(nearest, "doc_id", "left")

    full = saved(_full_sets(docs.join(nearest, "doc_id"), common, counts), "full-sets")
    hub_sets = full.select(F.col("doc_id").alias("hub"), F.col("shingles").alias("hub_shingles"),
                           F.col("prefixes").alias("hub_prefixes"))
    hub_sets = hub_sets.join(full.select("hub").distinct(), "hub", "left_semi")
    stars = full.where("doc_id <> hub").join(hub_sets, "hub").where(
        _pass_other_orders("prefixes", "hub_prefixes") & _similar("shingles", "hub_shingles"))
    links = saved(stars.select(F.col("doc_id").alias("a"), F.col("hub").alias("b")), "links")

    # A set's first shared shingle has at least 80 % of the set at or after it.
    placed = (rows.where(100 * (F.col("n_shingles") - F.col("place")) >= PERCENT * F.col("n_shingles"))
              .join(components(links).withColumnRenamed("node", "owner"), "owner", "left")
              .select("shingle", "owner", "n_shingles", "place", F.coalesce("component", "owner").alias("part")))
    parts = placed.groupBy("shingle", "part").agg(F.count(F.lit(1)).alias("n")).groupBy("shingle").agg(
        F.max(F.struct("n", "part")).alias("largest"), F.count(F.lit(1)).alias("parts")).where("parts > 1")
    split = saved(placed.join(parts.select("shingle", F.col("largest.part").alias("main")), "shingle"), "split-rows")
    left = split.where("part <> main").select(
        "shingle", *(F.col(c).alias(f"{c}_2") for c in ("owner", "n_shingles", "place", "part")))
    pairs = (split.join(left, "shingle").where(
        (F.col("part") != F.col("part_2")) & ((F.col("part") == F.col("main")) | (F.col("owner") < F.col("owner_2")))
        & _early_enough("_2"))
        # The larger part differs between shingles, so a pair may come in either order.
        .select(F.least("owner", "owner_2").alias("a"), F.greatest("owner", "owner_2").alias("b")).distinct())
    side = lambda c, *kept: full.select(F.col("doc_id").alias(c), *(F.col(k).alias(f"{k}_{c}") for k in kept))
    pairs = saved(pairs.join(side("a", "prefixes"), "a").join(side("b", "prefixes"), "b")
                  .where(_pass_other_orders("prefixes_a", "prefixes_b")).select("a", "b").distinct(), "pairs")
    more = (pairs.join(side("a", "shingles"), "a").join(side("b", "shingles"), "b")
            .where(_similar("shingles_a", "shingles_b")).select("a", "b"))
    linked = components(links.unionByName(more)).withColumnRenamed("node", "owner")

    owned = owners.join(linked, "owner", "left").select(
        "set_id", "check", "n_shingles", F.coalesce("component", "owner").alias("component"))
    return (sets.join(owned, ["set_id", "check", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def drop_near_repeats(docs: DataFrame) -> DataFrame:
    """Keep one document of each group of linked ones: that with the smallest id.

    Rows without an id stay.  Of rows that repeat the smallest id one stays.
    """
    links = link_documents(docs).where("doc_id <> component_id").select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(links, docs["doc_id"].cast("long") == links["_id"], "left_anti")
