"""Exact deduplication against an index of texts seen before.

Two texts are equal when they are identical after lower-casing A-Z; a null
text counts as empty.  Texts are compared by SHA-256 digest.

* ``build_index`` puts historical distinct digests into a minimal perfect
  hash, in shards of bounded size.  Each slot holds the full digest, the id
  of the row that stays and the number of copies.
* ``merge_arrivals`` looks new digests up in the shards.  A digest whose slot
  holds the same 32 bytes is a repeat; the others form groups of their own.

Copies are counted before any shuffle, so a text that makes up a third of all
rows reaches its shard as one row per task.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from murmur.llm.perfect_hash import assign_slots, find_slots
from murmur.llm.storage import saved, shuffle_partitions

#: Digests that one index shard holds on average, at most.
SHARD_DIGESTS = 100_000

_LOWER_ASCII = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

_INDEX_SCHEMA = ("shard long, level_sizes array<long>, bits binary, digests binary, "
                 "winners array<long>, copies array<long>")
_GROUP_SCHEMA = "digest binary, keep_id long, group_size long"


@F.pandas_udf(BinaryType())
def text_digest(texts: pd.Series) -> pd.Series:
    """SHA-256 of each text with A-Z lower-cased; null counts as empty."""
    return texts.map(lambda t: hashlib.sha256(
        (t or "").encode("utf-8", "surrogatepass").translate(_LOWER_ASCII)).digest())


def _as_matrix(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(map(bytes, digests)), np.uint8).reshape(-1, 32)


def _counted(digests: DataFrame, shards: int) -> DataFrame:
    """One row per digest: its largest id and its number of rows."""
    return (digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"),
                                          F.sum("n").alias("group_size"))
            .withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards))))


def build_index(history: DataFrame, shards: int) -> DataFrame:
    """Index rows (doc_id, digest, n) of earlier documents: one row per shard."""

    def one_shard(pdf: pd.DataFrame) -> pd.DataFrame:
        digests = _as_matrix(pdf["digest"])
        sizes, bits, slot = assign_slots(digests)
        order = np.argsort(slot)
        ids = pdf["keep_id"].astype("Int64").to_numpy(dtype=object, na_value=None)
        return pd.DataFrame({
            "shard": [int(pdf["shard"].iloc[0])], "level_sizes": [sizes], "bits": [bits],
            "digests": [digests[order].tobytes()], "winners": [list(ids[order])],
            "copies": [pdf["group_size"].to_numpy()[order]]})

    return _counted(history, shards).groupBy("shard").applyInPandas(one_shard, _INDEX_SCHEMA)


def merge_arrivals(index: DataFrame, arrivals: DataFrame, shards: int) -> DataFrame:
    """Groups of equal texts over the index and new rows (doc_id, digest, n)."""

    def one_shard(known: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        new = new[["digest", "keep_id", "group_size"]]
        if known.empty:
            return new
        row = known.iloc[0]
        old = np.frombuffer(row["digests"], np.uint8).reshape(-1, 32)
        keep, copies = pd.array(list(row["winners"]), dtype="Int64"), np.array(row["copies"])
        if len(new):
            digests = _as_matrix(new["digest"])
            slot = find_slots(list(row["level_sizes"]), row["bits"], digests)
            repeat = (slot >= 0) & (old[np.maximum(slot, 0)] == digests).all(axis=1)
            at, ids = slot[repeat], new["keep_id"].astype("Int64").array[repeat]
            copies[at] += new["group_size"].to_numpy()[repeat]
            later = np.asarray((keep[at] < ids).fillna(False) | (keep[at].isna() & ~ids.isna()), bool)
            keep[at[later]] = ids[later]
            new = new[~repeat]
        merged = pd.DataFrame({"digest": [d.tobytes() for d in old], "keep_id": keep,
                               "group_size": copies})
        return pd.concat([merged, new.astype({"keep_id": "Int64"})]) if len(new) else merged

    return (index.groupBy("shard").cogroup(_counted(arrivals, shards).groupBy("shard"))
            .applyInPandas(one_shard, _GROUP_SCHEMA))


def equal_text_groups(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Digest every document; return (rows, groups).

    ``rows`` has one row per distinct (doc_id, digest) with its number ``n`` of
    repeats, ``groups`` one per distinct text.  The half of the documents with
    the larger ids is the history: of equal texts the largest id stays, so a
    repeat found in the index never displaces the row that the index names.
    """
    spark = docs.sparkSession
    rows = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                             text_digest("text").alias("digest"))
                 .groupBy("doc_id", "digest").agg(F.count(F.lit(1)).alias("n")), "digests")
    shards = max(shuffle_partitions(spark), rows.count() // SHARD_DIGESTS)
    middle = rows.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    late = F.coalesce(F.col("doc_id") >= F.lit(middle), F.lit(False))
    index = build_index(rows.where(late), shards)
    return rows, merge_arrivals(index, rows.where(~late), shards)


def label_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: keep_id, group_size, kept and the text's digest.

    Of equal texts the row with the largest ``doc_id`` is kept.  Of fully
    repeated rows with that id one is kept.  A null id loses to any other; if a
    group has only null ids, its ``keep_id`` is null and one row is kept.  An
    empty table gives an empty result.  Other columns are not read.
    """
    rows, groups = equal_text_groups(docs)
    return (rows.join(groups, "digest")
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n"))))
            .select("doc_id", "keep_id", "group_size",
                    ((F.col("copy") == 1) & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_repeats(docs: DataFrame) -> DataFrame:
    """Keep one whole row per distinct text, with the columns of ``docs``.

    The row that ``label_repeats`` marks as kept stays.  Texts are shuffled
    once, by id and digest, so copies of one text spread over all tasks.
    """
    rows, groups = equal_text_groups(docs)
    winners = rows.join(groups, "digest").where(F.col("doc_id").eqNullSafe(F.col("keep_id"))).select(
        F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"))
    kept = docs.withColumn("_text_digest", text_digest("text")).join(
        winners, F.col("doc_id").cast("long").eqNullSafe(F.col("_id"))
        & (F.col("_text_digest") == F.col("_digest")))
    first = F.row_number().over(Window.partitionBy("_id", "_digest").orderBy("_id"))
    return kept.withColumn("_copy", first).where("_copy = 1").select(*[docs[c] for c in docs.columns])
