"""Ranking without funnelling a whole group through one task.

``top_k_within`` keeps the best ``k`` rows per group with ``row_number``;
Spark inserts a partial WindowGroupLimit before the shuffle, so each map
task sends at most ``k`` rows per group however hot the group is.

``top_k_counted`` ranks by a count.  It first finds how large a count must be
to rank at all, so that the many rows with small counts are never sorted.

``rank_all_within`` numbers every row of every group (1..n, no gaps, ties
broken by the full sort key).  A window function would sort a whole group in
one task; instead the rows are range-partitioned on (group, order), sorted,
tagged with their partition and position, and checkpointed.  The tiny table
of per-partition group counts then gives each partition its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.session import checkpoint_dir, written


def top_k_within(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                 rank_col: str = "rank") -> DataFrame:
    """Keep rows with ``row_number() <= k`` within each group (or overall)."""
    w = Window.partitionBy(*group_cols).orderBy(*order) if group_cols else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def _size(count: str) -> Column:
    """Size of a count: larger counts never have a smaller one, and counts up to 16 have their own."""
    return F.when(F.col(count) > 0, F.floor(F.log2(count) * 8)).otherwise(F.lit(-1))


def _sizes(counts: DataFrame, group: str, count: str) -> DataFrame:
    """``group, _size, _better``: how many rows of a group have a larger size of ``count``."""
    larger = Window.partitionBy(group).orderBy(F.desc("_size")).rowsBetween(Window.unboundedPreceding, -1)
    return (counts.groupBy(group, _size(count).alias("_size")).agg(F.count(F.lit(1)).alias("_n"))
            .select(group, "_size", F.coalesce(F.sum("_n").over(larger), F.lit(0)).alias("_better")))


def top_k_counted(counts: DataFrame, group: str, count: str, key: str, k: int) -> DataFrame:
    """As ``top_k_within`` by descending ``count``, then ``key``.

    The least size of a count goes to every task: one row per group.
    """
    counts = written(counts, "counts")
    least = _sizes(counts, group, count).where(F.col("_better") < k).groupBy(group).agg(F.min("_size").alias("_least"))
    able = counts.join(F.broadcast(least), group).where(_size(count) >= F.col("_least")).drop("_least")
    return top_k_within(able, [group], [F.desc(count), F.asc(key)], k)


def rank_all_counted(counts: DataFrame, group: str, count: str, key: str, rank_col: str = "rank") -> DataFrame:
    """As ``rank_all_within`` by descending ``count``, then ``key``, for many groups.

    Rows are sorted once, among those of their group with the same size of count.
    How many have a larger size goes to every task: a few dozen rows per group.
    """
    counts = written(counts, "counts")
    alike = Window.partitionBy(group, "_size").orderBy(F.desc(count), F.asc(key))
    placed = counts.withColumn("_size", _size(count)).withColumn("_place", F.row_number().over(alike))
    return placed.join(F.broadcast(_sizes(counts, group, count)), [group, "_size"]).withColumn(
        rank_col, (F.col("_better") + F.col("_place")).cast("int")).drop("_size", "_place", "_better")


def rank_all_within(df: DataFrame, group_cols: list[str], order: list[Column],
                    rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` = 1-based position of each row within its group.

    ``order`` must make the order total inside a group (end it with a unique
    key), so that the numbering is deterministic.
    """
    checkpoint_dir(df.sparkSession)
    key = [F.col(c).asc() for c in group_cols] + list(order)
    tagged = (df.orderBy(*key)
              .select("*", F.spark_partition_id().alias("_pid"),
                      F.monotonically_increasing_id().alias("_mid"))
              .checkpoint(eager=True))
    per_part = tagged.groupBy("_pid", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_pid") if group_cols else Window.orderBy("_pid")
    offsets = per_part.select(
        "_pid", *group_cols, "_first",
        F.coalesce(F.sum("_n").over(before.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    ranked = tagged.join(offsets, ["_pid", *group_cols])
    return ranked.withColumn(
        rank_col, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("int")
    ).drop("_pid", "_mid", "_first", "_offset")
