"""Time buckets and sliding windows aligned to the Unix epoch.

A sliding window of length ``L`` every ``S`` seconds (``L`` a multiple of
``S``) is the union of ``L / S`` consecutive panes of ``S`` seconds.  Jobs
count per pane first, so the expensive per-fact work happens once and windows
are made of the much smaller pane totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

MICROS = 1_000_000


def bucket_micros(ts: Column | str, seconds: int) -> Column:
    """Start of the ``seconds``-long epoch-aligned bucket holding ``ts``, in µs."""
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    step = seconds * MICROS
    return us - F.pmod(us, F.lit(step))


def bucket_start(ts: Column | str, seconds: int) -> Column:
    return F.timestamp_micros(bucket_micros(ts, seconds))


def window_starts_micros(pane_us: Column, length: int, slide: int) -> Column:
    """Starts (µs) of every window of ``length``/``slide`` s that holds the pane."""
    if length % slide:
        raise ValueError("window length must be a multiple of the slide")
    step = slide * MICROS
    return F.sequence(pane_us - F.lit((length - slide) * MICROS), pane_us, F.lit(step))


def by_window(panes: DataFrame, keys: list[str], length: int, slide: int) -> DataFrame:
    """Copy pane rows (``_pane``) into their windows: adds ``_block`` and ``_ws``.

    Sums per ``_block``, ``_ws`` and keys need no further shuffle.
    """
    return _dealt(panes, keys, length, slide).withColumn(
        "_ws", F.explode(F.sequence("_from", F.col("_until") - F.lit(slide * MICROS), F.lit(slide * MICROS))))


def _dealt(panes: DataFrame, keys: list[str], length: int, slide: int) -> DataFrame:
    """Pane rows with the starts of their windows, ``_from`` up to but not ``_until``.

    Rows are hash-partitioned by the keys and a block of four window lengths, so
    a key that is busy all the time is dealt to one task per block.  Only panes
    whose windows start in two blocks travel twice.  Rows with ``_earliest``
    count in no window that starts before it.
    """
    if length % slide:
        raise ValueError("window length must be a multiple of the slide")
    step, block = slide * MICROS, 4 * length * MICROS
    first = F.col("_pane") - F.lit(length * MICROS - step)
    start = lambda c: c - F.pmod(c, F.lit(block))
    dealt = panes.withColumn("_block", F.explode(F.sequence(start(first), start(F.col("_pane")), F.lit(block))))
    limits = [F.col("_earliest")] if "_earliest" in panes.columns else []
    spans = (dealt.repartition("_block", *keys).withColumn("_from", F.greatest(first, F.col("_block"), *limits))
             .withColumn("_until", F.least(F.col("_pane") + F.lit(step), F.col("_block") + F.lit(block))))
    return spans.where("_from < _until") if limits else spans


def pane_sums(panes: DataFrame, keys: list[str], measures: list[str], length: int, slide: int) -> DataFrame:
    """Add up pane rows (``_pane``) per key and window start (``_ws``).

    Whole numbers are added where a pane enters the windows and taken off where it
    leaves them, so a pane costs two rows and not one for each of its windows.
    Fractions would gather rounding errors that way; they are added up per window.
    """
    if not all(isinstance(panes.schema[m].dataType, IntegralType) for m in measures):
        return by_window(panes, keys, length, slide).groupBy("_block", "_ws", *keys).agg(*[F.sum(m).alias(m) for m in measures])
    totals = ["_panes", *measures]
    entry = lambda at, sign: F.struct(F.col(at).alias("_ws"), *[(F.col(m) * F.lit(sign)).alias(m) for m in totals])
    changes = (_dealt(panes.withColumn("_panes", F.lit(1)), keys, length, slide)
               .select("_block", *keys, F.inline(F.array(entry("_from", 1), entry("_until", -1))))
               .groupBy("_block", *keys, "_ws").agg(*[F.sum(m).alias(m) for m in totals]))
    order = Window.partitionBy("_block", *keys).orderBy("_ws")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = changes.select(*keys, "_ws", F.lead("_ws").over(order).alias("_next"), *[F.sum(m).over(so_far).alias(m) for m in totals])
    step = F.lit(slide * MICROS)
    return runs.where("_panes > 0").select(
        F.explode(F.sequence("_ws", F.col("_next") - step, step)).alias("_ws"), *keys, *measures)


def sliding_sums(df: DataFrame, ts: str, keys: list[str], measures: dict[str, Column],
                 length: int, slide: int) -> DataFrame:
    """Sum additive ``measures`` per key over sliding windows on ``ts``.

    Stage one aggregates per (pane, keys) with map-side partial aggregation.
    The pane totals are then dealt by key and time block and added up per window.
    Returns ``window_start``, ``window_end``, the keys and the measures;
    empty windows give no rows.
    """
    panes = (df.withColumn("_pane", bucket_micros(ts, slide))
             .groupBy("_pane", *keys)
             .agg(*[expr.alias(name) for name, expr in measures.items()]))
    return pane_sums(panes, keys, list(measures), length, slide).select(
        F.timestamp_micros("_ws").alias("window_start"),
        F.timestamp_micros(F.col("_ws") + F.lit(length * MICROS)).alias("window_end"),
        *keys, *measures)
