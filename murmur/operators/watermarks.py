"""Batch replay of event-time watermarks over arrival batches.

A stream that reads posts in arrival batches and aggregates by event time
keeps, per batch, a watermark: the largest event time seen in all earlier
batches minus an allowed delay.  A row counts in an event-time window only
if the window ends after the watermark of the row's batch.  These functions
compute the final result of such a stream from a table, so the stream and
its batch replay can be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.functions.windows import MICROS, bucket_micros, pane_sums


def batch_watermarks(rows: DataFrame, arrival: str, event: str, delay_seconds: int,
                     batch_seconds: int) -> DataFrame:
    """``_b, _wm_us`` per arrival batch (``_wm_us`` NULL for the first batch)."""
    per_batch = rows.groupBy(bucket_micros(arrival, batch_seconds).alias("_b")).agg(
        F.max(F.unix_micros(event)).alias("_max"))
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select("_b", (F.max("_max").over(earlier)
                                    - F.lit(delay_seconds * MICROS)).alias("_wm_us"))
    return marks


def watermarked_window_sums(rows: DataFrame, arrival: str, event: str, keys: list[str],
                            weight: str, delay_seconds: int, length: int, slide: int,
                            batch_seconds: int) -> DataFrame:
    """``window_start, *keys, total`` over event-time windows, late rows cut per window."""
    marks = batch_watermarks(rows, arrival, event, delay_seconds, batch_seconds)
    tagged = rows.withColumn("_b", bucket_micros(arrival, batch_seconds)).join(marks, "_b")
    # A row counts in windows starting after (watermark - length).  Rows in time count in
    # all windows of their pane, so they are added up whatever batch they came in.
    pane, step = bucket_micros(event, slide), slide * MICROS
    floor = F.col("_wm_us") - F.lit(length * MICROS)
    earliest = F.greatest(pane - F.lit(length * MICROS - step), floor - F.pmod(floor, F.lit(step)) + F.lit(step))
    panes = (tagged.groupBy(pane.alias("_pane"), earliest.alias("_earliest"), *keys)
             .agg(F.sum(weight).alias("total")))
    return pane_sums(panes, keys, ["total"], length, slide).select(F.timestamp_micros("_ws").alias("window_start"), *keys, "total")
