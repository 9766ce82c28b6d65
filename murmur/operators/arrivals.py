"""Arrival-batch reports: running totals, bounded collection, late posts.

A collector processes statuses in fixed arrival batches (epoch-aligned
buckets of ``ingested_at``).  The per-batch table has one row per non-empty
batch, so its size follows the time span covered, not the data volume; the
running totals over it are computed on that small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.functions.windows import MICROS, bucket_micros
from murmur.sources.tables import JSON_TIMESTAMP


def arrival_batches(rows: DataFrame, ts: str = "ingested_at", seconds: int = 5) -> DataFrame:
    """``batch_start, posts, total`` per non-empty batch, in time order."""
    per_batch = (rows.select(bucket_micros(ts, seconds).alias("_b"))
                 .groupBy("_b").agg(F.count(F.lit(1)).alias("posts")))
    running = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    return per_batch.select(F.timestamp_micros("_b").alias("batch_start"), "posts",
                            F.sum("posts").over(running).alias("total"))


def bounded_batches(batches: DataFrame, limit: int) -> DataFrame:
    """Batches processed before the total first exceeds ``limit`` (that batch kept)."""
    return batches.where(F.col("total") - F.col("posts") <= limit)


def collected_rows(statuses: DataFrame, limit: int = 10_000, seconds: int = 10) -> DataFrame:
    """Status rows of the batches a bounded collector saves, with ``batch_start``."""
    kept = bounded_batches(arrival_batches(statuses, "ingested_at", seconds), limit)
    kept = kept.select(F.unix_micros("batch_start").alias("_b"), "batch_start")
    rows = statuses.withColumn("_b", bucket_micros("ingested_at", seconds))
    return rows.join(kept, "_b").drop("_b").select("batch_start", *statuses.columns)


def write_batches_as_json(collected: DataFrame, path: str) -> None:
    """Write one JSON file per batch, each in its own ``batch=<start>`` folder."""
    folder = F.date_format("batch_start", "yyyyMMdd'T'HHmmss").alias("batch")
    (collected.select("*", folder).repartition("batch")
     .write.mode("overwrite").option("timestampFormat", JSON_TIMESTAMP).partitionBy("batch").json(path))


def late_posts(posts: DataFrame, delay_seconds: int = 600, seconds: int = 5) -> DataFrame:
    """Posts that arrive behind an event-time watermark.

    The watermark of an arrival batch is the largest ``created_at`` of all
    earlier batches minus the delay (none for the first batch).  Returns
    ``post_id, created_at, ts, watermark, lateness_seconds``.
    """
    b = bucket_micros("ts", seconds)
    per_batch = posts.groupBy(b.alias("_b")).agg(F.max("created_at").alias("_max"))
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select("_b", (F.max("_max").over(earlier)
                                    - F.make_dt_interval(secs=F.lit(delay_seconds))).alias("watermark"))
    joined = posts.withColumn("_b", b).join(marks, "_b")
    late = joined.where(F.col("watermark").isNotNull() & (F.col("created_at") < F.col("watermark")))
    lateness = (F.unix_micros("watermark") - F.unix_micros("created_at")) / F.lit(float(MICROS))
    return late.select("post_id", "created_at", "ts", "watermark",
                       lateness.cast("double").alias("lateness_seconds"))
