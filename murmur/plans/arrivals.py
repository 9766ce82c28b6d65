"""Collector reports over the arrival times of landed statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmur.operators import arrivals as AR
from murmur.operators import posts as P
from murmur.sources.tables import Tables

#: Post count after which the trends collector stops.
TRENDS_POST_LIMIT = 60_000
#: Post count after which the JSON collector stops.
JSON_POST_LIMIT = 10_000


def running_post_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each non-empty 5 s arrival batch, the statuses received so far."""
    return AR.arrival_batches(Tables(spark, data_dir).statuses, "ingested_at", 5)


def bounded_collection(spark: SparkSession, data_dir: str, limit: int = TRENDS_POST_LIMIT
                       ) -> DataFrame:
    """The 5 s batches processed before the total first exceeds ``limit``."""
    return AR.bounded_batches(running_post_total(spark, data_dir), limit)


def late_status_report(spark: SparkSession, data_dir: str, delay_seconds: int = 600
                       ) -> DataFrame:
    """Posts that arrive behind a 10-minute event-time watermark."""
    return AR.late_posts(P.resolve_retweets(Tables(spark, data_dir).statuses), delay_seconds)


def collected_statuses(spark: SparkSession, data_dir: str, limit: int = JSON_POST_LIMIT
                       ) -> DataFrame:
    """Rows a bounded collector saves in 10 s batches, with their batch start."""
    return AR.collected_rows(Tables(spark, data_dir).statuses, limit, 10)


def collect_statuses_to_json(spark: SparkSession, data_dir: str, out_dir: str,
                             limit: int = JSON_POST_LIMIT) -> DataFrame:
    """Save the collected batches as JSON (one file per batch folder) and return them."""
    rows = collected_statuses(spark, data_dir, limit)
    AR.write_batches_as_json(rows, out_dir)
    return rows
