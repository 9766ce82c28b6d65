"""A collector that saves landed statuses until it has enough."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from murmur.sources.tables import JSON_TIMESTAMP


def collect_statuses(statuses: DataFrame, output: str, checkpoint: str, limit: int | None = None,
                     trigger: dict | None = None, report: Callable[[int], None] = print) -> None:
    """Save each batch of a status stream as JSON and report the running total.

    Stops after the batch with which the total first exceeds ``limit``; later
    statuses stay unread.  Batches and totals are stored by batch number, so a
    replayed batch counts once and a restart goes on from the last total.
    """
    spark = statuses.sparkSession
    complete = threading.Event()

    def total_after(batch_id: int) -> int:
        if batch_id < 0:
            return 0
        return spark.read.schema("total long").parquet(f"{output}/totals/batch_id={batch_id}").first().total

    def save(batch: DataFrame, batch_id: int) -> None:
        total = total_after(batch_id - 1)
        if limit is not None and total > limit:
            complete.set()
            raise RuntimeError("the collection is complete")  # leaves the batch unread
        batch.persist()
        batch.write.mode("overwrite").option("timestampFormat", JSON_TIMESTAMP).json(
            f"{output}/statuses/batch_id={batch_id}")
        total += batch.count()
        batch.unpersist()
        spark.createDataFrame([(total,)], "total long").write.mode("overwrite").parquet(
            f"{output}/totals/batch_id={batch_id}")
        report(total)
        if limit is not None and total > limit:
            complete.set()

    query = (statuses.writeStream.foreachBatch(save).option("checkpointLocation", checkpoint)
             .trigger(**(trigger or {"processingTime": "5 seconds"})).start())
    try:
        while not query.awaitTermination(1):
            if complete.is_set():
                query.stop()
    except StreamingQueryException:
        if not complete.is_set():
            raise
