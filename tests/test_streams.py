"""Streaming jobs replayed from files equal their batch forms."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

from pyspark.sql import functions as F

from murmur.operators.watermarks import watermarked_window_sums
from murmur.sources.tables import STATUS_SCHEMA
from murmur.streaming import jobs as J

EPOCH = dt.datetime(2024, 1, 1)
# One list of (seconds after EPOCH, word) per arrival batch; the fourth is late.
FILES = [[(1, "a"), (6, "a")], [(60, "b")], [(120, "b")], [(2, "late")], [(300, "z")]]
EXPECTED = {(-5, "a", 1), (0, "a", 2), (5, "a", 1), (55, "b", 1), (60, "b", 1),
            (115, "b", 1), (120, "b", 1)}


def _rows(spark, i, rows):
    return spark.createDataFrame(
        [(EPOCH + dt.timedelta(seconds=s), w, EPOCH + dt.timedelta(seconds=5 * i)) for s, w in rows],
        "created_at timestamp, word string, ts timestamp")


def test_watermarked_windows_stream_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="murmur-stream-")
    src = os.path.join(root, "in")
    for i, rows in enumerate(FILES):
        _rows(spark, i, rows).coalesce(1).write.mode("append").parquet(src)
        time.sleep(1.1)  # file modification times set the replay order
    stream = (spark.readStream.schema("created_at timestamp, word string, ts timestamp")
              .option("maxFilesPerTrigger", 1).parquet(src))
    agg = J.watermarked_top_words(stream, "0 seconds", "10 seconds", "5 seconds")
    q = (agg.select(F.col("w.start").alias("ws"), "word", "total_count")
         .writeStream.outputMode("append").format("memory").queryName("wm_counts")
         .option("checkpointLocation", os.path.join(root, "ckpt")).start())
    q.processAllAvailable()
    q.stop()
    got = {(int((r.ws - EPOCH).total_seconds()), r.word, r.total_count)
           for r in spark.table("wm_counts").collect()}
    assert got == EXPECTED

    table = None
    for i, rows in enumerate(FILES):
        part = _rows(spark, i, rows)
        table = part if table is None else table.unionByName(part)
    sums = watermarked_window_sums(table.withColumn("one", F.lit(1)), "ts", "created_at",
                                   ["word"], "one", 0, 10, 5, 5)
    batch = {(int((r.window_start - EPOCH).total_seconds()), r.word, r.total)
             for r in sums.collect()}
    # The batch replay also holds the windows the stream never closed.
    assert EXPECTED <= batch
    assert {b for b in batch if b[1] == "late"} == set()
    assert {b for b in batch if b[1] != "z"} == EXPECTED


def test_top_words_stream_writes_closed_windows_once(spark):
    """Repeats count once, and a restart leaves the written windows as they are."""
    root = tempfile.mkdtemp(prefix="murmur-top-words-")
    once = {"availableNow": True}

    def deliver(*posts):
        rows = [(i, EPOCH + dt.timedelta(seconds=s), EPOCH + dt.timedelta(seconds=s + 1), text) for i, s, text in posts]
        frame = spark.createDataFrame(rows, "status_id long, created_at timestamp, ingested_at timestamp, text string")
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in STATUS_SCHEMA if f.name not in frame.columns]
        frame.select("*", *missing).select(STATUS_SCHEMA.names).coalesce(1).write.mode("append").parquet(f"{root}/in")

    def replay():
        J.start_first_arrivals(J.read_status_stream(spark, f"{root}/in", "parquet"), f"{root}/first",
                               f"{root}/first-state", once).awaitTermination()
        J.start_stream_top_words(J.read_status_stream(spark, f"{root}/first", "parquet"), [], [], f"{root}/top",
                                 f"{root}/top-state", once).awaitTermination()
        return sorted((r.window_start, r.rank, r.word, r.total_count)
                      for r in spark.read.parquet(f"{root}/top").collect())

    deliver((1, 0, "cat cat dog #x #y"), (1, 0, "cat cat dog #x #y"), (2, 0, "dog"))
    deliver((3, 7200, "bird"))
    found = replay()
    assert len(found) == 120
    assert {row[1:] for row in found} == {(1, "dog", 3), (2, "cat", 2)}
    assert replay() == found


def test_late_rows_are_cut_before_windows_are_made(spark, capsys):
    rows = _rows(spark, 0, FILES[0]).unionByName(_rows(spark, 1, FILES[1])).withColumn("one", F.lit(1))
    watermarked_window_sums(rows, "ts", "created_at", ["word"], "one", 0, 10, 5, 5).explain()
    plan = capsys.readouterr().out
    assert plan.index("explode(sequence(_ws") < plan.index("HashAggregate")  # windows come after the last sum
