"""Streaming reports that give each sliding window once, when it has closed.

The windows that close in a batch are written to the folder of that batch, so a
batch that is replayed after a stop replaces its windows and adds nothing.

A window closes when later rows arrive.  Where no more will come, ``until_end``
and ``end_stream`` add a last row, which closes the windows that are still open.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from murmur.functions.lookups import Lexicon
from murmur.functions.windows import MICROS, bucket_start
from murmur.operators import posts as P
from murmur.operators import sentiment as SE
from murmur.operators import trends as TR
from murmur.operators.ranking import top_k_within
from murmur.sources import log as LOG
from murmur.streaming.jobs import resolved_stream

#: How far behind the latest row a window's last rows may arrive.
ARRIVAL_DELAY_SECONDS = 10
ARRIVAL_DELAY = f"{ARRIVAL_DELAY_SECONDS} seconds"

#: Later than any post.  Windows of this time never close, so last rows appear in no report.
_END = dt.datetime(9999, 1, 1)
LAST_STATUS = {"status_id": -1, "created_at": _END, "ingested_at": _END, "text": "end"}
LAST_MESSAGE = {"topic": LOG.DEFAULT_TOPIC, "partition": -1, "offset": -1, "timestamp": _END,
                "value": bytearray(b'{"text": "end"}')}


def until_end(rows: DataFrame, folder: str) -> DataFrame:
    """A stream that also reads the last row which ``end_stream`` writes to ``folder``."""
    spark = rows.sparkSession
    spark.createDataFrame([], rows.schema).write.mode("ignore").parquet(folder)
    return rows.unionByName(spark.readStream.schema(rows.schema).parquet(folder))


def end_stream(rows: DataFrame, last: dict, folder: str) -> None:
    """Close all windows of the reports on ``until_end(rows, folder)`` when they next run."""
    rows.sparkSession.createDataFrame([last], rows.schema).write.mode("append").parquet(folder)


def closed_sums(rows: DataFrame, ts: str, keys: list[str], measures: dict[str, Column], length: int,
                slide: int) -> DataFrame:
    """Sum ``measures`` per key over sliding windows; a window comes out when it closes.

    ``rows`` have a watermark on ``ts``.  Set it before any filter: rows that a
    report leaves out still show how far time has come.

    Rows are counted per pane first, so the state holds no row once per window.
    """
    panes = (rows.groupBy(F.window(ts, f"{slide} seconds").alias("pane"), *keys)
             .agg(*[total.alias(name) for name, total in measures.items()]))
    windows = F.window("pane", f"{length} seconds", f"{slide} seconds").alias("w")
    return (panes.groupBy(windows, *keys).agg(*[F.sum(name).alias(name) for name in measures])
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, *measures))


def write_windows(closed: DataFrame, finish: Callable[[DataFrame], DataFrame], output: str, checkpoint: str,
                  trigger: dict | None = None, show: bool = False) -> StreamingQuery:
    """Finish the windows that closed in a batch, write them and, with ``show``, print them."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        done = finish(batch).persist()
        done.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
        if show:
            for row in done.orderBy("window_start").toLocalIterator():
                print(*row)
        done.unpersist()
        batch.unpersist()

    return (closed.writeStream.outputMode("append").foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"})).start())


def start_preview(first: DataFrame, output: str, checkpoint: str, rows: int = 10,
                  trigger: dict | None = None) -> StreamingQuery:
    """Print up to ``rows`` posts of each 10 s window, every 5 s, as the window closes."""
    posts = resolved_stream(first.withWatermark("ingested_at", ARRIVAL_DELAY))
    held = (posts.groupBy(F.window("ts", "10 seconds", "5 seconds").alias("w"), "post_id")
            .agg(F.first("text").alias("text"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "post_id", "text"))
    return write_windows(held, lambda batch: top_k_within(batch, ["window_start"], [F.asc("post_id")], rows),
                         output, checkpoint, trigger, show=True)


def start_trend_breakdowns(first: DataFrame, stop: list[str], rules, output: str, checkpoint: str,
                           trigger: dict | None = None, as_json: bool = False) -> StreamingQuery:
    """Top ten words per 900 s window every 15 s of arrival time, each with its breakdown.

    ``first`` streams the folder that ``start_first_arrivals`` writes.  With
    ``as_json`` the breakdowns are JSON documents, which are printed too.

    Each batch counts its facts per 15 s into ``<output>/panes``, and the windows that
    it closes are added up from there into ``<output>/windows``.  ``<output>/times``
    tells how far time has come.  So the stream keeps no state, and however many
    posts a batch brings, they are counted as in a table.
    """
    spark = first.sparkSession
    spark.createDataFrame([], "latest timestamp").write.mode("ignore").parquet(f"{output}/times/batch_id=-1")

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Posts that a report leaves out still show how far time has come.
        batch.agg(F.max("ingested_at").alias("latest")).write.mode("overwrite").parquet(f"{output}/times/batch_id={batch_id}")
        until = F.max(F.unix_micros("latest")) - F.lit(ARRIVAL_DELAY_SECONDS * MICROS)
        times = spark.read.schema("latest timestamp, batch_id int").parquet(f"{output}/times")
        before, now = (times.where(F.col("batch_id") < n).agg(F.coalesce(until, F.lit(0))).first()[0]
                       for n in (batch_id, batch_id + 1))
        at = lambda micros: F.timestamp_micros(F.lit(micros))
        # Late posts count no more once their 15 s have closed.
        posts = resolved_stream(batch).where(F.col("ts") >= at(before - before % (15 * MICROS)))
        facts = TR.facts_of(TR.trend_posts(posts, stop, rules)).withColumn("ts", bucket_start("ts", 15))
        (facts.groupBy("ts", "word", "hashtag", "is_retweet").agg(F.count(F.lit(1)).alias("count"))
         .write.mode("overwrite").parquet(f"{output}/panes/batch_id={batch_id}"))
        # A window closes when time has come to its end.
        panes = spark.read.schema("ts timestamp, word string, hashtag string, is_retweet boolean, count long").parquet(
            f"{output}/panes").where((F.col("ts") > at(before - 900 * MICROS)) & (F.col("ts") < at(now)))
        end = F.unix_micros("window_end")
        done = TR.breakdowns_of_panes(panes, 10, 900, 15).where((end > before) & (end <= now))
        if as_json:
            done = TR.window_breakdown_json(done)
        done.write.mode("overwrite").parquet(f"{output}/windows/batch_id={batch_id}")
        if as_json:
            for row in spark.read.parquet(f"{output}/windows/batch_id={batch_id}").orderBy("window_start", "rank").toLocalIterator():
                print(*row)

    return (first.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"})).start())


def start_topic_sentiment(first: DataFrame, phrases: list[tuple[int, list[str]]], lexicon: Lexicon, output: str,
                          checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Posts, reposts and mean polarity per tracked phrase and 300 s window every 30 s."""
    matched = P.matching_posts(first.withWatermark("ingested_at", ARRIVAL_DELAY), phrases)
    sums = closed_sums(SE.phrase_polarity(matched, lexicon), "ts", ["phrase_id"], SE.phrase_measures(), 300, 30)
    return write_windows(sums, SE.mean_phrase_polarity, output, checkpoint, trigger)


def start_sentiment_report(messages: DataFrame, lexicon: Lexicon, stop: list[str], output: str, checkpoint: str,
                           trigger: dict | None = None) -> list[StreamingQuery]:
    """Ranked words (``words``) and message counts (``messages``) per 300 s window every 30 s.

    Message counts include the messages that could not be decoded, which are
    also counted apart, and are printed as their window closes.
    """
    messages = messages.withWatermark("timestamp", ARRIVAL_DELAY)
    posts, _ = LOG.decode_messages(messages)
    words = SE.post_word_rows(SE.tokenised_posts(SE.enriched_posts(posts, lexicon), stop))
    sums = closed_sums(words, "ts", ["word"], SE.fact_measures(), 300, 30)
    counts = closed_sums(LOG.parse_messages(messages), "ts", [], {
        "messages": F.count(F.lit(1)), "undecodable": F.count("reason")}, 300, 30)
    return [write_windows(sums, SE.ranked_window_words, f"{output}/words", f"{checkpoint}/words", trigger),
            write_windows(counts, lambda batch: batch, f"{output}/messages", f"{checkpoint}/messages", trigger, show=True)]
