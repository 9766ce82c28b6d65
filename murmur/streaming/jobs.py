"""Streaming jobs: preview windows, trend and sentiment windows, relays, ingest."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from murmur.functions.lookups import Lexicon
from murmur.operators import posts as P
from murmur.operators import sentiment as SE
from murmur.operators import trends as TR
from murmur.operators.ranking import top_k_within
from murmur.sources import log as LOG
from murmur.sources.tables import MESSAGE_SCHEMA, STATUS_SCHEMA


def read_status_stream(spark: SparkSession, path: str, fmt: str = "json",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed status files as a stream, read with the declared schema."""
    reader = spark.readStream.schema(STATUS_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(watched(path))


def read_log_stream(spark: SparkSession, path: str | None = None, servers: str | None = None,
                    topic: str = LOG.DEFAULT_TOPIC, starting: str = "latest",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The message log as a stream: Kafka when ``servers`` is given, else a Parquet folder."""
    if servers:
        return LOG.read_kafka_stream(spark, servers, topic, starting)
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(watched(path))


def watched(path: str) -> str:
    """A path that a stream may read whether it is a folder or a single ``.parquet`` file.

    Streams take single files only by a pattern.
    """
    return f"{path.rstrip('/')[:-1]}[t]" if path.rstrip("/").endswith(".parquet") else path


def start_first_arrivals(statuses: DataFrame, output: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Write each status once to a Parquet folder: the earliest delivery of the batch that brings it first.

    Reports that read the folder need not look for repeats themselves.  Later
    deliveries are looked up in the folder, within the range of ids in the batch,
    so the stream keeps no state.
    """
    spark = statuses.sparkSession
    spark.createDataFrame([], STATUS_SCHEMA).write.mode("ignore").parquet(f"{output}/batch_id=-1")

    def land(batch: DataFrame, batch_id: int) -> None:
        landed = spark.read.schema("status_id long, batch_id int").parquet(output)
        if not landed.where(F.col("batch_id") == batch_id).isEmpty():
            return  # a replay of a batch that was written before a stop
        low, high = batch.agg(F.min("status_id"), F.max("status_id")).first()
        known = landed.where(F.col("status_id").between(low, high))
        (P.first_deliveries(batch).join(known, "status_id", "left_anti")
         .write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}"))

    return (statuses.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"})).start())


def resolved_stream(first: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Stream form of ``resolve_retweets``, of the first arrival of each status."""
    return (first.where(P.has_text(F.col("text")))
            .select(F.col("status_id").alias("post_id"), F.col("ingested_at").alias("ts"),
                    "created_at", F.col("retweeted_status").isNotNull().alias("is_retweet"),
                    P.resolved_text(F.col("text"), F.col("retweeted_status.text")).alias("text"),
                    *(extra or [])))


# ---------------------------------------------------------------- preview


def preview_windows(posts: DataFrame, length: str = "10 seconds", slide: str = "5 seconds"
                    ) -> DataFrame:
    """Each post in the two arrival windows that hold it (no aggregation)."""
    w = F.window("ts", length, slide)
    return posts.select(w.start.alias("window_start"), w.end.alias("window_end"),
                        "post_id", "text")


# ---------------------------------------------------------------- trends


def watermarked_top_words(facts: DataFrame, delay: str = "10 minutes",
                          length: str = "900 seconds", slide: str = "15 seconds") -> DataFrame:
    """Per event-time window and word, fact counts; windows close on the watermark."""
    return (facts.withWatermark("created_at", delay)
            .groupBy(F.window("created_at", length, slide).alias("w"), "word")
            .agg(F.count(F.lit(1)).alias("total_count")))


def write_ranked_windows(output: str, k: int = 10):
    """``foreachBatch`` sink: rank the windows that closed; a replayed batch replaces its own."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        counts = batch.select(F.col("w.start").alias("window_start"), "word", "total_count")
        top = top_k_within(counts, ["window_start"], [F.desc("total_count"), F.asc("word")], k)
        (top.select("window_start", F.col("rank").cast("int").alias("rank"), "word", "total_count")
         .write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}"))
    return sink


def trend_fact_stream(first: DataFrame, stop: list[str], rules) -> DataFrame:
    """Trend facts of a stream of first arrivals at their post's ``created_at``."""
    posts = resolved_stream(first).select(
        "post_id", F.col("created_at").alias("ts"), "is_retweet", "text")
    return TR.facts_of(TR.trend_posts(posts, stop, rules)).withColumnRenamed("ts", "created_at")


def start_stream_top_words(first: DataFrame, stop: list[str], rules, output: str,
                           checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Ten top words per 900 s event-time window; each window written once it closes.

    ``first`` streams the folder that ``start_first_arrivals`` writes.
    """
    agg = watermarked_top_words(trend_fact_stream(first, stop, rules))
    writer = (agg.writeStream.outputMode("append").foreachBatch(write_ranked_windows(output))
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


# ---------------------------------------------------------------- sentiment


def sentiment_fact_stream(messages: DataFrame, lexicon: Lexicon, stop: list[str]) -> DataFrame:
    """Sentiment facts of a message stream (undecodable messages dropped)."""
    posts, _ = LOG.decode_messages(messages)
    return SE.sentiment_facts(SE.tokenised_posts(SE.enriched_posts(posts, lexicon), stop))


def word_polarity_windows(facts: DataFrame, length: str = "300 seconds",
                          slide: str = "30 seconds") -> DataFrame:
    """Running per-window word polarity statistics (no late data is dropped)."""
    w = F.window("ts", length, slide)
    return facts.groupBy(w.start.alias("window_start"), "word").agg(
        F.count(F.lit(1)).alias("count"), F.avg("polarity").alias("mean"),
        F.stddev_samp("polarity").alias("stdev"), F.var_samp("polarity").alias("variance"))


def start_stream_word_polarity(messages: DataFrame, lexicon: Lexicon, stop: list[str], output: str,
                               checkpoint: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Update per-window word statistics as messages arrive; keep undecodable ones aside.

    ``latest_word_polarity`` reads the statistics; ``<output>/undecodable`` holds
    the messages that were dropped.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/stats/batch_id={batch_id}")

    _, bad = LOG.decode_messages(messages)
    stats = (word_polarity_windows(sentiment_fact_stream(messages, lexicon, stop)).writeStream.outputMode("update")
             .foreachBatch(sink).option("checkpointLocation", f"{checkpoint}/stats"))
    dropped = (bad.writeStream.format("parquet").option("path", f"{output}/undecodable")
               .option("checkpointLocation", f"{checkpoint}/undecodable"))
    trig = trigger or {"processingTime": "1 second"}
    return [stats.trigger(**trig).start(), dropped.trigger(**trig).start()]


def latest_word_polarity(spark: SparkSession, output: str) -> DataFrame:
    """Each window and word as its last update left it."""
    updates = spark.read.parquet(f"{output}/stats")
    values = [c for c in updates.columns if c not in ("window_start", "word", "batch_id")]
    return (updates.groupBy("window_start", "word").agg(F.max_by(F.struct(*values), "batch_id").alias("last"))
            .select("window_start", "word", "last.*"))


# ---------------------------------------------------------------- relays


def relay_messages(posts: DataFrame) -> DataFrame:
    """``post_id, key, value`` log messages for posts carrying ``text, is_retweet``."""
    return posts.select("post_id", F.lit(None).cast("binary").alias("key"),
                        LOG.encode_post_message(F.col("text"), F.col("is_retweet")).alias("value"))


def start_relay(statuses: DataFrame, chosen: Callable[[DataFrame], DataFrame], output: str, checkpoint: str,
                servers: str | None = None, topic: str = LOG.DEFAULT_TOPIC, trigger: dict | None = None) -> StreamingQuery:
    """Send a message for each post that ``chosen`` keeps of a status stream, once.

    ``chosen`` turns a table of statuses, one delivery each, into posts with
    ``post_id, text, is_retweet``.  Messages go to Kafka (``servers``) or to a
    log folder that ``relayed_messages`` reads.

    ``<output>/seen`` is a ledger of the statuses of every batch that has been
    sent.  Later deliveries are looked up there, within the range of ids in the
    batch, so old parts of the ledger are skipped.  A batch that is replayed after
    a stop is not sent again if it is in the ledger.  Only a stop between
    Kafka's acknowledgement and the ledger's can repeat a batch.
    """
    spark = statuses.sparkSession

    def send(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        first = P.first_deliveries(batch)
        low, high = batch.agg(F.min("status_id"), F.max("status_id")).first()
        if batch_id:
            ledger = spark.read.schema("status_id long, batch_id int").parquet(f"{output}/seen")
            if ledger.where(F.col("batch_id") == batch_id).isEmpty():
                first = first.join(ledger.where(F.col("status_id").between(low, high)), "status_id", "left_anti")
            else:
                return
        messages = relay_messages(chosen(first))
        if servers:
            (messages.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", servers)
             .option("topic", topic).save())
        else:
            (messages.withColumn("topic", F.lit(topic)).write.mode("overwrite")
             .parquet(f"{output}/messages/batch_id={batch_id}"))
        first.select("status_id").write.mode("overwrite").parquet(f"{output}/seen/batch_id={batch_id}")
        batch.unpersist()

    return (statuses.writeStream.foreachBatch(send).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 second"})).start())


def relayed_messages(spark: SparkSession, output: str, topic: str = LOG.DEFAULT_TOPIC) -> DataFrame:
    """``post_id, key, value`` of the messages that a relay has written to a log folder."""
    log = spark.read.schema("post_id long, key binary, value string, topic string").parquet(f"{output}/messages")
    return log.where(F.col("topic") == topic).select("post_id", "key", "value")


# ---------------------------------------------------------------- ingest


def start_ingest(statuses: DataFrame, staging: str, quarantine: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Land usable status rows per micro-batch; rows without text go to quarantine.

    Each micro-batch overwrites its own ``batch_id`` folder, so a batch that is
    replayed after a restart replaces its earlier output instead of adding to it.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        good = batch.where(P.has_text(F.col("text")))
        bad = batch.where(~P.has_text(F.col("text")) | F.col("text").isNull())
        good.write.mode("overwrite").parquet(f"{staging}/batch_id={batch_id}")
        bad.write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")

    return (statuses.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def clean_status_table(staged: DataFrame) -> DataFrame:
    """One row per status from landed rows: earliest delivery, flattened repost fields."""
    first = P.first_deliveries(staged, ["created_at", "user_id", "screen_name", "lang", "text",
                                        "retweeted_status"])
    return first.select(
        F.col("status_id").alias("post_id"), "created_at", "ingested_at", "user_id",
        "screen_name", "lang", "text", F.col("retweeted_status").isNotNull().alias("is_retweet"),
        F.col("retweeted_status.status_id").alias("original_id"),
        F.col("retweeted_status.text").alias("original_text"))
