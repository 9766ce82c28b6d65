"""Streaming jobs run over a folder of tables, and final results of others.

Most jobs start their stream, read all there is and return what it wrote.
Windowed reports are then resumed with a last row, which closes their windows.
Previews and event-time top words come from the tables instead.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from murmur.functions.lookups import lexicon_from_table, phrase_list, singular_rule_list, stop_set
from murmur.operators import posts as P
from murmur.operators import trends as TR
from murmur.operators.ranking import top_k_counted
from murmur.operators.watermarks import watermarked_window_sums
from murmur.session import checkpoint_dir, written
from murmur.sources import log as LOG
from murmur.sources.tables import Tables, table_path
from murmur.streaming import jobs as J
from murmur.streaming import reports as R

#: Stop when everything that has arrived so far is read.
ALL_THERE_IS = {"availableNow": True}


def preview_text_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved text of every post in 10 s arrival windows sliding every 5 s."""
    return J.preview_windows(P.resolve_retweets(Tables(spark, data_dir).statuses))


def _trend_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return written(TR.trend_posts(P.resolve_retweets(t.statuses), stop_set(t.stop_words),
                                  singular_rule_list(t.singular_rules), ["created_at"]), "trend-posts")


def _streamed_top_words(posts: DataFrame, delay_seconds: int, k: int) -> DataFrame:
    sums = watermarked_window_sums(TR.post_word_weights(posts, ["created_at"]), "ts", "created_at", ["word"],
                                   "n_hashtags", delay_seconds, 900, 15, 5)
    top = top_k_counted(sums.withColumnRenamed("total", "total_count"), "window_start", "total_count", "word", k)
    return top.select("window_start", F.col("rank").cast("int").alias("rank"), "word",
                      "total_count")


def stream_top_words(spark: SparkSession, data_dir: str, delay_seconds: int = 600,
                     k: int = 10) -> DataFrame:
    """Top words per 900 s event-time window every 15 s, late facts cut by a watermark."""
    return _streamed_top_words(_trend_posts(spark, data_dir), delay_seconds, k)


def trend_corrections(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """What late posts change in the top words that the stream gave for each window."""
    posts = _trend_posts(spark, data_dir)
    complete = TR.top_words_by_window(posts.withColumn("ts", F.col("created_at")), k)
    return TR.top_word_corrections(_streamed_top_words(posts, 600, k), complete)


def _folder(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def _run_to_end(rows: DataFrame, last: dict, folder: str, start: Callable[[DataFrame], list[StreamingQuery]]) -> None:
    """Run windowed reports over all rows there are, then resume them with a last row, which closes their windows."""
    def resume() -> None:
        for query in start(R.until_end(rows, f"{folder}/end")):
            query.awaitTermination()

    resume()
    R.end_stream(rows, last, f"{folder}/end")
    resume()


def _first_arrivals(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    statuses = J.read_status_stream(spark, table_path(data_dir, "statuses"), "parquet")
    J.start_first_arrivals(statuses, f"{folder}/first", f"{folder}/first-state", ALL_THERE_IS).awaitTermination()
    return J.read_status_stream(spark, f"{folder}/first", "parquet")


def trend_breakdown_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten words per 900 s window every 15 s, each with its hashtag-by-repost breakdown."""
    t, folder = Tables(spark, data_dir), _folder(spark, "trend-breakdowns")
    stop, rules = stop_set(t.stop_words), singular_rule_list(t.singular_rules)
    _run_to_end(_first_arrivals(spark, data_dir, folder), R.LAST_STATUS, folder, lambda first: [
        R.start_trend_breakdowns(first, stop, rules, folder, f"{folder}/state", ALL_THERE_IS)])
    return spark.read.parquet(f"{folder}/windows").drop("batch_id")


def trend_breakdown_json_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The windowed breakdowns as one JSON document per top word."""
    return TR.window_breakdown_json(trend_breakdown_windows(spark, data_dir))


def topic_sentiment_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts, reposts and mean polarity per tracked phrase and 300 s window every 30 s."""
    t, folder = Tables(spark, data_dir), _folder(spark, "topic-sentiment")
    phrases, lexicon = phrase_list(t.tracked_phrases), lexicon_from_table(t.sentiment_lexicon)
    _run_to_end(_first_arrivals(spark, data_dir, folder), R.LAST_STATUS, folder, lambda first: [
        R.start_topic_sentiment(first, phrases, lexicon, f"{folder}/windows", f"{folder}/state", ALL_THERE_IS)])
    return spark.read.parquet(f"{folder}/windows").drop("batch_id")


def sentiment_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 300 s window every 30 s and word: facts, polarity sum, reposts, posts and rank.

    Prints how many messages each window has, and how many of them could not be decoded.
    """
    t, folder = Tables(spark, data_dir), _folder(spark, "sentiment-report")
    lexicon, stop = lexicon_from_table(t.sentiment_lexicon), stop_set(t.stop_words)
    messages = J.read_log_stream(spark, table_path(data_dir, "post_messages"))
    _run_to_end(messages, R.LAST_MESSAGE, folder, lambda rows: R.start_sentiment_report(
        rows, lexicon, stop, folder, f"{folder}/state", ALL_THERE_IS))
    return spark.read.parquet(f"{folder}/words").drop("batch_id")


def stream_word_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 300 s window every 30 s and word: polarity count, mean, deviation, variance.

    Streams the log and prints how many messages could not be decoded.
    """
    t, folder = Tables(spark, data_dir), _folder(spark, "word-polarity")
    messages = J.read_log_stream(spark, table_path(data_dir, "post_messages"))
    for query in J.start_stream_word_polarity(messages, lexicon_from_table(t.sentiment_lexicon), stop_set(t.stop_words),
                                              folder, f"{folder}/state", ALL_THERE_IS):
        query.awaitTermination()
    print("undecodable messages:", spark.read.parquet(f"{folder}/undecodable").count())
    return J.latest_word_polarity(spark, folder)


def _relayed(spark: SparkSession, data_dir: str, chosen: Callable[[DataFrame], DataFrame]) -> DataFrame:
    folder = _folder(spark, "relay")
    statuses = J.read_status_stream(spark, table_path(data_dir, "statuses"), "parquet")
    J.start_relay(statuses, chosen, folder, f"{folder}/state", trigger=ALL_THERE_IS).awaitTermination()
    return J.relayed_messages(spark, folder)


def relay_posts_to_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream statuses to the message log if they match a tracked phrase."""
    phrases = phrase_list(Tables(spark, data_dir).tracked_phrases)
    return _relayed(spark, data_dir, lambda first: P.matching_posts(first, phrases))


def relay_geotagged_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream geolocated statuses inside the whole-globe box to the message log."""
    return _relayed(spark, data_dir, lambda first: P.resolve_retweets(first, extra=["coordinates"]).where(P.inside_box()))


def live_log_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the message log as a stream and return the decoded posts it saw.

    The log here is a Parquet table replayed once (``availableNow``); against
    a broker, ``read_log_stream(servers=...)`` subscribes from the latest
    offsets instead.
    """
    root = _folder(spark, "log-consumer")
    stream = J.read_log_stream(spark, path=table_path(data_dir, "post_messages"))
    posts, _ = LOG.decode_messages(stream)
    query = (posts.writeStream.format("parquet").option("path", f"{root}/posts")
             .option("checkpointLocation", f"{root}/state")
             .trigger(**ALL_THERE_IS).start())
    query.awaitTermination()
    return spark.read.schema(posts.schema).parquet(f"{root}/posts")
