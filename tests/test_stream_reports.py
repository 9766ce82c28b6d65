"""Stream reports give the batch results, once per window, and resume after a stop.  All posts are made up."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from murmur.functions.lookups import Lexicon
from murmur.functions.windows import sliding_sums
from murmur.operators import posts as P
from murmur.operators import sentiment as SE
from murmur.operators import trends as TR
from murmur.sources import log as LOG
from murmur.sources.tables import MESSAGE_SCHEMA, STATUS_SCHEMA
from murmur.streaming import jobs as J
from murmur.streaming import reports as R
from murmur.streaming.collector import collect_statuses

START = dt.datetime(2024, 1, 1)
ONCE = {"availableNow": True}
LEXICON = Lexicon(scores={"good": 0.5, "bad": -0.5}, intensities={"very": 1.5}, negations=["not"])


@pytest.fixture(autouse=True)
def few_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def land(spark, folder, *posts):
    """Write (status_id, seconds, text) as one file of statuses."""
    rows = [(i, START + dt.timedelta(seconds=s), START + dt.timedelta(seconds=s), text) for i, s, text in posts]
    frame = spark.createDataFrame(rows, "status_id long, created_at timestamp, ingested_at timestamp, text string")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in STATUS_SCHEMA if f.name not in frame.columns]
    frame.select("*", *missing).select(STATUS_SCHEMA.names).coalesce(1).write.mode("append").parquet(folder)


def send(spark, folder, first_offset, *values):
    """Write (seconds, value) as one file of log messages."""
    rows = [("tweets", 0, first_offset + i, START + dt.timedelta(seconds=s), None, bytearray(v.encode()))
            for i, (s, v) in enumerate(values)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def rows_of(df, *columns):
    return sorted(tuple(map(str, r)) for r in df.select(*columns).collect())


def test_trend_breakdowns_and_topic_sentiment(spark):
    root = tempfile.mkdtemp(prefix="murmur-reports-")
    land(spark, f"{root}/in", (1, 0, "good cat #x #y"), (2, 10, "cat dog"), (3, 20, "not good #x"))
    phrases = [(7, ["cat"]), (8, ["good"])]

    def replay():
        stream = lambda: J.read_status_stream(spark, f"{root}/in", "parquet")
        R.start_trend_breakdowns(stream(), [], [], f"{root}/trends", f"{root}/trends-state", ONCE).awaitTermination()
        R.start_topic_sentiment(stream(), phrases, LEXICON, f"{root}/topics", f"{root}/topics-state",
                                ONCE).awaitTermination()

    def written():
        return [rows_of(spark.read.parquet(f"{root}/{name}"), *columns) for name, columns in (
            ("trends/windows", ("window_start", "window_end", "rank", "word", "total_count", "breakdown")),
            ("topics", ("window_start", "window_end", "phrase_id", "posts", "retweets", "mean_polarity")))]

    statuses = spark.read.parquet(f"{root}/in")
    posts = P.resolve_retweets(statuses)
    trends = rows_of(TR.trend_breakdown_windows(TR.trend_posts(posts, [], [])),
                     "window_start", "window_end", "rank", "word", "total_count", "breakdown")
    topics = rows_of(SE.mean_phrase_polarity(sliding_sums(
        SE.phrase_polarity(P.topic_filter(statuses, phrases), LEXICON), "ts", ["phrase_id"], SE.phrase_measures(), 300, 30)),
        "window_start", "window_end", "phrase_id", "posts", "retweets", "mean_polarity")
    assert ("2024-01-01 00:00:00", "2024-01-01 00:05:00", "8", "2", "0", "0.125") in topics
    replay()
    land(spark, f"{root}/in", (4, 7200, "bird"))  # closes every window of the others
    replay()
    assert written() == [trends, topics]


def test_trend_breakdowns_count_batches_like_tables(spark):
    """No state holds the posts of a batch; late posts count where their 15 s are still open."""
    root = tempfile.mkdtemp(prefix="murmur-reports-")

    def replay(*posts):
        land(spark, f"{root}/in", *posts)
        R.start_trend_breakdowns(J.read_status_stream(spark, f"{root}/in", "parquet"), [], [], f"{root}/trends",
                                 f"{root}/trends-state", ONCE).awaitTermination()
        return {(r.window_start - START).total_seconds(): r.total_count
                for r in spark.read.parquet(f"{root}/trends/windows").where("word = 'cat'").collect()}

    closed = replay((1, 5, "cat"), (2, 40, "dog"))  # time has come to 30 s
    assert closed == {-885.0: 1, -870.0: 1}
    closed = replay((3, 14, "cat"), (4, 31, "cat"), (5, 2000, ""))
    assert closed == {-885.0: 1, -870.0: 1, **{s: 2 for s in range(-855, 15, 15)}, 15.0: 1, 30.0: 1}
    assert not os.path.exists(f"{root}/trends-state/state")


def test_first_arrivals_and_last_rows(spark):
    """The earliest delivery counts, later ones add nothing, and a last row closes the open windows."""
    root = tempfile.mkdtemp(prefix="murmur-arrivals-")

    def arrive():
        J.start_first_arrivals(J.read_status_stream(spark, f"{root}/in", "parquet"), f"{root}/first", f"{root}/first-state",
                               ONCE).awaitTermination()
        return rows_of(spark.read.parquet(f"{root}/first"), "status_id", "ingested_at", "text")

    def report(first):
        R.start_topic_sentiment(R.until_end(first, f"{root}/end"), [(7, ["cat"])], LEXICON, f"{root}/topics",
                                f"{root}/topics-state", ONCE).awaitTermination()
        return rows_of(spark.read.parquet(f"{root}/topics"), "phrase_id", "posts", "mean_polarity")

    land(spark, f"{root}/in", (1, 9, "bad cat"), (1, 2, "good cat"), (2, 5, "dog"))
    kept = [("1", "2024-01-01 00:00:02", "good cat"), ("2", "2024-01-01 00:00:05", "dog")]
    assert arrive() == kept
    land(spark, f"{root}/in", (1, 1, "cat"), (3, 20, "cat"))
    assert arrive() == arrive() == [*kept, ("3", "2024-01-01 00:00:20", "cat")]
    first = J.read_status_stream(spark, f"{root}/first", "parquet")
    assert report(first) == []
    R.end_stream(first, R.LAST_STATUS, f"{root}/end")
    assert report(first) == report(first) == [("7", "2", "0.25")] * 10


def test_sentiment_streams(spark):
    root = tempfile.mkdtemp(prefix="murmur-reports-")
    start = lambda: J.read_log_stream(spark, f"{root}/in")

    def replay():
        for query in (R.start_sentiment_report(start(), LEXICON, [], f"{root}/report", f"{root}/report-state", ONCE)
                      + J.start_stream_word_polarity(start(), LEXICON, [], f"{root}/words", f"{root}/words-state", ONCE)):
            query.awaitTermination()

    send(spark, f"{root}/in", 0, (0, '{"text": "good dog #a #b"}'), (1, "not json"), (2, '{"text": "bad dog"}'))
    replay()
    send(spark, f"{root}/in", 3, (40, '{"text": "very good dog", "retweet": true}'))
    replay()
    messages = spark.read.parquet(f"{root}/in")
    words = SE.tokenised_posts(SE.enriched_posts(LOG.decode_messages(messages)[0], LEXICON), [])
    latest = J.latest_word_polarity(spark, f"{root}/words")
    assert rows_of(latest, *latest.columns) == rows_of(J.word_polarity_windows(SE.sentiment_facts(words)), *latest.columns)
    assert spark.read.parquet(f"{root}/words/undecodable").count() == 1

    expected = SE.sentiment_window_report(words)
    expected = rows_of(expected, *expected.columns)
    send(spark, f"{root}/in", 4, (7200, '{"text": "bird"}'))
    replay()
    columns = ["window_start", "window_end", "word", "facts", "polarity_sum", "retweets", "posts", "rank"]
    assert rows_of(spark.read.parquet(f"{root}/report/words"), *columns) == expected
    counts = {r.window_start: (r.messages, r.undecodable) for r in spark.read.parquet(f"{root}/report/messages").collect()}
    assert counts[START] == (4, 1) and counts[START + dt.timedelta(seconds=30)] == (1, 0)


def test_preview_prints_some_posts_of_each_closed_window(spark, capsys):
    root = tempfile.mkdtemp(prefix="murmur-reports-")
    land(spark, f"{root}/in", *((i, 1, f"post {i}") for i in range(12)), (50, 100, "later"))
    R.start_preview(J.read_status_stream(spark, f"{root}/in", "parquet"), f"{root}/out", f"{root}/state",
                    trigger=ONCE).awaitTermination()
    assert spark.read.parquet(f"{root}/out").groupBy("window_start").count().select("count").collect() == [(10,), (10,)]
    assert capsys.readouterr().out.count("post ") == 20


def test_relay_sends_each_post_once(spark):
    """Repeated deliveries and restarts add no message."""
    root = tempfile.mkdtemp(prefix="murmur-relay-")

    def relay():
        J.start_relay(J.read_status_stream(spark, f"{root}/in", "parquet"), lambda first: P.matching_posts(first, [(1, ["cat"])]),
                      f"{root}/out", f"{root}/state", trigger=ONCE).awaitTermination()
        return sorted((r.post_id, r.key, r.value) for r in J.relayed_messages(spark, f"{root}/out").collect())

    land(spark, f"{root}/in", (1, 0, "a cat"), (1, 9, "a late cat"), (2, 1, "a dog"), (5, 1, None))
    sent = [(1, None, '{"text":"a cat","retweet":false}')]
    assert relay() == relay() == sent
    land(spark, f"{root}/in", (1, 20, "a cat"), (2, 21, "now a cat"), (3, 20, "Cat!"))
    sent.append((3, None, '{"text":"Cat!","retweet":false}'))
    assert relay() == relay() == sent


def test_collector_stops_past_its_limit(spark):
    root = tempfile.mkdtemp(prefix="murmur-collector-")
    for batch, size in enumerate([3, 2, 4, 1]):
        land(spark, f"{root}/in", *((10 * batch + i, batch, "post") for i in range(size)))
        time.sleep(1.1)  # file modification times set the order
    totals = []
    collect = lambda limit: collect_statuses(
        J.read_status_stream(spark, f"{root}/in", "parquet", 1), f"{root}/out", f"{root}/state", limit, ONCE, totals.append)
    collect(5)
    assert totals == [3, 5, 9]
    assert spark.read.json(f"{root}/out/statuses").count() == 9
    collect(5)
    assert totals == [3, 5, 9]
    collect(None)
    assert totals == [3, 5, 9, 10]
