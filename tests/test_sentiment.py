"""Message decoding, lexicon polarity, sentiment facts and collocations."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from murmur.functions.lookups import Lexicon
from murmur.operators import collocations as CO
from murmur.operators import sentiment as SE
from murmur.sources import log as LOG
from murmur.sources.tables import MESSAGE_SCHEMA

LEXICON = Lexicon(scores={"good": 0.5, "bad": -1.0}, intensities={"very": 1.5},
                  negations=["not"])


@pytest.mark.parametrize("text,expected", [
    ("good", 0.5), ("good bad", -0.25), ("not good", -0.25), ("very good", 0.75),
    ("table", 0.0), ("very very bad", -1.0), ("", 0.0)])
def test_polarity_examples(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(SE.polarity(F.filter(F.split("t", " "), lambda x: x != ""), LEXICON)).first()[0]
    assert got == pytest.approx(expected, abs=1e-12)


def _messages(spark, values):
    ts = dt.datetime(2024, 1, 1)
    rows = [("tweets", 0, i, ts, None, v if v is None else v.encode("utf-8"))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_decode_messages(spark):
    # Made-up log values, valid and broken.
    values = ['{"text": "good day"}', '{"text": "bad day", "retweet": true}', '{bad',
              'null', '[]', '{"text": 42}', '{"text": ""}', '{"retweet": true}',
              '{"text": "x", "retweet": "true"}', '{"text": "caf\\u00e9", "lang": "fr"}', None, '']
    posts, quarantine = LOG.decode_messages(_messages(spark, values))
    got = {r.offset: (r.post_id, r.text, r.is_retweet) for r in posts.collect()}
    assert got == {0: ("tweets:0:0", "good day", False), 1: ("tweets:0:1", "bad day", True),
                   8: ("tweets:0:8", "x", False), 9: ("tweets:0:9", "café", False)}
    assert sorted(r.offset for r in quarantine.collect()) == [2, 3, 4, 5, 6, 7, 10, 11]


def test_offset_slice(spark):
    msgs = _messages(spark, ['{"text": "a"}', '{"text": "b"}'])
    assert [r.offset for r in LOG.offset_slice(msgs, "tweets", 0, 0, 1).collect()] == [0]


def test_encode_round_trip(spark):
    df = spark.createDataFrame([("héllo \"q\"\n", True), ("x", False)], "text string, rt boolean")
    enc = df.select(LOG.encode_post_message(F.col("text"), F.col("rt")).cast("binary").alias("value"))
    rows = enc.select(F.lit("tweets").alias("topic"), F.lit(0).alias("partition"),
                      F.monotonically_increasing_id().alias("offset"),
                      F.current_timestamp().alias("timestamp"),
                      F.lit(None).cast("binary").alias("key"), "value")
    posts, _ = LOG.decode_messages(rows)
    assert sorted((r.text, r.is_retweet) for r in posts.collect()) == [
        ("héllo \"q\"\n", True), ("x", False)]


def _tokenised(spark, rows):
    ts = dt.datetime(2024, 1, 1)
    return spark.createDataFrame(
        [(pid, ts + dt.timedelta(seconds=s), w, p, h, rt) for pid, s, w, p, h, rt in rows],
        "post_id string, ts timestamp, words array<string>, polarity double, "
        "hashtags array<string>, is_retweet boolean")


def test_word_stats_example(spark):
    tok = _tokenised(spark, [("a", 0, ["good"], 0.0, ["NONE"], False),
                             ("b", 1, ["good"], 0.5, ["NONE"], False),
                             ("c", 2, ["good", "bad"], 1.0, ["NONE"], True),
                             ("d", 3, ["bad"], -0.5, ["NONE"], False)])
    facts = SE.sentiment_facts(tok).where(F.col("post_id") != "c")
    facts = facts.unionByName(SE.sentiment_facts(tok.where("post_id = 'c'")).where("word = 'good'"))
    stats = {r.word: r for r in SE.word_polarity_stats(facts).collect()}
    assert stats["good"]["count"] == 3 and stats["good"].mean == pytest.approx(0.5)
    assert stats["good"].stdev == pytest.approx(0.5) and stats["good"].variance == pytest.approx(0.25)
    assert stats["bad"].stdev is None and stats["bad"].variance is None


def test_facts_per_post_and_weighted_sums(spark):
    tok = _tokenised(spark, [("a", 0, ["x", "y", "x"], 0.5, ["#p", "#q", "#p"], True),
                             ("b", 5, ["x"], -1.0, ["NONE"], False),
                             ("c", 9, [], 0.3, ["#p"], False)])
    facts = SE.sentiment_facts(tok)
    assert facts.count() == 2 * 2 + 1
    sums = {r.word: (r.facts, r.polarity_sum, r.retweets, r.rank)
            for r in SE.word_polarity_sums(tok).collect()}
    assert sums == {"x": (3, 0.0, 2, 1), "y": (2, 1.0, 2, 2)}
    lists = {r.word: (r.hashtags, r.n) for r in SE.word_hashtag_lists(tok).collect()}
    assert lists["x"] == (["#p", "#p", "#q", "NONE"], 4)
    assert SE.post_hashtag_pairs(tok).count() == 3


def test_bigram_example(spark):
    df = spark.createDataFrame([(["new", "york", "big", "new", "york", "city"],)], "words array<string>")
    rows = CO.scored_bigrams(df, [], 2).orderBy("rank").collect()
    assert [(r.w1, r.w2) for r in rows] == [("new", "york"), ("big", "new")]
    assert rows[0].score == pytest.approx(6.0) and rows[1].score == pytest.approx(2.4)


def test_presence_features(spark):
    tok = _tokenised(spark, [("p", 0, ["new", "york", "big", "new", "york", "city"], 0.0, ["NONE"], False),
                             ("q", 0, ["same", "same"], 0.0, ["NONE"], False),
                             ("r", 0, [], 0.0, ["NONE"], False)])
    feats = {(r.post_id, r.kind, r.feature) for r in CO.presence_features(tok, 200).collect()}
    words = {f for p, k, f in feats if p == "p" and k == "word"}
    pairs = {f for p, k, f in feats if p == "p" and k == "bigram"}
    assert words == {"new", "york", "big", "city"}
    assert pairs == {"new york", "york big", "big new", "york city"}
    assert ("q", "bigram", "same same") in feats
    assert not any(p == "r" for p, _, _ in feats)


def test_polarity_makes_tokens_once(spark):
    tokens = F.split("text", " ")
    assert str(SE.polarity(tokens, LEXICON)).count("split(") == 1


def test_collocations_read_posts_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("array<string>")
    def counted(words):
        read.add(1)
        return words

    posts = spark.createDataFrame([(["new", "york", "city"],), (["big", "city"],)], "words array<string>")
    assert CO.scored_bigrams(posts.select(counted.asNondeterministic()("words").alias("words")), []).collect()
    assert read.value == 2
