"""Which posts match tracked phrases, and which delivery and text of a post count.  All posts are made up."""

from __future__ import annotations

import datetime as dt

from murmur.functions.text import topic_tokens
from murmur.operators.posts import phrase_matches, resolve_retweets, topic_filter
from murmur.sources.tables import STATUS_SCHEMA

ORIGINAL = "struct<status_id:long,user_id:long,screen_name:string,created_at:timestamp,text:string>"


def test_topic_filter_needs_every_word(spark):
    at = dt.datetime(2024, 1, 1)
    rows = [(1, at, at, "Rain, in SPAIN!", None), (2, at, at, "rain only", None), (3, at, at, None, None),
            (4, at, at, "RT @a: spain …", (9, 9, "a", at, "Spain has rain")), (1, at, at, "Rain, in SPAIN!", None)]
    posts = spark.createDataFrame(rows, "status_id long, created_at timestamp, ingested_at timestamp, "
                                        f"text string, retweeted_status {ORIGINAL}")
    found = topic_filter(posts, [(7, ["rain", "spain"]), (8, ["snow"])]).collect()
    assert {(r.post_id, r.text, r.is_retweet, *r.phrase_ids) for r in found} == {
        (1, "Rain, in SPAIN!", False, 7), (4, "Spain has rain", True, 7)}
    assert len(found) == 2


def test_tokens_are_made_once_per_text(spark):
    tokens = topic_tokens("text")
    assert str(phrase_matches(tokens, [(7, ["rain", "spain"]), (8, ["snow"])])).count("split(") == str(tokens).count("split(")


def test_deliveries_are_compared_with_one_text(spark):
    """The text of a repost is resolved first; a first delivery without text leaves the post out."""
    day = lambda n: dt.datetime(2024, 1, n)
    original = lambda text: (9, None, None, None, text)
    rows = [(1, day(1), day(2), None, None, "RT a", original("whole"), None), (1, day(1), day(3), None, None, "later", None, None),
            (2, day(1), day(2), None, None, "", original("whole"), None), (2, day(1), day(3), None, None, "later", None, None),
            (3, day(1), day(2), None, None, "own", original(""), None)]
    statuses = spark.createDataFrame([(*r[:5], None, *r[5:]) for r in rows], STATUS_SCHEMA)
    posts = resolve_retweets(statuses)
    assert {(r.post_id, r.ts, r.is_retweet, r.text) for r in posts.collect()} == {(1, day(2), True, "whole"), (3, day(2), True, "own")}
    moved = next(line for line in posts._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate" in line)
    assert "retweeted_status" not in moved
