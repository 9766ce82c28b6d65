"""Which log messages are decoded."""

from __future__ import annotations

import datetime as dt

from murmur.sources.log import decode_messages


def test_only_whole_objects_are_decoded(spark):
    # Made up for the test, some of it broken on purpose.
    values = ['{"text":"a","retweet":true}', '{"text":"b"} xx', '{"text":"c"},{"text":"d"}', '{"text":"e"}] x',
              ' {"text":"f","retweet":"true"} ', '{"text":"g"', "null", "[]", '{"text":42}', '{"text":""}', "", None]
    rows = [("tweets", 0, i, dt.datetime(2024, 1, 1), None if v is None else v.encode()) for i, v in enumerate(values)]
    posts, rest = decode_messages(spark.createDataFrame(
        rows, "topic string, partition int, offset long, timestamp timestamp, value binary"))
    assert {(r.offset, r.text, r.is_retweet) for r in posts.collect()} == {(0, "a", True), (4, "f", False)}
    assert {r.offset: r.reason for r in rest.collect()} == {
        **dict.fromkeys([1, 2, 3, 5, 10, 11], "invalid json"), **dict.fromkeys([6, 7], "not an object"),
        8: "text missing or not a string", 9: "empty text"}
