"""Cleaners and hashtag extractors on hand-written contrasting cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from murmur.functions import text as TX

# (input, trends clean, sentiment clean, token hashtags, pattern hashtags)
CASES = [
    ("RT @bob: Loving #Spark! http://t.co/x", "bob loving #spark", " loving  ",
     ["#Spark!"], ["#spark!"]),
    ("hi @bob there", "hi there", "hi  there", [""], ["NONE"]),
    ("mail a@b.com now", "mail abcom now", "mail a now", [""], ["NONE"]),
    ("don't stop", "dont stop", "dont stop", [""], ["NONE"]),
    ("café time", "caf time", "caf time", [""], ["NONE"]),
    ("one\ntwo", "onetwo", "onetwo", [""], ["NONE"]),
    ("c#sharp #a#b", "c#sharp #a#b", "c ", ["#a#b"], ["#sharp", "#a#b"]),
    ("#Go #go #Go #", "#go #go #go #", "   ", ["#", "#Go", "#go"], ["#go", "#go", "#go", "#"]),
    ("@a word end", "end", "word end", [""], ["NONE"]),
    ("", "", "", [""], ["NONE"]),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "text string")
    rows = df.select(
        "text", TX.clean_keep_hashtags("text").alias("x1"),
        TX.clean_strip_hashtags("text").alias("x2"),
        TX.hashtags_by_token("text").alias("x3"),
        TX.hashtags_by_pattern("text").alias("x4")).collect()
    return {r.text: r for r in rows}


@pytest.mark.parametrize("case", CASES, ids=[repr(c[0])[:20] for c in CASES])
def test_cleaners_and_hashtags(cleaned, case):
    text, x1, x2, x3, x4 = case
    row = cleaned[text]
    assert row.x1 == x1
    assert row.x2 == x2
    assert row.x3 == x3
    assert row.x4 == x4


def test_clean_laws_on_odd_text(spark):
    # Made-up awkward texts: tabs, emoji, non-Latin letters, repeated marks.
    texts = ["\tRT RT @x  #A b", "😀 日本 ###", "HTTP://X.Y rt @y:", "  spaced  out  "]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    out = df.select(TX.clean_keep_hashtags("text").alias("a"),
                    TX.clean_strip_hashtags("text").alias("b")).collect()
    for r in out:
        assert set(r.a) <= set("abcdefghijklmnopqrstuvwxyz0123456789 #")
        assert r.a == r.a.strip(" ")
        assert set(r.b) <= set("abcdefghijklmnopqrstuvwxyz0123456789 ")


def test_topic_tokens(spark):
    df = spark.createDataFrame([("  Plufeared,  BOUSTEA-brickies! ",)], "text string")
    assert df.select(TX.topic_tokens("text")).first()[0] == ["plufeared", "boustea", "brickies"]


def test_stop_words_keep_order_and_repeats(spark):
    df = spark.createDataFrame([(["the", "cat", "the", "sat", "cat"],)], "t array<string>")
    out = df.select(TX.drop_stop_words(F.col("t"), ["the"])).first()[0]
    assert out == ["cat", "sat", "cat"]


def test_cleaners_handle_texts_in_batches(spark, capsys):
    df = spark.createDataFrame([("RT @Ann Go\u00a0on #Now http://x.y \u0130t",)], "text string")
    cleaned = df.select(TX.clean_keep_hashtags("text"), TX.clean_strip_hashtags("text"))
    assert tuple(cleaned.first()) == ("ann goon #now  it", " goon   it")
    cleaned.explain()
    assert "regexp_replace" not in capsys.readouterr().out
