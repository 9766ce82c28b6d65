"""Whole-table laws of the reports, on the smallest tables and the odd copy."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from murmur.plans import sentiment, trends


@pytest.fixture(scope="module", params=["tiny", "odd"])
def folder(request, tiny_dir, odd_dir):
    return tiny_dir if request.param == "tiny" else odd_dir


def test_post_ids_unique_and_texts_present(spark, folder):
    posts = trends.resolve_retweets(spark, folder)
    assert posts.count() == posts.select("post_id").distinct().count()
    assert posts.where(F.col("text").isNull() | (F.length("text") == 0)).count() == 0


def test_facts_are_words_times_hashtags(spark, folder):
    rows = trends.trend_post_rows(spark, folder)
    expected = rows.select(F.sum(F.size("words") * F.size("hashtags"))).first()[0] or 0
    assert trends.trend_facts(spark, folder).count() == expected
    assert rows.where(F.exists("words", lambda w: w.startswith("#"))).count() == 0


def test_breakdown_sums_to_total(spark, folder):
    bd = trends.word_breakdown(spark, folder)
    bad = bd.where(F.aggregate("breakdown", F.lit(0).cast("long"), lambda a, b: a + b["count"])
                   != F.col("total_count"))
    assert bad.count() == 0


def test_rollup_levels_add_up(spark, folder):
    roll = trends.word_hashtag_rollup(spark, folder)
    sums = {r.level: r.s for r in roll.groupBy("level").agg(F.sum("count").alias("s")).collect()}
    assert sums.get(0, 0) == sums.get(1, 0) == sums[3]


def test_window_post_counts_law(spark, folder):
    total = spark.read.parquet(f"{folder}/post_messages.parquet").count()
    got = sentiment.window_post_counts(spark, folder).agg(F.sum("messages")).first()[0] or 0
    assert got == 10 * total


def test_distinct_fact_posts_within_window_counts(spark, folder):
    posts = sentiment.distinct_fact_posts(spark, folder).alias("p")
    msgs = sentiment.window_post_counts(spark, folder).alias("m")
    joined = posts.join(msgs, "window_start", "left")
    assert joined.where(F.col("messages").isNull() | (F.col("posts") > F.col("messages"))).count() == 0


def test_ranks_have_no_gaps(spark, folder):
    ranked = sentiment.word_polarity_sums(spark, folder)
    n = ranked.count()
    assert sorted(r["rank"] for r in ranked.select("rank").collect()) == list(range(1, n + 1))


def test_sentiment_facts_per_post(spark, folder):
    tok = sentiment.tokenised_posts(spark, folder)
    expected = tok.select(F.sum(F.size(F.array_distinct("words"))
                                * F.size(F.array_distinct("hashtags")))).first()[0] or 0
    assert sentiment.sentiment_facts(spark, folder).count() == expected
