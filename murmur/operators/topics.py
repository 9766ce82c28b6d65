"""What people say on tracked phrases, and which terms could be tracked next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.functions.compute import with_computed
from murmur.functions.lookups import Lexicon
from murmur.functions.text import clean_keep_hashtags, clean_strip_hashtags, drop_stop_words, min_length, space_tokens, topic_tokens
from murmur.functions.windows import bucket_start
from murmur.operators.posts import first_deliveries, matching_posts, phrase_matches
from murmur.operators.ranking import top_k_within
from murmur.operators.sentiment import polarity
from murmur.operators.trends import MIN_WORD_LENGTH
from murmur.session import written


def topic_digest(statuses: DataFrame, phrases: list[tuple[int, list[str]]], lexicon: Lexicon, k: int = 10) -> DataFrame:
    """The ``k`` texts that most accounts posted or shared, per hour and phrase.

    Reposts count with their original's text.  Only texts that are reported are scored.
    """
    first = first_deliveries(statuses, ["created_at", "text", "retweeted_status", "user_id"])
    matched = matching_posts(first, phrases, ["user_id"]).select(
        bucket_start("ts", 3600).alias("hour_start"), F.explode("phrase_ids").alias("phrase_id"), "text", "user_id", "ts")
    entries = matched.groupBy("hour_start", "phrase_id", "text").agg(
        F.count_distinct("user_id").alias("accounts"), F.count(F.lit(1)).alias("posts"), F.min("ts").alias("first_at"))
    top = top_k_within(entries, ["hour_start", "phrase_id"], [F.desc("accounts"), F.asc("first_at"), F.asc("text")], k)
    columns = ["hour_start", "phrase_id", F.col("rank").cast("int").alias("rank"), "text", "accounts", "posts", "first_at"]
    cleaned = with_computed(top, columns, {"clean_text": clean_strip_hashtags("text")})
    return cleaned.select(*cleaned.columns[:-1], polarity(space_tokens("clean_text"), lexicon).alias("polarity"))


def text_terms(posts: DataFrame, phrases: list[tuple[int, list[str]]], stop: list[str]) -> DataFrame:
    """``phrase_ids, terms`` of every distinct text: phrases it matches, its words and hashtags."""
    cleaned = with_computed(posts.select("text").distinct(), ["text"], {"tokens": space_tokens(clean_keep_hashtags("text"))})
    words = F.filter(min_length(drop_stop_words(F.col("tokens"), stop), MIN_WORD_LENGTH), lambda t: ~t.startswith("#"))
    tags = F.filter("tokens", lambda t: t.startswith("#") & (F.length(t) > 1))
    return cleaned.select(phrase_matches(topic_tokens("text"), phrases).alias("phrase_ids"), F.array_union(words, tags).alias("terms"))


def topic_suggestions(posts: DataFrame, phrases: list[tuple[int, list[str]]], stop: list[str], k: int = 10) -> DataFrame:
    """The ``k`` terms most typical of the texts that match a phrase, by log-likelihood ratio.

    A text counts once however often it was posted.  Terms made up of the
    phrase's own words are left out.
    """
    texts = written(text_terms(posts, phrases, stop), "text-terms")
    spark = texts.sparkSession
    # One number per tracked phrase.
    counts = texts.agg(F.count(F.lit(1)), *[F.count_if(F.array_contains("phrase_ids", i)) for i, _ in phrases]).first()
    known = spark.createDataFrame([(i, words, n) for (i, words), n in zip(phrases, counts[1:])],
                                  "phrase_id int, words array<string>, matching long")
    everywhere = texts.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("texts"))
    matched = (texts.select(F.explode("phrase_ids").alias("phrase_id"), "terms")
               .select("phrase_id", F.explode("terms").alias("term"))
               .groupBy("phrase_id", "term").agg(F.count(F.lit(1)).alias("matched_texts")))
    total, both, having, matching = F.lit(counts[0]), F.col("matched_texts"), F.col("texts"), F.col("matching")

    def part(n, row, column):
        return F.when(n > 0, n * F.log(n * total.cast("double") / (row.cast("double") * column))).otherwise(0.0)

    score = 2 * (part(both, matching, having) + part(matching - both, matching, total - having)
                 + part(having - both, total - matching, having)
                 + part(total - matching - having + both, total - matching, total - having))
    exact = lambda c: c.cast("decimal(19,0)")
    own = F.forall(topic_tokens("term"), lambda t: F.array_contains("words", t))
    scored = (matched.join(everywhere, "term").join(known, "phrase_id")
              .where((exact(both) * exact(total) > exact(having) * exact(matching)) & ~own).withColumn("score", score))
    top = top_k_within(scored, ["phrase_id"], [F.desc("score"), F.asc("term")], k)
    return top.select("phrase_id", F.col("rank").cast("int").alias("rank"), "term", "matched_texts", "texts", "score")
