"""Sentiment operators over decoded log messages.

Per message: lower-cased pattern hashtags (``["NONE"]`` if none), the
sentiment-cleaned text, a lexicon polarity, and the filtered word list.
Enrichment happens once per message, before any windowing.

Polarity: for each token with a lexicon score ``s`` -- ``-0.5 s`` after a
negation, ``intensity * s`` after a modifier, else ``s`` -- clamped to
[-1, 1]; the post's polarity is the mean over scored tokens, 0.0 if none.
The lexicon is compiled into literal tables, so scoring is a per-row array
expression with no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.functions.compute import once, with_computed
from murmur.functions.hashed import hashed_lookup
from murmur.functions.lookups import Lexicon
from murmur.functions.text import (clean_strip_hashtags, drop_stop_words,
                                   hashtags_by_pattern, min_length, space_tokens)
from murmur.functions.windows import sliding_sums
from murmur.operators.ranking import rank_all_within, top_k_within

#: Shortest token kept as a sentiment word.
MIN_WORD_LENGTH = 3
#: Multiplier applied to a score that follows a negation.
NEGATION_FACTOR = -0.5


def polarity(tokens: Column, lexicon: Lexicon) -> Column:
    """Mean clamped lexicon score of ``tokens`` (0.0 when nothing scores)."""
    score, intensity = hashed_lookup(lexicon.scores), hashed_lookup(lexicon.intensities)
    negations = lexicon.negations

    def scored(tokens, t, i):
        s = score(t)
        prev = F.element_at(tokens, F.greatest(i, F.lit(1)))
        negated = prev.isin(negations) if negations else F.lit(False)
        factor = (F.when(i == 0, F.lit(1.0))
                  .when(negated, F.lit(NEGATION_FACTOR))
                  .otherwise(F.coalesce(intensity(prev), F.lit(1.0))))
        return F.when(s.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), s * factor)))

    def mean(values):
        total = F.aggregate(values, F.lit(0.0).cast("double"), lambda acc, v: acc + v)
        return F.when(F.size(values) > 0, total / F.size(values)).otherwise(F.lit(0.0))

    values = once(tokens, lambda ts: F.transform(ts, lambda t, i: scored(ts, t, i)))
    return once(F.filter(values, lambda v: v.isNotNull()), mean)


def enriched_posts(messages: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``post_id, ts, hashtags, clean_text, is_retweet, polarity`` per message post."""
    cleaned = with_computed(messages, ["post_id", "ts", "is_retweet"], {
        "hashtags": hashtags_by_pattern("text"), "clean_text": clean_strip_hashtags("text")})
    scored = with_computed(cleaned, ["post_id", "ts", "hashtags", "clean_text", "is_retweet"], {
        "polarity": polarity(space_tokens("clean_text"), lexicon)})
    return scored.select("post_id", "ts", "hashtags", "clean_text", "is_retweet", "polarity")


def sentiment_words(clean_text: Column, stop: list[str]) -> Column:
    """Space tokens minus stop entries and tokens under 3 characters, in order."""
    return min_length(drop_stop_words(space_tokens(clean_text), stop), MIN_WORD_LENGTH)


def tokenised_posts(enriched: DataFrame, stop: list[str]) -> DataFrame:
    """``post_id, ts, words, polarity, hashtags, is_retweet`` (words may be empty)."""
    out = with_computed(enriched, ["post_id", "ts", "polarity", "hashtags", "is_retweet"], {
        "words": sentiment_words(F.col("clean_text"), stop)})
    return out.select("post_id", "ts", "words", "polarity", "hashtags", "is_retweet")


def sentiment_facts(tokenised: DataFrame) -> DataFrame:
    """One row per post, distinct word and distinct hashtag."""
    return (tokenised.select("post_id", "ts", F.explode(F.array_distinct("words")).alias("word"),
                             F.array_distinct("hashtags").alias("hs"), "is_retweet", "polarity")
            .select("post_id", "ts", "word", F.explode("hs").alias("hashtag"), "is_retweet",
                    "polarity"))


def post_word_rows(tokenised: DataFrame) -> DataFrame:
    """One row per (post, distinct word) with the post's fact weight.

    ``n_hashtags`` is the number of facts the pair stands for.
    """
    return tokenised.select(
        "post_id", "ts", F.explode(F.array_distinct("words")).alias("word"), "polarity",
        "is_retweet", F.size(F.array_distinct("hashtags")).cast("long").alias("n_hashtags"))


def post_word_pairs(tokenised: DataFrame) -> DataFrame:
    return post_word_rows(tokenised).select("post_id", "word")


def post_hashtag_pairs(tokenised: DataFrame) -> DataFrame:
    """Distinct (post, hashtag) of posts that have at least one word."""
    return (tokenised.where(F.size("words") > 0)
            .select("post_id", F.explode(F.array_distinct("hashtags")).alias("hashtag"), "polarity"))


def fact_measures() -> dict[str, Column]:
    n = F.col("n_hashtags")
    return {
        "facts": F.sum(n),
        "polarity_sum": F.sum(F.col("polarity") * n),
        "retweets": F.sum(F.when(F.col("is_retweet"), n).otherwise(F.lit(0))).cast("long"),
        "posts": F.count(F.lit(1)),
    }


def word_polarity_sums(tokenised: DataFrame) -> DataFrame:
    """``word, facts, polarity_sum, retweets, rank`` over the whole log."""
    m = fact_measures()
    sums = post_word_rows(tokenised).groupBy("word").agg(
        m["facts"].alias("facts"), m["polarity_sum"].alias("polarity_sum"),
        m["retweets"].alias("retweets"))
    ranked = rank_all_within(sums, [], [F.desc("facts"), F.asc("word")])
    return ranked.select("word", "facts", "polarity_sum", "retweets", "rank")


def word_polarity_stats(facts: DataFrame) -> DataFrame:
    """Count, mean, sample deviation and variance of polarity per word."""
    return facts.groupBy("word").agg(
        F.count(F.lit(1)).alias("count"), F.avg("polarity").alias("mean"),
        F.stddev_samp("polarity").alias("stdev"), F.var_samp("polarity").alias("variance"))


def word_polarity_range(facts: DataFrame) -> DataFrame:
    return facts.groupBy("word").agg(
        F.min("polarity").alias("min_polarity"), F.max("polarity").alias("max_polarity"),
        F.avg("polarity").alias("mean_polarity"))


def hashtag_polarity_stats(tokenised: DataFrame) -> DataFrame:
    return post_hashtag_pairs(tokenised).groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("posts"), F.avg("polarity").alias("mean_polarity"),
        F.min("polarity").alias("min_polarity"), F.max("polarity").alias("max_polarity"))


def word_post_counts(tokenised: DataFrame) -> DataFrame:
    """``word, posts``: number of messages containing each word."""
    return post_word_pairs(tokenised).groupBy("word").agg(F.count(F.lit(1)).alias("posts"))


def top_words_by_posts(tokenised: DataFrame, k: int = 20) -> DataFrame:
    top = top_k_within(word_post_counts(tokenised), [], [F.desc("posts"), F.asc("word")], k)
    return top.select(F.col("rank").cast("int").alias("rank"), "word", "posts")


def top_word_posts(tokenised: DataFrame, k: int = 20) -> DataFrame:
    """Each of the ``k`` top words with every message that contains it."""
    top = top_words_by_posts(tokenised, k)
    return (post_word_pairs(tokenised).join(F.broadcast(top), "word")
            .select("rank", "word", "posts", "post_id"))


def top_word_hashtags(tokenised: DataFrame, k: int = 20) -> DataFrame:
    """Hashtags of the messages that contain one of the ``k`` top words."""
    top = top_words_by_posts(tokenised, k).select("word")
    rows = (tokenised.select("post_id", F.explode(F.array_distinct("words")).alias("word"),
                             F.array_distinct("hashtags").alias("hs"))
            .join(F.broadcast(top), "word"))
    return rows.select("post_id", "word", F.explode("hs").alias("hashtag"))


def word_hashtag_lists(tokenised: DataFrame) -> DataFrame:
    """Per word, every hashtag of every post containing it, sorted, repeats kept.

    Hashtags are counted per (word, hashtag) first, so a hot word gathers one
    entry per distinct hashtag rather than one per occurrence; the full list
    is then expanded from the counts.
    """
    pairs = (tokenised.select(F.explode(F.array_distinct("words")).alias("word"), "hashtags")
             .select("word", F.explode("hashtags").alias("hashtag")))
    counts = pairs.groupBy("word", "hashtag").agg(F.count(F.lit(1)).alias("n"))
    grouped = counts.groupBy("word").agg(
        F.array_sort(F.collect_list(F.struct("hashtag", "n"))).alias("hn"),
        F.sum("n").alias("n"))
    expanded = F.flatten(F.transform("hn", lambda p: F.array_repeat(p["hashtag"], p["n"].cast("int"))))
    return grouped.select("word", expanded.alias("hashtags"), "n")


def top_vocabulary_filter(tokenised: DataFrame, facts: DataFrame, size: int = 10_000
                          ) -> DataFrame:
    """Facts whose word is among the ``size`` words found in most messages."""
    vocab = word_post_counts(tokenised).orderBy(F.desc("posts"), F.asc("word")).limit(size)
    return facts.join(vocab.select("word"), "word", "left_semi")


# ---------------------------------------------------------------- windows


def sentiment_window_report(tokenised: DataFrame, length: int = 300, slide: int = 30
                            ) -> DataFrame:
    """Per window and word: facts, polarity sum, reposts, posts and rank."""
    return ranked_window_words(sliding_sums(post_word_rows(tokenised), "ts", ["word"], fact_measures(), length, slide))


def ranked_window_words(sums: DataFrame) -> DataFrame:
    """Add each word's rank by facts within its window."""
    ranked = rank_all_within(sums, ["window_start"], [F.desc("facts"), F.asc("word")])
    return ranked.select("window_start", "window_end", "word", "facts", "polarity_sum",
                         "retweets", "posts", "rank")


def distinct_fact_posts(tokenised: DataFrame, length: int = 300, slide: int = 30) -> DataFrame:
    """Messages with at least one fact per window.

    A message has facts exactly when it has a word, and it sits in one pane,
    so per-pane counts add up to exact distinct counts per window.
    """
    with_words = tokenised.where(F.size("words") > 0)
    sums = sliding_sums(with_words, "ts", [], {"posts": F.count(F.lit(1))}, length, slide)
    return sums.select("window_start", "window_end", "posts")


def approx_distinct_posts(tokenised: DataFrame, length: int = 300, slide: int = 30,
                          lg_k: int = 14) -> DataFrame:
    """Estimated messages with facts per window, from mergeable HLL sketches.

    Each pane keeps one fixed-size sketch; a window unions the sketches of
    its panes, so memory per window is bounded whatever the traffic.
    """
    from murmur.functions.windows import bucket_micros, window_starts_micros, MICROS
    posts = tokenised.where(F.size("words") > 0).select(
        bucket_micros("ts", slide).alias("_pane"), "post_id")
    panes = posts.groupBy("_pane").agg(F.hll_sketch_agg("post_id", lg_k).alias("sk"))
    spread = panes.select(F.explode(window_starts_micros(F.col("_pane"), length, slide))
                          .alias("_ws"), "sk")
    merged = spread.groupBy("_ws").agg(F.hll_union_agg("sk").alias("sk"))
    return merged.select(
        F.timestamp_micros("_ws").alias("window_start"),
        F.timestamp_micros(F.col("_ws") + F.lit(length * MICROS)).alias("window_end"),
        F.hll_sketch_estimate("sk").alias("posts_estimate"))


def window_message_counts(messages: DataFrame, length: int = 300, slide: int = 30
                          ) -> DataFrame:
    """All log messages (decodable or not) per sliding window of broker time."""
    sums = sliding_sums(messages.select("timestamp"), "timestamp", [],
                        {"messages": F.count(F.lit(1))}, length, slide)
    return sums.select("window_start", "window_end", "messages")


def phrase_polarity(matched: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``ts, phrase_id, is_retweet, polarity`` for each phrase that a post matches."""
    scored = with_computed(matched, ["ts", "is_retweet", "phrase_ids"], {"clean_text": clean_strip_hashtags("text")})
    scored = with_computed(scored, ["ts", "is_retweet", "phrase_ids"], {
        "polarity": polarity(space_tokens("clean_text"), lexicon)})
    return scored.select("ts", F.explode("phrase_ids").alias("phrase_id"), "is_retweet", "polarity")


def phrase_measures() -> dict[str, Column]:
    return {"posts": F.count(F.lit(1)), "retweets": F.count_if("is_retweet"), "polarity_sum": F.sum("polarity")}


def mean_phrase_polarity(sums: DataFrame) -> DataFrame:
    return sums.select("window_start", "window_end", "phrase_id", "posts", "retweets",
                       (F.col("polarity_sum") / F.col("posts")).alias("mean_polarity"))
