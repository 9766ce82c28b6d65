"""Sentiment reports over the post message log.

Pipeline: decode JSON messages -> pattern hashtags, sentiment cleaner,
lexicon polarity -> filtered words -> distinct word x distinct hashtag facts
-> per-word, per-hashtag and per-window statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmur.functions.lookups import lexicon_from_table, stop_set
from murmur.functions import text as TX
from murmur.operators import collocations as CO
from murmur.operators import sentiment as SE
from murmur.sources import log as LOG
from murmur.sources.tables import Tables


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    posts, _ = LOG.decode_messages(Tables(spark, data_dir).post_messages)
    return posts


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    lexicon = lexicon_from_table(Tables(spark, data_dir).sentiment_lexicon)
    return SE.enriched_posts(_decoded(spark, data_dir), lexicon)


def _tokenised(spark: SparkSession, data_dir: str) -> DataFrame:
    stop = stop_set(Tables(spark, data_dir).stop_words)
    return SE.tokenised_posts(_enriched(spark, data_dir), stop)


def decode_log_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded message posts: ``post_id, partition, offset, ts, text, is_retweet``."""
    return _decoded(spark, data_dir)


def quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that could not be decoded, with partition, offset and reason."""
    return LOG.decode_messages(Tables(spark, data_dir).post_messages)[1]


def offset_range_slice(spark: SparkSession, data_dir: str, topic: str = LOG.DEFAULT_TOPIC,
                       partition: int = 0, min_offset: int = 0, max_offset: int = 100
                       ) -> DataFrame:
    """One partition of the log between two offsets, undecoded."""
    return LOG.offset_slice(Tables(spark, data_dir).post_messages, topic, partition,
                            min_offset, max_offset)


def window_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per 300 s window every 30 s, before any decoding."""
    return SE.window_message_counts(Tables(spark, data_dir).post_messages)


def clean_strip_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _decoded(spark, data_dir).select(
        "post_id", TX.clean_strip_hashtags("text").alias("clean_text"))


def hashtags_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return _decoded(spark, data_dir).select(
        "post_id", TX.hashtags_by_pattern("text").alias("hashtags"))


def enriched_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enriched(spark, data_dir)


def post_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enriched(spark, data_dir).select("post_id", "polarity")


def tokenised_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tokenised(spark, data_dir)


def filtered_post_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polarity scored on the filtered words instead of all tokens."""
    lexicon = lexicon_from_table(Tables(spark, data_dir).sentiment_lexicon)
    from pyspark.sql import functions as F
    return _tokenised(spark, data_dir).select(
        "post_id", SE.polarity(F.col("words"), lexicon).alias("polarity"))


def sentiment_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return SE.sentiment_facts(_tokenised(spark, data_dir))


def word_polarity_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    return SE.word_polarity_sums(_tokenised(spark, data_dir))


def word_polarity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return SE.word_polarity_stats(sentiment_facts(spark, data_dir))


def word_polarity_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return SE.word_polarity_range(sentiment_facts(spark, data_dir))


def post_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return SE.post_word_pairs(_tokenised(spark, data_dir))


def post_hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return SE.post_hashtag_pairs(_tokenised(spark, data_dir)).select("post_id", "hashtag")


def word_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word of each message with that message's polarity (no cross product)."""
    return SE.post_word_rows(_tokenised(spark, data_dir)).select("post_id", "word", "polarity")


def hashtag_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return SE.post_hashtag_pairs(_tokenised(spark, data_dir))


def hashtag_polarity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return SE.hashtag_polarity_stats(_tokenised(spark, data_dir))


def top_words_by_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return SE.top_words_by_posts(_tokenised(spark, data_dir), 20)


def top_word_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return SE.top_word_posts(_tokenised(spark, data_dir), 20)


def top_word_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return SE.top_word_hashtags(_tokenised(spark, data_dir), 20)


def word_hashtag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return SE.word_hashtag_lists(_tokenised(spark, data_dir))


def top_vocabulary_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    tok = _tokenised(spark, data_dir)
    return SE.top_vocabulary_filter(tok, SE.sentiment_facts(tok), 10_000)


def distinct_fact_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return SE.distinct_fact_posts(_tokenised(spark, data_dir))


def approx_distinct_posts_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return SE.approx_distinct_posts(_tokenised(spark, data_dir))


def bigram_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    return CO.scored_bigrams(_tokenised(spark, data_dir).select("words"), [])


def window_bigram_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    return CO.windowed_bigrams(_tokenised(spark, data_dir))


def presence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return CO.presence_features(_tokenised(spark, data_dir))
