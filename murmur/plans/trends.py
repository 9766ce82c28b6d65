"""Trend reports over landed statuses.

Pipeline: first delivery per status -> repost resolution -> trends cleaner ->
space tokens minus stop words and '#'-tokens -> Porter2 stems of 3+ letters
-> singular forms -> distinct words x distinct raw hashtags -> counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions.lookups import phrase_list, singular_rule_list, stop_set
from murmur.functions.stemming import singular_stem, singularise, stem_word, trend_words
from murmur.functions import text as TX
from murmur.functions.windows import sliding_sums
from murmur.operators import posts as P
from murmur.operators import trends as TR
from murmur.operators.bursts import word_bursts as bursts_of_words
from murmur.session import written
from murmur.sources.tables import Tables


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.resolve_retweets(Tables(spark, data_dir).statuses)


def _stop(spark: SparkSession, data_dir: str) -> list[str]:
    return stop_set(Tables(spark, data_dir).stop_words)


def _rules(spark: SparkSession, data_dir: str):
    return singular_rule_list(Tables(spark, data_dir).singular_rules)


def trend_post_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts with their stemmed singular words and raw hashtags."""
    return TR.trend_posts(_posts(spark, data_dir), _stop(spark, data_dir),
                          _rules(spark, data_dir))


# ------------------------------------------------------------ post level


def resolve_retweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per post with the resolved text, repost flag and arrival time."""
    return _posts(spark, data_dir)


def clean_keep_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trends-cleaned text of every post."""
    return _posts(spark, data_dir).select(
        "post_id", TX.clean_keep_hashtags("text").alias("clean_text"))


def hashtags_by_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw hashtag tokens of every post, or the empty sentinel."""
    return _posts(spark, data_dir).select("post_id", TX.hashtags_by_token("text").alias("hashtags"))


def post_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct unstemmed words of each post that has any."""
    return TR.post_words(_posts(spark, data_dir), _stop(spark, data_dir))


def bounding_box_filter(spark: SparkSession, data_dir: str, west: float = -180.0,
                        south: float = -90.0, east: float = 180.0,
                        north: float = 90.0) -> DataFrame:
    """Geolocated posts inside the box (default: the whole globe)."""
    posts = P.resolve_retweets(Tables(spark, data_dir).statuses, extra=["coordinates"])
    return P.bounding_box_filter(posts, west, south, east, north)


def topic_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts matching a tracked phrase, with the ids of the matching phrases."""
    t = Tables(spark, data_dir)
    return P.topic_filter(t.statuses, phrase_list(t.tracked_phrases)).select(
        "post_id", "phrase_ids")


def topic_window_counts(spark: SparkSession, data_dir: str, length: int = 300,
                        slide: int = 30) -> DataFrame:
    """Matched posts per tracked phrase per sliding arrival-time window."""
    t = Tables(spark, data_dir)
    matched = P.topic_filter(t.statuses, phrase_list(t.tracked_phrases))
    per_phrase = matched.select("ts", F.explode("phrase_ids").alias("phrase_id"))
    sums = sliding_sums(per_phrase, "ts", ["phrase_id"], {"posts": F.count(F.lit(1))},
                        length, slide)
    return sums.select("window_start", "phrase_id", "posts")


# ------------------------------------------------------------ vocabulary


def _candidate_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    words = trend_words(F.col("text"), _stop(spark, data_dir), lambda word: word)
    return _posts(spark, data_dir).select(F.explode(words).alias("word")).distinct()


def vocabulary_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct candidate word with its Porter2 stem."""
    return _candidate_vocabulary(spark, data_dir).select("word", stem_word(F.col("word")).alias("stem"))


def vocabulary_singulars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct stem of 3+ characters with its singular form."""
    rules = _rules(spark, data_dir)
    # A post gives its stems at once.  Stems made of distinct words in a later step would be
    # made once per use of a word: Spark leaves out a distinct() that another one follows.
    stems = trend_words(F.col("text"), _stop(spark, data_dir), singular_stem([], TR.MIN_WORD_LENGTH))
    return (_posts(spark, data_dir).select(F.explode(stems).alias("stem")).distinct()
            .select("stem", singularise(F.col("stem"), rules).alias("singular")))


# ------------------------------------------------------------ facts and counts


def trend_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per post, word and hashtag."""
    return TR.facts_of(trend_post_rows(spark, data_dir)).select(
        "post_id", "ts", "word", "hashtag", "is_retweet")


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts per word over the whole input."""
    return TR.word_counts(trend_post_rows(spark, data_dir))


def word_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts per word, hashtag and repost flag."""
    return TR.word_hashtag_counts(trend_facts(spark, data_dir))


def word_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word: total facts and the sorted hashtag x repost breakdown."""
    return TR.word_breakdown(word_hashtag_counts(spark, data_dir))


def word_breakdown_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word breakdown as one JSON document per word."""
    return TR.breakdown_json(word_breakdown(spark, data_dir))


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts per hashtag (weighted by words), ranked."""
    return TR.hashtag_counts(trend_post_rows(spark, data_dir))


def posts_per_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts and facts per word."""
    return TR.posts_per_word(trend_post_rows(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words with most facts."""
    return TR.top_words(word_counts(spark, data_dir), k)


def top_word_breakdown(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """The ``k`` top words with their hashtag x repost rows."""
    rows = written(trend_post_rows(spark, data_dir), "trend-posts")
    top = written(TR.top_words(TR.word_counts(rows), k), "top-words")
    facts = TR.facts_of(rows).join(F.broadcast(top), "word", "left_semi")
    return TR.top_word_breakdown(top, TR.word_hashtag_counts(facts), k)


def word_hashtag_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-then-hashtag rollup: leaves, word subtotals, grand total."""
    return TR.word_hashtag_rollup(trend_facts(spark, data_dir))


def originals_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rollup over facts of original posts only."""
    return TR.word_hashtag_rollup(trend_facts(spark, data_dir).where(~F.col("is_retweet")))


def rollup_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rollup leaves with their sorted position."""
    return TR.rollup_leaves(trend_facts(spark, data_dir))


# ------------------------------------------------------------ windows


def ranked_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word ranked within each 900 s window sliding every 15 s."""
    return TR.ranked_word_counts(trend_post_rows(spark, data_dir))


def top_words_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent unstemmed words per 900 s window every 15 s."""
    posts = _posts(spark, data_dir)
    return TR.top_words_by_window(TR.unstemmed_trend_posts(posts, _stop(spark, data_dir)))


def hashtag_window_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts per hashtag over the last 900 s, every 5 s."""
    return TR.hashtag_window_counts(trend_post_rows(spark, data_dir), 900, 5)


def ranked_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten hashtags with most facts per 900 s window every 5 s."""
    return TR.ranked_hashtags(hashtag_window_reduce(spark, data_dir))


def approx_top_words_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """About ten top words per 900 s window every 15 s, from bounded summaries."""
    from murmur.operators.heavy_hitters import approx_top_words
    return approx_top_words(TR.post_word_weights(trend_post_rows(spark, data_dir)))


def hashtag_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hashtag: total facts and the sorted word x repost breakdown."""
    return TR.hashtag_breakdown(word_hashtag_counts(spark, data_dir))


def rising_words_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten words per window whose share of all facts grew most since the 900 s before."""
    return TR.rising_words(trend_post_rows(spark, data_dir))


def word_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a word was used far more than usual, by the time of writing."""
    return bursts_of_words(TR.trend_posts(_posts(spark, data_dir),
                                          _stop(spark, data_dir), _rules(spark, data_dir), ["created_at"]))
