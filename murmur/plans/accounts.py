"""Reports about accounts and about what people think of posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions.lookups import lexicon_from_table, phrase_list, stop_set
from murmur.operators import agreement, cascades, influence, label_model, topics
from murmur.operators import posts as P
from murmur.operators import sentiment as SE
from murmur.operators.collocations import presence_arrays
from murmur.session import written
from murmur.sources.tables import Tables


def retweet_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Influence of every account that reposts or is reposted."""
    return influence.account_influence(influence.repost_links(Tables(spark, data_dir).statuses))


def post_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """``post_id, features``: what is present in every post.

    These are its distinct sentiment words, its best pairs, and two marks that
    hold for many words at once: which way the lexicon leans, and how far.  Few
    posts have labels, so most words are unknown to a model without them.
    """
    t = Tables(spark, data_dir)
    enriched = SE.enriched_posts(P.resolve_retweets(t.statuses), lexicon_from_table(t.sentiment_lexicon))
    words, pairs = presence_arrays(F.col("words"))
    marks = F.array(F.format_string("<leans %.0f>", F.signum("polarity")), F.format_string("<polarity %.1f>", "polarity"))
    return SE.tokenised_posts(enriched, stop_set(t.stop_words)).select(
        "post_id", F.concat(words, pairs, marks).alias("features"))


def sentiment_label_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post labelled positive, negative or neutral, as hand labels teach it.

    Prints the accuracy on held-out posts beside that of the most frequent label.
    """
    posts = written(post_features(spark, data_dir), "post-features")
    model = label_model.fit(posts, label_model.majority_labels(Tables(spark, data_dir).post_labels))
    if model.accuracy is not None:
        print(f"held-out accuracy {model.accuracy:.3f}, most frequent label {model.baseline:.3f}")
    return model.label(posts)


def polarity_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often lexicon polarity and hand labels agree, on all words and on filtered ones."""
    t = Tables(spark, data_dir)
    return agreement.polarity_agreement(P.resolve_retweets(t.statuses), t.post_labels,
                                        lexicon_from_table(t.sentiment_lexicon), stop_set(t.stop_words))


def retweet_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far and how fast each reposted post spread."""
    return cascades.repost_cascades(Tables(spark, data_dir).statuses)


def topic_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most shared texts per hour and tracked phrase."""
    t = Tables(spark, data_dir)
    return topics.topic_digest(t.statuses, phrase_list(t.tracked_phrases), lexicon_from_table(t.sentiment_lexicon))


def topic_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten terms per tracked phrase that could be tracked next."""
    t = Tables(spark, data_dir)
    return topics.topic_suggestions(P.resolve_retweets(t.statuses), phrase_list(t.tracked_phrases), stop_set(t.stop_words))
