"""How far the lexicon's polarity agrees with what annotators say."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.functions.compute import with_computed
from murmur.functions.lookups import Lexicon
from murmur.functions.text import clean_strip_hashtags, space_tokens
from murmur.operators.label_model import LABELS
from murmur.operators.sentiment import polarity, sentiment_words

#: Ways to score a post: on all its words, or without stop words and short ones.
SCORINGS = ["all_words", "filtered_words"]


def latest_majority(labels: DataFrame) -> DataFrame:
    """``post_id, label`` that more than half of a post's annotators gave last."""
    known = labels.select(F.col("status_id").alias("post_id"), "annotator_id", "labeled_at",
                          F.lower(F.trim("label")).alias("label")).where(F.col("label").isin(LABELS))
    votes = known.groupBy("post_id", "annotator_id").agg(
        F.min_by("label", F.struct(-F.unix_micros("labeled_at"), "label")).alias("label"))
    counts = votes.groupBy("post_id").agg(F.count(F.lit(1)).alias("n"), *[F.count_if(F.col("label") == x).alias(x) for x in LABELS])
    chosen = F.coalesce(*[F.when(2 * F.col(x) > F.col("n"), x) for x in LABELS])
    return counts.select("post_id", chosen.alias("label")).where("label is not null")


def polarity_agreement(posts: DataFrame, labels: DataFrame, lexicon: Lexicon, stop: list[str]) -> DataFrame:
    """Posts per scoring, label and predicted label, zeros included.

    ``share`` is of all posts with the label; it and the mean polarity are null
    where there is nothing to divide by.
    """
    cleaned = with_computed(posts.join(latest_majority(labels), "post_id"), ["label"], {"clean_text": clean_strip_hashtags("text")})
    scores = [polarity(space_tokens("clean_text"), lexicon), polarity(sentiment_words(F.col("clean_text"), stop), lexicon)]
    scored = cleaned.select("label", F.inline(F.array(*[
        F.struct(F.lit(name).alias("scoring"), score.alias("polarity")) for name, score in zip(SCORINGS, scores)])))
    predicted = F.when(F.abs("polarity") <= 1e-9, "neutral").when(F.col("polarity") > 0, "positive").otherwise("negative")
    counts = scored.groupBy("scoring", "label", predicted.alias("predicted")).agg(
        F.count(F.lit(1)).alias("posts"), F.avg("polarity").alias("mean_polarity"))
    cells = posts.sparkSession.createDataFrame([(s, a, b) for s in SCORINGS for a in LABELS for b in LABELS],
                                               "scoring string, label string, predicted string")
    table = cells.join(counts, cells.columns, "left").fillna(0, ["posts"])
    of_label = table.groupBy("scoring", "label").agg(F.sum("posts").alias("all"))
    return table.join(of_label, ["scoring", "label"]).select(
        *cells.columns, "posts", F.when(F.col("all") > 0, F.col("posts") / F.col("all")).alias("share"), "mean_polarity")
