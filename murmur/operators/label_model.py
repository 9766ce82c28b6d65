"""Learn the sentiment of posts from hand labels over presence features.

Labels come from several annotators; a post has the label that more than half
of them gave.  Features are a post's distinct words and best adjacent pairs,
hashed into a sparse vector, so no vocabulary has to be collected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labels a post may have, in the order of the model's classes.
LABELS = ["negative", "neutral", "positive"]

#: Entries of a feature vector; features that hash to the same one are taken together.
VECTOR_SIZE = 1 << 16


def majority_labels(labels: DataFrame) -> DataFrame:
    """``post_id, label`` of posts on which more than half of the annotators agree.

    Repeated entries of an annotator count once.  An annotator who gave a post
    several labels counts once for each of them.
    """
    votes = labels.select(F.col("status_id").alias("post_id"), "annotator_id",
                          F.lower(F.trim("label")).alias("label")).distinct()
    counts = votes.groupBy("post_id").agg(
        F.count_distinct("annotator_id").alias("_annotators"),
        *[F.count_if(F.col("label") == name).alias(name) for name in LABELS])
    chosen = F.coalesce(*[F.when(2 * F.col(name) > F.col("_annotators"), name) for name in LABELS])
    return counts.select("post_id", chosen.alias("label")).where("label is not null")


def held_out(post_id: Column) -> Column:
    """One post in five is never learned from."""
    return F.pmod(post_id, F.lit(5)) == 0


@dataclass
class LabelModel:
    """A trained model, and how well it did on labelled posts that it had not seen."""

    model: PipelineModel | None
    majority: str  #: most frequent label of the posts learned from
    accuracy: float | None  #: share of held-out posts with the right label
    baseline: float | None  #: the same if every post got the majority label

    def label(self, posts: DataFrame) -> DataFrame:
        """``post_id, label, confidence`` of posts with ``post_id, features``."""
        if self.model is None:
            return posts.select("post_id", F.lit(self.majority).alias("label"), F.lit(0.0).alias("confidence"))
        chances = vector_to_array("probability")
        return self.model.transform(posts).select(
            "post_id", F.element_at(F.array(*map(F.lit, LABELS)), F.col("prediction").cast("int") + 1).alias("label"),
            F.array_max(chances).alias("confidence"))


def fit(posts: DataFrame, labels: DataFrame) -> LabelModel:
    """Learn from ``posts`` (post_id, features) with ``labels`` (post_id, label).

    Held-out posts only measure the result.  Without a label to learn from,
    every post is neutral with confidence 0.
    """
    number = F.array_position(F.array(*map(F.lit, LABELS)), F.col("label")).cast("double") - 1
    known = posts.join(labels, "post_id").withColumn("class", number).persist()
    counts = {(r.held, r.label): r.n for r in known.groupBy(held_out(F.col("post_id")).alias("held"), "label")
              .agg(F.count(F.lit(1)).alias("n")).collect()}  # six rows at most
    learned = {name: counts.get((False, name), 0) for name in LABELS}
    majority = max(LABELS, key=lambda name: (learned[name], name == "neutral"))
    model = None
    if any(learned.values()):
        vectors = HashingTF(inputCol="features", outputCol="vector", numFeatures=VECTOR_SIZE, binary=True)
        classes = LogisticRegression(featuresCol="vector", labelCol="class", regParam=0.05, maxIter=40,
                                     family="multinomial")
        model = Pipeline(stages=[vectors, classes]).fit(known.where(~held_out(F.col("post_id"))))
    result, unseen = LabelModel(model, majority, None, None), sum(n for (held, _), n in counts.items() if held)
    if unseen:
        guessed = result.label(known.where(held_out(F.col("post_id")))).withColumnRenamed("label", "guess")
        right = guessed.join(labels, "post_id").where("guess = label").count()
        result.accuracy, result.baseline = right / unseen, counts.get((True, majority), 0) / unseen
    known.unpersist()
    return result
