"""Adjacent-word collocations scored by chi-square, and presence features.

With ``N`` words in scope, ``c1``/``c2`` the occurrences of each word and
``c12`` the occurrences of the adjacent pair, the score is::

    N * (N*c12 - c1*c2)^2 / ((c1*c2) * ((N - c1) * (N - c2)))

Pairs never span two posts.  The denominator is grouped so that swapping
``c1`` and ``c2`` gives a bit-identical score, which keeps tie-breaking
stable.
"""

from __future__ import annotations

import math
import sys
from collections import Counter

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from murmur.functions.windows import sliding_sums
from murmur.operators.ranking import top_k_within
from murmur.session import written

# Functions of this module travel with the job, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Number of best pairs kept by the collocation reports.
DEFAULT_TOP_PAIRS = 200


def chi_square(n: Column, c1: Column, c2: Column, c12: Column) -> Column:
    """Chi-square association score; NULL when the denominator is zero."""
    n, c1, c2, c12 = (x.cast("double") for x in (n, c1, c2, c12))
    denom = (c1 * c2) * ((n - c1) * (n - c2))
    num = n * F.pow(n * c12 - c1 * c2, 2)
    return F.when(denom != 0, num / denom)


def adjacent_pairs(words: Column) -> Column:
    """``array<struct<w1, w2>>`` of the adjacent word pairs, in order."""
    n = F.size(words)
    return F.transform(F.slice(words, 1, F.greatest(n - 1, F.lit(0))),
                       lambda w, i: F.struct(w.alias("w1"), F.element_at(words, i + 2).alias("w2")))


def _best(pairs: DataFrame, words: DataFrame, totals: DataFrame, group_cols: list[str], top_n: int) -> DataFrame:
    """Score counted ``pairs`` by the counts of their ``words`` and the group ``totals``."""
    # The counts are many more rows than Spark expects of them, too many to send to every task.
    words = words.hint("merge")
    c1 = words.withColumnsRenamed({"word": "w1", "_c": "_c1"})
    c2 = words.withColumnsRenamed({"word": "w2", "_c": "_c2"})
    scored = (pairs.join(c1, [*group_cols, "w1"]).join(c2, [*group_cols, "w2"]).join(totals, group_cols)
              .withColumn("score", chi_square(F.col("_n"), F.col("_c1"), F.col("_c2"), F.col("pair_count"))))
    top = top_k_within(scored.where(F.col("score").isNotNull()), group_cols,
                       [F.desc("score"), F.asc("w1"), F.asc("w2")], top_n)
    return top.select(*group_cols, F.col("rank").cast("int").alias("rank"), "w1", "w2", "pair_count", "score")


def scored_bigrams(posts: DataFrame, group_cols: list[str], top_n: int = DEFAULT_TOP_PAIRS) -> DataFrame:
    """Best ``top_n`` pairs per group: ``*group_cols, rank, w1, w2, pair_count, score``.

    ``posts`` holds ``*group_cols, words``.  Word and pair occurrences are
    counted with partial aggregation; ``N`` per group is a small table joined
    back on the group key.  Pairs with a zero denominator are dropped.
    """
    g = list(group_cols) or ["_g"]
    rows = written(posts.where(F.size("words") > 0), "worded-posts")
    if not group_cols:
        rows = rows.withColumn("_g", F.lit(0))
    totals = rows.groupBy(*g).agg(F.sum(F.size("words")).alias("_n"))
    if not group_cols:
        totals = F.broadcast(totals)  # a single row
    words = (rows.select(*g, F.explode("words").alias("word"))
             .groupBy(*g, "word").agg(F.count(F.lit(1)).alias("_c")))
    pairs = rows.select(*g, F.inline(adjacent_pairs(F.col("words")))).groupBy(*g, "w1", "w2").agg(
        F.count(F.lit(1)).alias("pair_count"))
    return _best(pairs, words, totals, g, top_n).drop("_g")


def windowed_bigrams(tokenised: DataFrame, length: int = 300, slide: int = 30,
                     top_n: int = DEFAULT_TOP_PAIRS) -> DataFrame:
    """Best pairs per sliding window of the posts' timestamps.

    Words and pairs are counted per pane of ``slide`` seconds, and only these
    counts are added up into windows.
    """
    posts = written(tokenised.where(F.size("words") > 0).select("ts", "words"), "worded-posts")
    n = F.count(F.lit(1))

    def counts(rows: DataFrame, keys: list[str], measures: dict[str, Column]) -> DataFrame:
        return sliding_sums(rows, "ts", keys, measures, length, slide).drop("window_end")

    words = counts(posts.select("ts", F.explode("words").alias("word")), ["word"], {"_c": n})
    pairs = counts(posts.select("ts", F.inline(adjacent_pairs(F.col("words")))), ["w1", "w2"], {"pair_count": n})
    totals = counts(posts.select("ts", F.size("words").alias("size")), [], {"_n": F.sum("size")})
    return _best(pairs, words, totals, ["window_start"], top_n)


@F.pandas_udf(ArrayType(StringType()))
def _best_pairs(word_lists: pd.Series, top_n: pd.Series) -> pd.Series:
    """Best pairs of single long posts, by the same score and order as ``scored_bigrams``."""
    def best(words: list[str] | None, n: int) -> list[str] | None:
        if words is None:
            return None
        words = list(words)
        total, single, pairs = float(len(words)), Counter(words), Counter(zip(words, words[1:]))

        def place(pair: tuple[str, str]) -> tuple[float, str, str]:
            c1, c2 = (float(single[w]) for w in pair)
            below = (c1 * c2) * ((total - c1) * (total - c2))
            return (-(total * (total * pairs[pair] - c1 * c2) ** 2 / below) if below else math.inf, *pair)

        return [" ".join(pair) for pair in sorted(pairs, key=place)[:n]]

    return pd.Series([best(*row) for row in zip(word_lists, top_n)], dtype=object)


def presence_arrays(words: Column, top_n: int = DEFAULT_TOP_PAIRS) -> tuple[Column, Column]:
    """Distinct words of a post, and its ``top_n`` best distinct pairs as ``"w1 w2"``.

    Pairs are scored within their own post, where all its words are at hand.
    Scores matter only for a post with more pairs than are kept.
    """
    pairs = F.array_distinct(F.transform(adjacent_pairs(words), lambda p: F.concat_ws(" ", p["w1"], p["w2"])))
    long = F.when(F.size(words) > top_n + 1, words)
    return F.array_distinct(words), F.coalesce(_best_pairs(long, F.lit(top_n)), pairs)


def presence_features(tokenised: DataFrame, top_n: int = DEFAULT_TOP_PAIRS) -> DataFrame:
    """``post_id, kind, feature``: each distinct word and each best pair of a post."""
    words, pairs = presence_arrays(F.col("words"), top_n)

    def marked(features: Column, kind: str) -> Column:
        return F.transform(features, lambda f: F.struct(F.lit(kind).alias("kind"), f.alias("feature")))

    return tokenised.select("post_id", F.inline(F.concat(marked(words, "word"), marked(pairs, "bigram"))))
