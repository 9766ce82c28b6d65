"""Approximate top words per sliding window in bounded memory.

Each pane is reduced to a Misra-Gries summary of at most ``m`` counters:
keep the ``m`` largest counts and subtract the ``(m+1)``-th largest from each.
Words that reach zero stay, so a pane of equally frequent words keeps its
windows.  Summaries are mergeable: a window adds the summaries of its panes.
Adding back everything that was subtracted (``D``) turns the under-estimates into over-estimates with
``c <= estimate <= c + D`` and ``D <= F / (m + 1)`` for ``F`` facts in the
window.  Per window at most ``panes x m`` rows are ever held.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.functions.windows import bucket_micros, pane_sums
from murmur.operators.ranking import top_k_within
from murmur.session import written

#: Counters per summary; the estimate error is at most F / (COUNTERS + 1).  Up to
#: 1000 ranks Spark prunes in every task before it brings a pane together, so a
#: pane's task reads this many words from each other task and not all of them.
COUNTERS = 999


def approx_top_words(weights: DataFrame, k: int = 10, m: int = COUNTERS, length: int = 900,
                     slide: int = 15) -> DataFrame:
    """``window_start, word, count_estimate`` for about the ``k`` top words per window.

    ``weights`` holds ``ts, word, n_hashtags`` (facts per post and word).  At most
    ``m`` words are given per window.
    """
    panes = (weights.groupBy(bucket_micros("ts", slide).alias("_pane"), "word")
             .agg(F.sum("n_hashtags").alias("c")))
    ranked = top_k_within(panes, ["_pane"], [F.desc("c"), F.asc("word")], m + 1, "_r")
    cut = F.max(F.when(F.col("_r") == m + 1, F.col("c"))).over(Window.partitionBy("_pane"))
    summary = written(ranked.withColumn("_cut", F.coalesce(cut, F.lit(0))).where(F.col("_r") <= m)
                      .select("_pane", "word", (F.col("c") - F.col("_cut")).alias("c"), "_cut"), "word-summaries")
    taken = pane_sums(summary.groupBy("_pane").agg(F.max("_cut").alias("_d")), [], ["_d"], length, slide).select("_ws", "_d")
    sums = pane_sums(summary, ["word"], ["c"], length, slide).select("_ws", "word", "c")
    # What pruning a window takes off its words is added back, so their order and estimates do not depend on it.
    top = top_k_within(sums, ["_ws"], [F.desc("c"), F.asc("word")], min(k, m)).join(F.broadcast(taken), "_ws")
    return top.select(F.timestamp_micros("_ws").alias("window_start"), "word",
                      (F.col("c") + F.col("_d")).cast("long").alias("count_estimate"))
