"""Approximate window top words stay within their error bound."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from murmur.operators.heavy_hitters import approx_top_words


def test_estimates_bound_exact_counts(spark):
    rng = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    words = [f"w{i}" for i in range(60)]
    rows = [(base + dt.timedelta(seconds=rng.randrange(0, 3000)),
             words[min(int(rng.expovariate(0.15)), 59)], rng.randrange(1, 3)) for _ in range(3000)]
    weights = spark.createDataFrame(rows, "ts timestamp, word string, n_hashtags long")
    m = 8
    approx = approx_top_words(weights, k=5, m=m).collect()
    from murmur.functions.windows import sliding_sums
    exact = {(r.window_start, r.word): r.total_count for r in sliding_sums(
        weights, "ts", ["word"], {"total_count": F.sum("n_hashtags")}, 900, 15).collect()}
    totals = {}
    for (ws, _), c in exact.items():
        totals[ws] = totals.get(ws, 0) + c
    assert {r.window_start for r in approx} == set(totals)
    for r in approx:
        c = exact.get((r.window_start, r.word), 0)
        assert c <= r.count_estimate <= c + totals[r.window_start] / (m + 1)


def test_tied_words_keep_their_windows(spark):
    at = dt.datetime(2024, 1, 1)
    tied = spark.createDataFrame([(at, f"w{i:02}", 1) for i in range(20)],
                                 "ts timestamp, word string, n_hashtags long")
    found = approx_top_words(tied, k=3, m=8).collect()
    assert len({r.window_start for r in found}) == 60
    assert {r.count_estimate for r in found} == {1}


def test_posts_are_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(n):
        read.add(1)
        return n

    at = dt.datetime(2024, 1, 1)
    weights = spark.createDataFrame([(at, f"w{i}", 1) for i in range(20)], "ts timestamp, word string, n long")
    assert len(approx_top_words(weights.select("ts", "word", counted("n").alias("n_hashtags")), k=3).collect()) == 180
    assert read.value == 20
