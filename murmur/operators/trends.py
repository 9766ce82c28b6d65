"""Trend operators: words and hashtags per post, word x hashtag facts, counts,
nested breakdowns, rollups and sliding-window rankings.

A post with ``W`` distinct words and ``H`` distinct hashtags yields ``W x H``
facts.  Word-level totals only need each (post, word) weighted by ``H``, and
hashtag-level totals each (post, hashtag) weighted by ``W``; only the
breakdown reports materialise the full product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.functions.compute import with_computed
from murmur.functions.stemming import singular_stem, trend_words
from murmur.functions.text import hashtags_by_token
from murmur.functions.windows import bucket_start, sliding_sums
from murmur.operators.ranking import rank_all_counted, rank_all_within, top_k_counted, top_k_within
from murmur.session import written

#: Shortest word (or stem) that counts as a trend word.
MIN_WORD_LENGTH = 3


def unstemmed_words(text: Column, stop: list[str]) -> Column:
    """Distinct words of 3+ characters of a text, sorted."""
    return F.sort_array(trend_words(text, stop, lambda word: word if len(word) >= MIN_WORD_LENGTH else None))


def post_words(posts: DataFrame, stop: list[str]) -> DataFrame:
    """``post_id, words``: distinct unstemmed words of 3+ characters, sorted."""
    words = unstemmed_words(F.col("text"), stop)
    return with_computed(posts, ["post_id"], {"words": words}).where(F.size("words") > 0)


def trend_posts(posts: DataFrame, stop: list[str], rules: list[tuple[str, str, str]],
                extra: list[str] | None = None) -> DataFrame:
    """One row per post with words: ``post_id, ts, is_retweet, *extra, words, hashtags``."""
    words = trend_words(F.col("text"), stop, singular_stem(rules, MIN_WORD_LENGTH))
    out = with_computed(posts, ["post_id", "ts", "is_retweet", *(extra or [])], {
        "words": words, "hashtags": hashtags_by_token("text")})
    return out.where(F.size("words") > 0)


def unstemmed_trend_posts(posts: DataFrame, stop: list[str]) -> DataFrame:
    """As ``trend_posts`` with the unstemmed words of ``post_words``."""
    out = with_computed(posts, ["post_id", "ts", "is_retweet"], {
        "words": unstemmed_words(F.col("text"), stop), "hashtags": hashtags_by_token("text")})
    return out.where(F.size("words") > 0)


def facts_of(trend_post_rows: DataFrame) -> DataFrame:
    """Explode posts into ``post_id, ts, word, hashtag, is_retweet`` facts."""
    return trend_post_rows.select(
        "post_id", "ts", F.explode("words").alias("word"),
        "hashtags", "is_retweet"
    ).select("post_id", "ts", "word", F.explode("hashtags").alias("hashtag"), "is_retweet")


def post_word_weights(trend_post_rows: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """``post_id, ts, is_retweet, *extra, word, n_hashtags``: one row per (post, word)."""
    return trend_post_rows.select("post_id", "ts", "is_retweet", *(extra or []),
                                  F.explode("words").alias("word"),
                                  F.size("hashtags").cast("long").alias("n_hashtags"))


def post_hashtag_weights(trend_post_rows: DataFrame) -> DataFrame:
    """``post_id, ts, hashtag, n_words``: one row per (post, hashtag)."""
    return trend_post_rows.select("post_id", "ts", F.explode("hashtags").alias("hashtag"),
                                  F.size("words").cast("long").alias("n_words"))


def word_counts(trend_post_rows: DataFrame) -> DataFrame:
    """``word, total_count``: facts per word (each post weighted by its hashtags)."""
    return (post_word_weights(trend_post_rows).groupBy("word")
            .agg(F.sum("n_hashtags").alias("total_count")))


def posts_per_word(trend_post_rows: DataFrame) -> DataFrame:
    """``word, post_count, total_count``: distinct posts and facts per word."""
    return (post_word_weights(trend_post_rows).groupBy("word")
            .agg(F.count(F.lit(1)).alias("post_count"), F.sum("n_hashtags").alias("total_count")))


def hashtag_counts(trend_post_rows: DataFrame) -> DataFrame:
    """``hashtag, count, rank``: facts per hashtag (weighted by words), ranked."""
    counts = (post_hashtag_weights(trend_post_rows).groupBy("hashtag")
              .agg(F.sum("n_words").alias("count")))
    ranked = rank_all_within(counts, [], [F.desc("count"), F.asc("hashtag")])
    return ranked.select("hashtag", "count", "rank")


def word_hashtag_counts(facts: DataFrame) -> DataFrame:
    """``word, hashtag, is_retweet, count`` over the facts."""
    return facts.groupBy("word", "hashtag", "is_retweet").agg(F.count(F.lit(1)).alias("count"))


BREAKDOWN_TYPE = "array<struct<hashtag:string,is_retweet:boolean,count:bigint>>"


def nest_breakdown(detail: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: ``total_count`` and the sorted (hashtag, is_retweet, count) list."""
    return detail.groupBy(*keys).agg(
        F.sum("count").alias("total_count"),
        F.sort_array(F.collect_list(F.struct("hashtag", "is_retweet", "count"))).alias("breakdown"))


def word_breakdown(counts: DataFrame) -> DataFrame:
    """``word, total_count, breakdown`` from ``word_hashtag_counts``."""
    return nest_breakdown(counts, ["word"])


def breakdown_json(breakdown: DataFrame) -> DataFrame:
    """``word, json``: the breakdown row as a JSON object with named members."""
    doc = F.struct("word", "total_count", F.col("breakdown").alias("hashtags"))
    return breakdown.select("word", F.to_json(doc).alias("json"))


def window_breakdown_json(breakdown: DataFrame) -> DataFrame:
    """``window_start, window_end, rank, word, json`` of windowed breakdowns."""
    doc = F.struct("word", "total_count", F.col("breakdown").alias("hashtags"))
    return breakdown.select("window_start", "window_end", "rank", "word", F.to_json(doc).alias("json"))


def hashtag_breakdown(counts: DataFrame) -> DataFrame:
    """``hashtag, total_count, breakdown`` from ``word_hashtag_counts``, by word and repost flag."""
    return counts.groupBy("hashtag").agg(
        F.sum("count").alias("total_count"),
        F.array_sort(F.collect_list(F.struct("word", "is_retweet", "count"))).alias("breakdown"))


def top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """``rank, word, total_count``: the ``k`` words with most facts."""
    top = top_k_within(counts, [], [F.desc("total_count"), F.asc("word")], k)
    return top.select(F.col("rank").cast("int").alias("rank"), "word", "total_count")


def top_word_breakdown(counts: DataFrame, detail: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` top words, each with its (hashtag, is_retweet) rows."""
    top = top_words(counts, k)
    return (detail.join(F.broadcast(top), "word")
            .select("rank", "word", "total_count", "hashtag", "is_retweet", "count"))


def word_hashtag_rollup(facts: DataFrame) -> DataFrame:
    """Leaves (level 0), per-word subtotals (1) and the grand total (3).

    Leaves are counted once and kept; subtotals and the total are sums of leaves, and
    the total is a global aggregate, so it exists (as 0) even with no facts.
    """
    leaves = written(facts.groupBy("word", "hashtag").agg(F.count(F.lit(1)).alias("count")), "rollup-leaves")
    subtotals = leaves.groupBy("word").agg(F.sum("count").alias("count"))
    total = leaves.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("count"))
    return (leaves.select("word", "hashtag", "count", F.lit(0).alias("level"))
            .unionByName(subtotals.select("word", F.lit(None).cast("string").alias("hashtag"),
                                          "count", F.lit(1).alias("level")))
            .unionByName(total.select(F.lit(None).cast("string").alias("word"),
                                      F.lit(None).cast("string").alias("hashtag"),
                                      "count", F.lit(3).alias("level"))))


def rollup_leaves(facts: DataFrame) -> DataFrame:
    """Leaf rows numbered by word asc, count desc, hashtag desc."""
    leaves = facts.groupBy("word", "hashtag").agg(F.count(F.lit(1)).alias("count"))
    ranked = rank_all_within(
        leaves, [], [F.asc_nulls_first("word"), F.desc("count"), F.desc_nulls_last("hashtag")],
        rank_col="position")
    return ranked.select("word", "hashtag", "count", "position")


# ---------------------------------------------------------------- windows


def windowed_word_counts(trend_post_rows: DataFrame, length: int = 900, slide: int = 15
                         ) -> DataFrame:
    """``window_start, window_end, word, total_count`` over sliding windows."""
    return sliding_sums(post_word_weights(trend_post_rows), "ts", ["word"],
                        {"total_count": F.sum("n_hashtags")}, length, slide)


def ranked_word_counts(trend_post_rows: DataFrame, length: int = 900, slide: int = 15
                       ) -> DataFrame:
    """Every word of every window with its rank in that window."""
    counts = windowed_word_counts(trend_post_rows, length, slide)
    ranked = rank_all_counted(counts, "window_start", "total_count", "word")
    return ranked.select("window_start", "word", "total_count", "rank")


def top_words_by_window(trend_post_rows: DataFrame, k: int = 10, length: int = 900,
                        slide: int = 15) -> DataFrame:
    """``window_start, rank, word, total_count`` for the ``k`` best words per window."""
    counts = windowed_word_counts(trend_post_rows, length, slide)
    top = top_k_counted(counts, "window_start", "total_count", "word", k)
    return top.select("window_start", F.col("rank").cast("int").alias("rank"), "word",
                      "total_count")


def hashtag_window_counts(trend_post_rows: DataFrame, length: int = 900, slide: int = 5
                          ) -> DataFrame:
    """``window_start, hashtag, count``: facts per hashtag per sliding window."""
    sums = sliding_sums(post_hashtag_weights(trend_post_rows), "ts", ["hashtag"],
                        {"count": F.sum("n_words")}, length, slide)
    return sums.select("window_start", "hashtag", "count")


def ranked_hashtags(window_counts: DataFrame, k: int = 10) -> DataFrame:
    top = top_k_counted(window_counts, "window_start", "count", "hashtag", k)
    return top.select("window_start", F.col("rank").cast("int").alias("rank"), "hashtag", "count")


def trend_breakdown_windows(trend_post_rows: DataFrame, k: int = 10, length: int = 900,
                            slide: int = 15) -> DataFrame:
    """Top ``k`` words per window, each with its hashtag-by-retweet breakdown.

    The top words are chosen from word-level totals first; only their
    (hashtag, is_retweet) detail is nested, so no window ever nests the
    breakdown of every word.
    """
    top = written(top_words_by_window(trend_post_rows, k, length, slide), "top-words")
    # Only words that rank in some window need their detail; AQE picks the
    # join strategy from the measured size of that word set.
    ranked_words = top.select("word").distinct()
    facts = facts_of(trend_post_rows).join(ranked_words, "word", "left_semi")
    detail = sliding_sums(facts, "ts", ["word", "hashtag", "is_retweet"],
                          {"count": F.count(F.lit(1))}, length, slide)
    return _breakdowns_of(top, detail)


def breakdowns_of_panes(counts: DataFrame, k: int = 10, length: int = 900, slide: int = 15) -> DataFrame:
    """As ``trend_breakdown_windows``, from facts counted per pane: ``ts, word, hashtag, is_retweet, count``."""
    measure = {"count": F.sum("count")}
    totals = sliding_sums(counts, "ts", ["word"], measure, length, slide)
    top = written(top_k_counted(totals, "window_start", "count", "word", k), "top-words")
    ranked = counts.join(top.select("word").distinct(), "word", "left_semi")
    return _breakdowns_of(top, sliding_sums(ranked, "ts", ["word", "hashtag", "is_retweet"], measure, length, slide))


def _breakdowns_of(top: DataFrame, detail: DataFrame) -> DataFrame:
    # A few rows per window, so the detail of other words is dropped where it is made.
    picked = detail.join(F.broadcast(top.select("window_start", "word", "rank")), ["window_start", "word"])
    nested = nest_breakdown(picked, ["window_start", "window_end", "rank", "word"])
    return nested.select("window_start", "window_end", F.col("rank").cast("int").alias("rank"),
                         "word", "total_count", "breakdown")


def rising_words(trend_post_rows: DataFrame, k: int = 10, length: int = 900, slide: int = 15) -> DataFrame:
    """Words whose share of all facts grew most since the window one length earlier.

    Shares are compared over their common denominator, so rounding decides no
    rank.  Windows without facts one length earlier give no rows.
    """
    panes = written(post_word_weights(trend_post_rows).groupBy(bucket_start("ts", slide).alias("ts"), "word")
                    .agg(F.sum("n_hashtags").alias("n")), "word-panes")
    later, none = F.col("ts") + F.make_dt_interval(secs=F.lit(length)), F.lit(0).cast("long")
    entry = lambda ts, now, before: F.struct(ts.alias("ts"), now.alias("total_count"), before.alias("base_count"))
    # Each pane counts in its own windows and, as their base, in those one length later.
    twice = lambda rows, *keys: rows.select(*keys, F.inline(F.array(
        entry(F.col("ts"), F.col("n"), none), entry(later, none, F.col("n")))))
    measures = {m: F.sum(m) for m in ("total_count", "base_count")}
    counts = sliding_sums(twice(panes, "word"), "ts", ["word"], measures, length, slide)
    sums = sliding_sums(twice(panes.groupBy("ts").agg(F.sum("n").alias("n"))), "ts", [], measures, length, slide).where(
        "base_count > 0").select("window_start", F.col("total_count").alias("facts"), F.col("base_count").alias("base_facts"))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    both = (counts.where("total_count > 0").join(F.broadcast(sums), "window_start")
            .withColumn("gain", exact("total_count") * exact("base_facts") - exact("base_count") * exact("facts")))
    top = top_k_within(both.where("gain > 0"), ["window_start"], [F.desc("gain"), F.asc("word")], k)
    growth = F.col("total_count") / F.col("facts") - F.col("base_count") / F.col("base_facts")
    return top.select("window_start", F.col("rank").cast("int").alias("rank"), "word", "total_count", "base_count",
                      growth.alias("growth"))


def top_word_corrections(published: DataFrame, complete: DataFrame) -> DataFrame:
    """What differs between two rankings ``window_start, rank, word, total_count``."""
    side = lambda df, name: df.select("window_start", "word", F.col("rank").alias(f"{name}_rank"),
                                      F.col("total_count").alias(f"{name}_count"))
    both = side(published, "published").join(side(complete, "corrected"), ["window_start", "word"], "full")
    same = (F.col("published_rank").eqNullSafe(F.col("corrected_rank"))
            & F.col("published_count").eqNullSafe(F.col("corrected_count")))
    return both.where(~same)


def corrected_top_words(published: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply ``top_word_corrections``; applying them again changes nothing."""
    kept = published.join(corrections.select("window_start", "word"), ["window_start", "word"], "left_anti")
    added = corrections.where("corrected_rank is not null").select(
        "window_start", F.col("corrected_rank").alias("rank"), "word", F.col("corrected_count").alias("total_count"))
    return kept.select(added.columns).unionByName(added)
