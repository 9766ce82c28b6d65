"""Trend facts, counts, breakdowns and rollups on small hand-built posts."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from murmur.functions.lookups import lexicon_from_table, stop_set
from murmur.functions.text import drop_stop_words
from murmur.operators import trends as TR
from murmur.operators.ranking import rank_all_counted, top_k_counted
from murmur.operators.sentiment import polarity
from murmur.plans import trends
from murmur.sources.tables import SCHEMAS

EPOCH = dt.datetime(2024, 1, 1)

POST_SCHEMA = "post_id bigint, ts timestamp, is_retweet boolean, words array<string>, hashtags array<string>"


def _posts(spark, rows):
    return spark.createDataFrame(
        [(pid, EPOCH + dt.timedelta(seconds=sec), rt, w, h) for pid, sec, rt, w, h in rows],
        POST_SCHEMA)


@pytest.fixture(scope="module")
def five_facts(spark):
    # Posts whose facts are (a hi #hi) (a there #hi) (b hi #hi) (b hi #ho) (c yo "" repost).
    return _posts(spark, [(1, 0, False, ["hi", "there"], ["#hi"]),
                          (2, 1, False, ["hi"], ["#hi", "#ho"]),
                          (3, 2, True, ["yo"], [""])])


@pytest.fixture(scope="module")
def four_posts(spark):
    # Tokenised posts with hand-typed word and hashtag arrays.
    return _posts(spark, [(1, 0, False, ["hi", "you"], [""]),
                          (2, 1, True, ["hi", "there"], ["#yo", "#you"]),
                          (3, 2, True, ["hey", "you"], ["#you"]),
                          (4, 3, False, ["hi", "guy", "hey"], ["#you"])])


def test_facts_and_word_counts(five_facts):
    facts = TR.facts_of(five_facts)
    assert facts.count() == 5
    counts = {r.word: r.total_count for r in TR.word_counts(five_facts).collect()}
    assert counts == {"hi": 3, "there": 1, "yo": 1}
    posts = {r.word: (r.post_count, r.total_count) for r in TR.posts_per_word(five_facts).collect()}
    assert posts == {"hi": (2, 3), "there": (1, 1), "yo": (1, 1)}


def test_breakdown_and_json(five_facts):
    detail = TR.word_hashtag_counts(TR.facts_of(five_facts))
    rows = {r.word: r for r in TR.word_breakdown(detail).collect()}
    assert rows["hi"].total_count == 3
    assert [tuple(b) for b in rows["hi"].breakdown] == [("#hi", False, 2), ("#ho", False, 1)]
    assert [tuple(b) for b in rows["yo"].breakdown] == [("", True, 1)]
    docs = {r.word: json.loads(r.json) for r in TR.breakdown_json(TR.word_breakdown(detail)).collect()}
    assert docs["there"] == {"word": "there", "total_count": 1,
                             "hashtags": [{"hashtag": "#hi", "is_retweet": False, "count": 1}]}


def test_top_words_and_top_breakdown(five_facts):
    counts = TR.word_counts(five_facts)
    top = [(r.rank, r.word, r.total_count) for r in TR.top_words(counts, 2).orderBy("rank").collect()]
    assert top == [(1, "hi", 3), (2, "there", 1)]
    detail = TR.word_hashtag_counts(TR.facts_of(five_facts))
    rows = sorted(tuple(r) for r in TR.top_word_breakdown(counts, detail, 2).collect())
    assert rows == [(1, "hi", 3, "#hi", False, 2), (1, "hi", 3, "#ho", False, 1),
                    (2, "there", 1, "#hi", False, 1)]


def test_hashtag_counts_rank(five_facts):
    rows = {r.hashtag: (r["count"], r["rank"]) for r in TR.hashtag_counts(five_facts).collect()}
    # Ties go to the smaller hashtag in byte order, and "" sorts before "#ho".
    assert rows == {"#hi": (3, 1), "": (1, 2), "#ho": (1, 3)}


def test_rollup(four_posts):
    facts = TR.facts_of(four_posts)
    assert facts.count() == 11
    roll = TR.word_hashtag_rollup(facts).collect()
    assert len(roll) == 15
    assert sum(1 for r in roll if r.level == 0) == 9
    total = [r for r in roll if r.level == 3]
    assert len(total) == 1 and total[0]["count"] == 11
    originals = TR.word_hashtag_rollup(facts.where(~F.col("is_retweet"))).collect()
    assert len(originals) == 10 and sum(1 for r in originals if r.level == 0) == 5


def test_rollup_of_nothing_is_a_zero_total(four_posts):
    rows = TR.word_hashtag_rollup(TR.facts_of(four_posts).where(F.lit(False))).collect()
    assert [(r.word, r.hashtag, r["count"], r.level) for r in rows] == [(None, None, 0, 3)]


def test_rollup_leaves_order(four_posts):
    rows = TR.rollup_leaves(TR.facts_of(four_posts)).orderBy("position").collect()
    got = [(r.word, r.hashtag, r["count"]) for r in rows]
    assert got == [("guy", "#you", 1), ("hey", "#you", 2), ("hi", "#you", 2), ("hi", "#yo", 1),
                   ("hi", "", 1), ("there", "#you", 1), ("there", "#yo", 1), ("you", "#you", 1),
                   ("you", "", 1)]
    assert [r.position for r in rows] == list(range(1, 10))


def test_window_counts_match_brute_force(spark):
    import random
    rng = random.Random(7)
    rows = [(i, rng.randrange(0, 4000), rng.random() < 0.3,
             rng.sample(["a", "b", "c", "d", "e"], rng.randrange(1, 4)),
             rng.sample(["#x", "#y", ""], rng.randrange(1, 3))) for i in range(300)]
    posts = _posts(spark, rows)
    got = {(r.window_start, r.word): r.total_count
           for r in TR.windowed_word_counts(posts, 900, 15).collect()}
    import datetime as dt
    base = dt.datetime(2024, 1, 1)
    epoch0 = int((base - dt.datetime(1970, 1, 1)).total_seconds())
    want = {}
    for _, sec, _, words, tags in rows:
        t = epoch0 + sec
        first = t - t % 15
        for ws in range(first - 885, first + 1, 15):
            for w in set(words):
                key = (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=ws), w)
                want[key] = want.get(key, 0) + len(set(tags))
    assert got == want
    ranked = TR.ranked_word_counts(posts, 900, 15).collect()
    by_window = {}
    for r in ranked:
        by_window.setdefault(r.window_start, []).append(r)
    for ws, rs in by_window.items():
        expect = sorted(rs, key=lambda r: (-r.total_count, r.word))
        assert [r.rank for r in expect] == list(range(1, len(rs) + 1))
    top = TR.top_words_by_window(posts, 2, 900, 15).collect()
    for r in top:
        expect = sorted(by_window[r.window_start], key=lambda x: (-x.total_count, x.word))
        assert expect[r.rank - 1].word == r.word


def test_vocabulary_is_stemmed_once_per_batch(spark, tmp_path):
    """Stems come with the words of a post, not from a later step over every use of a word."""
    (spark.createDataFrame([(1, "the cities of cats"), (2, "city boxes #x as")], "status_id long, text string")
     .select(*[F.col(f.name) if f.name in ("status_id", "text") else F.lit(dt.datetime(2024, 1, 1)).alias(f.name)
               if f.name in ("created_at", "ingested_at") else F.lit(None).cast(f.dataType).alias(f.name)
               for f in SCHEMAS["statuses"]]).write.parquet(f"{tmp_path}/statuses.parquet"))
    for name, rows in (("stop_words", [("the", "english")]), ("singular_rules", [(1, "exact", "citi", "city")])):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    found = trends.vocabulary_singulars(spark, str(tmp_path))
    assert {tuple(r) for r in found.collect()} == {("citi", "city"), ("cat", "cat"), ("box", "box")}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("changed(") == 1


def test_all_ranks_by_count(spark):
    """Ranks of counts equal those of the full order, ties and large counts included."""
    rows = [(g, f"w{i}", (i * i) % (40 if g else 3) - 1) for g in range(2) for i in range(60)]
    counts = spark.createDataFrame(rows, "g int, word string, n long")
    expected = {(g, w, n, 1 + sum((-m, v) < (-n, w) for h, v, m in rows if h == g)) for g, w, n in rows}
    assert {tuple(r) for r in rank_all_counted(counts, "g", "n", "word").select("g", "word", "n", "rank").collect()} == expected


def test_word_lists_may_be_long(spark):
    """60,000 entries work like a few."""
    names = spark.range(60_000).select(F.concat(F.lit("w"), "id").alias("word"))
    stop = stop_set(names.withColumn("list", F.lit("english")))
    lexicon = lexicon_from_table(names.select("word", F.lit("polar").alias("kind"), F.lit(0.25).alias("polarity"),
                                              F.lit(None).cast("double").alias("intensity")))
    post = spark.createDataFrame([(["w59999", "free"],)], "tokens array<string>")
    row = post.select(drop_stop_words(F.col("tokens"), stop).alias("kept"), polarity(F.col("tokens"), lexicon).alias("p")).first()
    assert (row.kept, row.p) == (["free"], 0.25)


def test_hashtag_breakdown(spark):
    facts = spark.createDataFrame(
        [("a", "hi", "#hi", False), ("a", "there", "#hi", False), ("b", "hi", "#hi", False), ("b", "hi", "#ho", False),
         ("c", "yo", "", True)], "post_id string, word string, hashtag string, is_retweet boolean")
    got = {r.hashtag: (r.total_count, [tuple(b) for b in r.breakdown])
           for r in TR.hashtag_breakdown(TR.word_hashtag_counts(facts)).collect()}
    assert got == {"#hi": (3, [("hi", False, 2), ("there", False, 1)]), "#ho": (1, [("hi", False, 1)]),
                   "": (1, [("yo", True, 1)])}


def test_rising_words_match_brute_force(spark):
    rng = random.Random(4)
    posts = [(i, rng.randrange(60), rng.sample("abcdef", rng.randint(1, 3)), ["#x", "#y"][:rng.randint(1, 2)])
             for i in range(60)]
    frame = spark.createDataFrame([(i, EPOCH + dt.timedelta(seconds=s), False, w, h) for i, s, w, h in posts],
                                  "post_id long, ts timestamp, is_retweet boolean, words array<string>, hashtags array<string>")
    got = {(int((r.window_start - EPOCH).total_seconds()), r.rank, r.word, r.total_count, r.base_count, round(r.growth, 9))
           for r in TR.rising_words(frame, 2, 20, 5).collect()}

    def counts(start):
        return Counter(w for _, s, words, tags in posts if start <= s < start + 20 for w in words for _ in tags)

    expected = set()
    for start in range(-20, 80, 5):
        now, base = counts(start), counts(start - 20)
        if now and base:
            growth = {w: Fraction(now[w], now.total()) - Fraction(base[w], base.total()) for w in now}
            best = sorted((w for w in now if growth[w] > 0), key=lambda w: (-growth[w], w))[:2]
            expected |= {(start, i + 1, w, now[w], base[w], round(float(growth[w]), 9)) for i, w in enumerate(best)}
    assert got == expected


def test_corrections_complete_the_published_words(spark):
    ranked = lambda rows: spark.createDataFrame(
        [(EPOCH + dt.timedelta(seconds=s), r, w, n) for s, r, w, n in rows],
        "window_start timestamp, rank int, word string, total_count long")
    published = ranked([(0, 1, "a", 5), (0, 2, "b", 3), (15, 1, "a", 1)])
    complete = ranked([(0, 1, "a", 5), (0, 2, "c", 4), (15, 1, "a", 2), (30, 1, "d", 1)])
    changes = TR.top_word_corrections(published, complete)
    assert sorted((r.word, r.published_rank, r.corrected_rank) for r in changes.collect() if r.word != "a") == [
        ("b", 2, None), ("c", None, 2), ("d", None, 1)]
    once = TR.corrected_top_words(published, changes)
    for result in (once, TR.corrected_top_words(once, changes)):
        assert sorted(map(tuple, result.select(complete.columns).collect())) == sorted(map(tuple, complete.collect()))


def test_rising_words_read_posts_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("array<string>")
    def counted(words):
        read.add(1)
        return words

    posts = _posts(spark, [(i, 15 * i, False, ["a", f"w{i}"], ["#x"]) for i in range(12)])
    assert TR.rising_words(posts.withColumn("words", counted.asNondeterministic()("words")), 2, 60, 15).collect()
    assert read.value == 12


def _counted(spark, posts):
    """Posts that count how often one of them is read."""
    read = spark.sparkContext.accumulator(0)

    @F.udf("array<string>")
    def counted(words):
        read.add(1)
        return words

    return read, posts.withColumn("words", counted.asNondeterministic()("words"))


def test_words_of_a_text_take_one_step(spark, capsys):
    posts = spark.createDataFrame([(1, EPOCH, False, "RT the Cats, cats #Dogs and\ndogs! #Dogs #"), (2, EPOCH, True, "the #a#b")],
                                  "post_id long, ts timestamp, is_retweet boolean, text string")
    rows = TR.trend_posts(posts, ["the", "and"], [("suffix", "s", "")])
    assert [(r.post_id, r.words, r.hashtags) for r in rows.collect()] == [(1, ["cat", "anddog"], ["#", "#Dogs"])]
    rows.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_rollup_reads_posts_once(spark, four_posts):
    read, posts = _counted(spark, four_posts)
    assert TR.word_hashtag_rollup(TR.facts_of(posts)).collect()
    assert read.value == four_posts.count()


def test_top_word_breakdown_cleans_texts_once(spark, tiny_dir, capsys):
    trends.top_word_breakdown(spark, tiny_dir).explain()
    assert "ArrowEvalPython" not in capsys.readouterr().out  # cleaned posts are kept


def test_top_counts_with_ties(spark):
    rng = random.Random(5)
    rows = [(w, f"k{i}", rng.choice([0, 1, 2, 3, 50, 51, 52, 10**12])) for w in range(20) for i in range(rng.randrange(1, 60))]
    counts = spark.createDataFrame(rows, "w int, key string, n long")
    expected = sorted((w, i + 1, -n, key) for w in range(20)
                      for i, (n, key) in enumerate(sorted((-n, key) for v, key, n in rows if v == w)[:10]))
    assert sorted((r.w, r["rank"], r.n, r.key) for r in top_k_counted(counts, "w", "n", "key", 10).collect()) == expected


def test_window_breakdowns_add_up_words_once(spark):
    posts = _posts(spark, [(i, 15 * i, False, ["a", f"w{i}"], ["#x"]) for i in range(12)])
    read, counted = _counted(spark, posts)
    panes = counted.select("ts", F.explode("words").alias("word"), F.lit("#x").alias("hashtag"), "is_retweet",
                           F.lit(1).cast("long").alias("count"))
    assert TR.breakdowns_of_panes(panes, 2, 60, 15).collect()
    assert read.value == 2 * 12  # for the totals and for the detail
