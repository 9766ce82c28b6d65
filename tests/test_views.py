"""SQL text on the views of the message log. All messages are made up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from murmur.plans import views


@pytest.fixture(scope="module")
def posts(spark):
    rnd = random.Random(8)
    rows = [(f"p{i}", [f"w{min(int(rnd.expovariate(0.2)), 30)}" for _ in range(rnd.randrange(6))], rnd.random() - 0.5,
             rnd.sample(["#a", "#b", "#É"], rnd.randrange(1, 4)) * rnd.randrange(1, 3), rnd.random() < 0.3) for i in range(300)]
    views.create_views(spark.createDataFrame(rows, "post_id string, words array<string>, polarity double, hashtags array<string>, is_retweet boolean"))
    return [(set(w), p, set(h), r) for _, w, p, h, r in rows if w]


def test_report_of_top_words(spark, posts):
    counts = Counter(w for words, *_ in posts for w in words)
    rows = spark.sql(views.TOP_WORD_REPORT).orderBy("rank").collect()
    assert [(r.word, r.posts) for r in rows] == sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:20]
    for r in rows:
        of = [p for p in posts if r.word in p[0]]
        tags = Counter(h for p in of for h in p[2])
        assert r.retweets == sum(p[3] for p in of) and r.mean_polarity == pytest.approx(sum(p[1] for p in of) / len(of))
        assert [tuple(t) for t in r.hashtags] == sorted(tags.items(), key=lambda t: (-t[1], t[0].encode()))


@pytest.mark.parametrize("view, originals", [("all_rollup", False), ("orig_rollup", True)])
def test_rollups(spark, posts, view, originals):
    expected = defaultdict(int)
    for words, _, tags, retweet in posts:
        for w in words if not (retweet and originals) else ():
            for h in tags:
                for key in ((w, h, 0), (w, None, 1), (None, None, 3)):
                    expected[key] += 1
    assert {(r.word, r.hashtag, r.level): r["count"] for r in spark.sql(f"SELECT * FROM {view}").collect()} == expected
