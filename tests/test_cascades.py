"""Spread of reposts, topic reports, bursts and label agreement against plain definitions. All posts are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from murmur.functions.lookups import Lexicon
from murmur.operators import agreement, cascades, topics
from murmur.sources.tables import STATUS_SCHEMA

START = dt.datetime(2024, 1, 1, 12)


def at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def status(i, written, user, text="text", original=None, arrived=None):
    """``original``: id, second it was written or None, text."""
    link = original and (original[0], 1, "a", None if original[1] is None else at(original[1]), original[2])
    return (i, at(written), at(written if arrived is None else arrived), user, None, None, text, link, None)


def test_cascades_match_sorted_lists(spark):
    draw = random.Random(1)
    posts = [(i, draw.choice([draw.randint(0, 4), draw.uniform(0, 2000)]), draw.randint(1, 9), draw.choice([7, 7, 7, 8, 9]))
             for i in range(100, 300)]
    rows = [status(i, round(s, 6), u, None, (o, None if o == 9 else -5, None)) for i, s, u, o in posts]
    rows += [status(100, 0, 99, None, (7, -5, None), arrived=9999), status(1, 0, 1), status(2, 0, 1, None, (None, 1, None))]
    found = {r.original_id: r for r in cascades.repost_cascades(spark.createDataFrame(rows, STATUS_SCHEMA)).collect()}
    assert set(found) == {7, 8, 9}
    for original, r in found.items():
        mine = sorted((at(round(s, 6)), u) for _, s, u, o in posts if o == original)
        times = [t for t, _ in mine]
        half = times[math.ceil(len(times) / 2) - 1]
        peak, n = min(Counter(int((t - START).total_seconds()) // 300 for t in times).items(), key=lambda p: (-p[1], p[0]))
        assert (r.retweets, r.accounts) == (len(mine), len({u for _, u in mine}))
        assert (r.first_at, r.last_at, r.half_at) == (times[0], times[-1], half)
        assert (r.peak_start, r.peak_retweets) == (at(300 * peak), n)
        if original == 9:
            assert r.posted_at is None and r.seconds_to_half is None
        else:
            assert r.posted_at == at(-5) and r.seconds_to_half == pytest.approx((half - at(-5)).total_seconds())


def test_digest_joins_reposts_with_their_original(spark):
    rows = [status(1, 0, 1, "Good tea"), status(2, 9, 2, "RT @a: Good t…", (1, 0, "Good tea")), status(3, 5, 3, "bad tea"),
            status(4, 6, 3, "bad tea"), status(4, 6, 3, "bad tea", arrived=50), status(5, 4000, 1, "tea"), status(6, 1, 1, "coffee")]
    found = topics.topic_digest(spark.createDataFrame(rows, STATUS_SCHEMA), [(1, ["tea"]), (2, ["tea", "good"])],
                                Lexicon(scores={"good": 0.5, "bad": -0.5})).collect()
    assert {tuple(r) for r in found} == {
        (at(0), 1, 1, "Good tea", 2, 2, at(0), 0.5), (at(0), 1, 2, "bad tea", 1, 2, at(5), -0.5),
        (at(0), 2, 1, "Good tea", 2, 2, at(0), 0.5), (at(3600), 1, 1, "tea", 1, 1, at(4000), 0.0)}


def test_suggestions_match_the_definition(spark):
    draw = random.Random(2)
    texts = {" ".join(draw.sample(["green", "tea", "#leaf", "cup", "the", "rain", "#tea", "sun", "#", "of"], draw.randint(1, 6)))
             for _ in range(80)}
    rows = spark.createDataFrame([(t,) for t in [*texts, *texts]], "text string")
    found = {(r.phrase_id, r.term): r for r in topics.topic_suggestions(rows, [(4, ["tea"])], ["the"]).collect()}
    terms = {t: {w for w in t.split() if (w[0] == "#" and len(w) > 1) or (w[0] != "#" and len(w) > 2 and w != "the")} for t in texts}
    matched, expected = {t for t in texts if {"tea", "#tea"} & set(t.split())}, {}
    for term in set().union(*terms.values()) - {"tea", "#tea"}:
        having, score = {t for t in texts if term in terms[t]}, 0
        if len(having & matched) * len(texts) > len(having) * len(matched):
            for row, column in itertools.product((matched, texts - matched), (having, texts - having)):
                if row & column:
                    score += 2 * len(row & column) * math.log(len(row & column) * len(texts) / len(row) / len(column))
            expected[4, term] = (len(having & matched), len(having), score)
    assert expected and set(found) == set(expected)
    for key, (both, having, score) in expected.items():
        assert (found[key].matched_texts, found[key].texts) == (both, having) and found[key].score == pytest.approx(score)
    assert [r.rank for r in sorted(found.values(), key=lambda r: (-r.score, r.term))] == list(range(1, len(found) + 1))


def cheapest_states(uses: list[int], posts: list[int]) -> tuple[float, int, tuple[int, ...]]:
    """Try every sequence of calm (0) and bursting (1) intervals."""
    p = sum(uses) / sum(posts)
    cost = lambda r, d, q: -(r * math.log(q) + (d - r) * math.log(1 - q))
    return min((round(sum(cost(r, d, p * (1 + s)) for r, d, s in zip(uses, posts, states))
                      + math.log(len(uses)) * sum(b > a for a, b in zip((0, *states), states)), 9), sum(states), states)
               for states in itertools.product((0, 1), repeat=len(uses)))


def test_agreement_counts_every_cell(spark):
    posts = spark.createDataFrame([(1, "good day"), (2, "not good"), (3, "table"), (4, "good")], "post_id long, text string")
    votes = [(1, 1, " Positive", 1), (1, 1, "negative", 0), (2, 1, "negative", 1), (2, 1, "positive", 1), (3, 1, "neutral", 1),
             (3, 2, "unsure", 1), (4, 1, "neutral", 1), (4, 2, "positive", 1), (9, 1, "neutral", 1)]
    labels = spark.createDataFrame([(a, b, c, at(d)) for a, b, c, d in votes],
                                   "status_id long, annotator_id int, label string, labeled_at timestamp")
    rows = agreement.polarity_agreement(posts, labels, Lexicon({"good": 0.5}, {}, ["not"]), ["not"]).collect()
    cells = defaultdict(dict)
    for r in rows:
        cells[r.scoring][r.label, r.predicted] = (r.posts, r.share, r.mean_polarity)
    assert len(rows) == 18 and set(cells) == set(agreement.SCORINGS)
    assert {k: v for k, v in cells["all_words"].items() if v[0]} == {
        ("positive", "positive"): (1, 1.0, 0.5), ("negative", "negative"): (1, 1.0, -0.25), ("neutral", "neutral"): (1, 1.0, 0.0)}
    assert cells["filtered_words"]["negative", "positive"] == (1, 1.0, 0.5)
    assert cells["filtered_words"]["negative", "negative"] == (0, 0.0, None)
