"""Influence against the exact solution, and labels learned from annotators. All posts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from murmur.operators import collocations, influence, label_model
from murmur.sources.tables import STATUS_SCHEMA


def statuses(spark, reposts):
    """Rows of (status_id, ingested_at second, user_id, reposted user_id or None for an original)."""
    import datetime as dt

    at = lambda s: dt.datetime(2024, 1, 1) + dt.timedelta(seconds=s)
    rows = [(i, at(0), at(s), user, None, None, "text", None if author is None else (1, author[0], None, None, "t"), None)
            for i, s, user, author in reposts]
    return spark.createDataFrame(rows, STATUS_SCHEMA)


def exact_influence(links: set[tuple[int, int]]) -> dict[int, float]:
    accounts = sorted({a for link in links for a in link})
    at, n = {a: i for i, a in enumerate(accounts)}, len(accounts)
    moves = np.zeros((n, n))
    for a, b in links:
        moves[at[b], at[a]] = 1 / sum(x == a for x, _ in links)
    moves[:, moves.sum(axis=0) == 0] = 1 / n
    return dict(zip(accounts, np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))))


@pytest.mark.parametrize("links", [
    {(1, 2)}, {(1, 2), (2, 3), (3, 1)} | {(i % 40 + 1, 7 * i % 61 + i % 5) for i in range(150)} - {(i, i) for i in range(99)}])
def test_influence_is_near_the_exact_solution(spark, links):
    frame = spark.createDataFrame(sorted(links), "account long, author long")
    rows = influence.account_influence(frame).collect()
    exact = exact_influence(links)
    assert {r.user_id for r in rows} == set(exact) and abs(sum(r.influence for r in rows) - 1) < 1e-9
    for r in rows:
        assert abs(r.influence - exact[r.user_id]) < 1e-3 * exact[r.user_id]
        assert r.retweeters == sum(author == r.user_id for _, author in links)


def test_links_ignore_repeats_oneself_and_unknown_authors(spark):
    rows = [(1, 5, 10, (20,)), (1, 1, 11, (20,)), (2, 0, 11, (20,)), (3, 0, 20, (20,)), (4, 0, 12, (None,)), (5, 0, 13, None)]
    links = influence.repost_links(statuses(spark, rows))
    assert [tuple(r) for r in links.collect()] == [(11, 20)]
    assert influence.account_influence(links.limit(0)).count() == 0


def test_majority_of_annotators(spark):
    votes = [(1, 1, " Positive"), (1, 1, "positive"), (1, 2, "negative"), (1, 3, "positive"), (2, 1, "neutral"), (2, 2, "negative"),
             (3, 1, "neutral"), (4, 1, "unsure")]
    found = label_model.majority_labels(spark.createDataFrame(votes, "status_id long, annotator_id int, label string"))
    assert {tuple(r) for r in found.collect()} == {(1, "positive"), (3, "neutral")}


def test_labels_of_unseen_posts(spark):
    words, rnd = {"positive": ["sun", "joy"], "negative": ["rain", "woe"], "neutral": ["desk", "bus"]}, random.Random(4)
    truth = {i: rnd.choice(label_model.LABELS) for i in range(600)}
    posts = spark.createDataFrame([(i, [rnd.choice(words[k]), f"x{rnd.randrange(30)}"]) for i, k in truth.items()],
                                  "post_id long, features array<string>")
    labels = spark.createDataFrame([(i, k) for i, k in truth.items() if i < 300], "post_id long, label string")
    model = label_model.fit(posts, labels)
    assert model.accuracy > 0.95 > 0.6 > model.baseline
    rows = model.label(posts).collect()
    assert sum(r.label == truth[r.post_id] for r in rows) > 570 and all(0 <= r.confidence <= 1 for r in rows)
    # Labels of held-out posts teach nothing, so turning them round changes no result.
    turned = labels.selectExpr("post_id", "if(post_id % 5 = 0, 'neutral', label) AS label")
    assert sorted(label_model.fit(posts, turned).label(posts).collect()) == sorted(rows)
    assert {(r.label, r.confidence) for r in label_model.fit(posts, labels.limit(0)).label(posts).collect()} == {("neutral", 0.0)}


def test_best_pairs_of_a_long_post_match_the_scores_of_groups(spark):
    rnd = random.Random(6)
    posts = [(i, [f"w{rnd.randrange(9 + 5 * i)}" for _ in range(60)]) for i in range(12)] + [(50, ["a"] * 30), (51, []), (52, ["a"])]
    frame = spark.createDataFrame(posts, "post_id long, words array<string>")
    best = {}
    for r in collocations.scored_bigrams(frame, ["post_id"], 20).collect():
        best.setdefault(r.post_id, set()).add(f"{r.w1} {r.w2}")
    found = {}
    for r in collocations.presence_features(frame, 20).collect():
        found.setdefault((r.post_id, r.kind), []).append(r.feature)
    for i, words in posts:
        assert sorted(found.get((i, "word"), [])) == sorted(set(words))
        if i < 50:
            assert len(found[i, "bigram"]) == 20 and set(found[i, "bigram"]) == best[i]
    assert found[50, "bigram"] == ["a a"] and (52, "bigram") not in found
