"""Word and hashtag reports of the message log against plain Python over the same messages."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from murmur.functions.lookups import lexicon_from_table
from murmur.operators import collocations as CO
from murmur.operators import sentiment as SE
from murmur.plans import sentiment
from murmur.sources.tables import Tables


@pytest.fixture(scope="module")
def messages(spark, odd_dir):
    """Tokenised messages of a small log with odd rows."""
    return sentiment.tokenised_posts(spark, odd_dir).collect()


def rows(frame, *columns):
    return Counter(tuple(r) for r in frame.select(*columns).collect())


def test_filtered_polarity_scores_kept_words_only(spark, odd_dir, messages):
    lexicon = lexicon_from_table(Tables(spark, odd_dir).sentiment_lexicon)

    def expected(words):
        found = []
        for before, word in zip([None, *words], words):
            if word in lexicon.scores:
                factor = -0.5 if before in lexicon.negations else lexicon.intensities.get(before, 1.0)
                found.append(max(-1.0, min(1.0, lexicon.scores[word] * factor)))
        return sum(found) / len(found) if found else 0.0

    got = {r.post_id: r.polarity for r in sentiment.filtered_post_polarity(spark, odd_dir).collect()}
    assert got == pytest.approx({m.post_id: expected(m.words) for m in messages})
    assert len(set(got.values())) > 5


def test_pairs_hold_each_word_and_hashtag_of_a_message_once(spark, odd_dir, messages):
    words = Counter((m.post_id, w, m.polarity) for m in messages for w in set(m.words))
    tags = Counter((m.post_id, h, m.polarity) for m in messages if m.words for h in set(m.hashtags))
    assert rows(sentiment.word_polarity(spark, odd_dir), "post_id", "word", "polarity") == words
    assert rows(sentiment.hashtag_polarity(spark, odd_dir), "post_id", "hashtag", "polarity") == tags
    assert rows(sentiment.post_word_pairs(spark, odd_dir), "post_id", "word") == Counter((p, w) for p, w, _ in words)


def test_polarity_range_weighs_messages_by_their_hashtags(spark, odd_dir, messages):
    values = defaultdict(list)
    for m in messages:
        for word in set(m.words):
            values[word] += [m.polarity] * len(set(m.hashtags))
    found = {r.word: r for r in sentiment.word_polarity_range(spark, odd_dir).collect()}
    assert set(found) == set(values)
    for word, r in found.items():
        assert (r.min_polarity, r.max_polarity) == (min(values[word]), max(values[word]))
        assert r.mean_polarity == pytest.approx(sum(values[word]) / len(values[word]))


def test_top_words_lead_to_their_messages_and_hashtags(spark, odd_dir, messages):
    counts = Counter(w for m in messages for w in set(m.words))
    top = sorted(counts, key=lambda w: (-counts[w], w))[:20]
    assert rows(sentiment.top_word_posts(spark, odd_dir), "rank", "word", "posts", "post_id") == Counter(
        (top.index(w) + 1, w, counts[w], m.post_id) for m in messages for w in set(m.words) & set(top))
    assert rows(sentiment.top_word_hashtags(spark, odd_dir), "post_id", "word", "hashtag") == Counter(
        (m.post_id, w, h) for m in messages for w in set(m.words) & set(top) for h in set(m.hashtags))


def test_vocabulary_filter_keeps_facts_of_the_most_common_words(spark, odd_dir, messages):
    tokenised = sentiment.tokenised_posts(spark, odd_dir)
    counts = Counter(w for m in messages for w in set(m.words))
    kept = set(sorted(counts, key=lambda w: (-counts[w], w))[:7])
    found = SE.top_vocabulary_filter(tokenised, SE.sentiment_facts(tokenised), 7)
    assert rows(found, "post_id", "word", "hashtag") == Counter(
        (m.post_id, w, h) for m in messages for w in set(m.words) & kept for h in set(m.hashtags))


def test_word_counts_are_not_broadcast_to_pairs(spark, capsys):
    posts = spark.createDataFrame([(["good", "day", "all"],), (["good", "day"],)], "words array<string>")
    best = CO.scored_bigrams(posts, [])
    best.explain()
    assert capsys.readouterr().out.count("SortMergeJoin") == 2
    assert {(r.w1, r.w2, r.pair_count) for r in best.collect()} == {("good", "day", 2), ("day", "all", 1)}
