"""The message log as SQL views, for questions that no report answers yet.

After ``create_views`` a session can query, with ``spark.sql``:

* ``tweets`` (post_id, polarity, is_retweet), ``words`` (post_id, word) and
  ``hashtags`` (post_id, hashtag): messages that hold a word, each pair once
* ``all_rollup`` and ``orig_rollup`` (word, hashtag, count, level): facts by word,
  then hashtag, of all posts and of originals; level 0 has single hashtags, 1 sums
  of a word, 3 the sum of all
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.plans.sentiment import tokenised_posts
from murmur.session import written

_ROLLUP = """
SELECT word, hashtag, count(*) AS count, grouping_id() AS level
FROM (SELECT word, explode(hashtags) AS hashtag
      FROM (SELECT explode(words) AS word, hashtags FROM log_posts {where}))
GROUP BY ROLLUP (word, hashtag)"""

VIEWS = {
    "tweets": "SELECT post_id, polarity, is_retweet FROM log_posts",
    "words": "SELECT post_id, explode(words) AS word FROM log_posts",
    "hashtags": "SELECT post_id, explode(hashtags) AS hashtag FROM log_posts",
    "all_rollup": _ROLLUP.format(where=""),
    "orig_rollup": _ROLLUP.format(where="WHERE NOT is_retweet"),
}

#: The 20 words found in most messages, with their reposts, mean polarity and hashtags.
TOP_WORD_REPORT = """
WITH top AS (SELECT word, count(*) AS posts FROM words GROUP BY word ORDER BY posts DESC, word LIMIT 20),
found AS (SELECT post_id, word FROM words JOIN top USING (word)),
moods AS (SELECT word, count_if(is_retweet) AS retweets, avg(polarity) AS mean_polarity
          FROM found JOIN tweets USING (post_id) GROUP BY word),
tags AS (SELECT word, array_sort(collect_list(struct(-posts AS fewer, hashtag))) AS tags
         FROM (SELECT word, hashtag, count(*) AS posts FROM found JOIN hashtags USING (post_id) GROUP BY word, hashtag)
         GROUP BY word)
SELECT row_number() OVER (ORDER BY posts DESC, word) AS rank, word, posts, retweets, mean_polarity,
       transform(tags, t -> struct(t.hashtag AS hashtag, -t.fewer AS posts)) AS hashtags
FROM top JOIN moods USING (word) JOIN tags USING (word)"""


def create_views(tokenised: DataFrame) -> None:
    """Offer tokenised messages as the views above; they are read from a written copy."""
    posts = written(tokenised.where(F.size("words") > 0).select(
        "post_id", "polarity", "is_retweet", F.array_distinct("words").alias("words"),
        F.array_distinct("hashtags").alias("hashtags")), "log-posts")
    posts.createOrReplaceTempView("log_posts")
    for name, query in VIEWS.items():
        tokenised.sparkSession.sql(query).createOrReplaceTempView(name)


def top_word_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``TOP_WORD_REPORT`` of the message log."""
    create_views(tokenised_posts(spark, data_dir))
    return spark.sql(TOP_WORD_REPORT)
