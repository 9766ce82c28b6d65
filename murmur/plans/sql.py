"""SQL statements of the expected results, for the reports that plain SQL can state.

Each statement reads the post tables as views named after them and returns
the report's columns.  The test suite runs them in DuckDB and compares the
Spark jobs' output with their result.
"""

from __future__ import annotations

#: Messages per 300 s window sliding every 30 s, on broker time.
WINDOW_POST_COUNTS_SQL = """
WITH m AS (SELECT epoch_us("timestamp") AS us FROM post_messages),
w AS (
  SELECT (us - (us % 30000000)) - k * 30000000 AS ws
  FROM m, range(0, 10) AS r(k)
)
SELECT make_timestamp(ws) AS window_start,
       make_timestamp(ws + 300000000) AS window_end,
       count(*) AS messages
FROM w GROUP BY ws
"""

#: One partition of the log between two offsets.
OFFSET_RANGE_SLICE_SQL = """
SELECT "partition", "offset", "timestamp", key, value
FROM post_messages
WHERE topic = 'tweets' AND "partition" = 0 AND "offset" >= 0 AND "offset" < 100
"""

#: First delivery of each status, with the original's text for reposts.
RESOLVE_RETWEETS_SQL = """
WITH first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY status_id ORDER BY ingested_at) AS rn
    FROM statuses) WHERE rn = 1
)
SELECT status_id AS post_id, ingested_at AS ts, created_at,
       retweeted_status IS NOT NULL AS is_retweet,
       CASE WHEN retweeted_status.text IS NOT NULL AND length(retweeted_status.text) > 0
            THEN retweeted_status.text ELSE text END AS text
FROM first
WHERE text IS NOT NULL AND length(text) > 0
"""

#: Geolocated posts inside the whole-globe box.
BOUNDING_BOX_FILTER_SQL = """
WITH first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY status_id ORDER BY ingested_at) AS rn
    FROM statuses) WHERE rn = 1
)
SELECT status_id AS post_id, coordinates.lon AS lon, coordinates.lat AS lat
FROM first
WHERE text IS NOT NULL AND length(text) > 0 AND coordinates IS NOT NULL
  AND coordinates.lon IS NOT NULL AND coordinates.lat IS NOT NULL
  AND coordinates.lon BETWEEN -180 AND 180 AND coordinates.lat BETWEEN -90 AND 90
"""

#: Statuses per non-empty 5 s arrival batch and the running total.
RUNNING_POST_TOTAL_SQL = """
WITH b AS (
  SELECT epoch_us(ingested_at) - (epoch_us(ingested_at) % 5000000) AS bs, count(*) AS posts
  FROM statuses GROUP BY 1
)
SELECT make_timestamp(bs) AS batch_start, posts,
       CAST(sum(posts) OVER (ORDER BY bs) AS BIGINT) AS total
FROM b
"""

#: The batches processed until the running total first exceeds 60,000.
BOUNDED_COLLECTION_SQL = """
WITH b AS (
  SELECT epoch_us(ingested_at) - (epoch_us(ingested_at) % 5000000) AS bs, count(*) AS posts
  FROM statuses GROUP BY 1
), t AS (
  SELECT bs, posts, CAST(sum(posts) OVER (ORDER BY bs) AS BIGINT) AS total FROM b
)
SELECT make_timestamp(bs) AS batch_start, posts, total FROM t WHERE total - posts <= 60000
"""

ORACLE_SQL = {
    "running_post_total": RUNNING_POST_TOTAL_SQL,
    "bounded_collection": BOUNDED_COLLECTION_SQL,
    "window_post_counts": WINDOW_POST_COUNTS_SQL,
    "offset_range_slice": OFFSET_RANGE_SLICE_SQL,
    "resolve_retweets": RESOLVE_RETWEETS_SQL,
    "bounding_box_filter": BOUNDING_BOX_FILTER_SQL,
}
