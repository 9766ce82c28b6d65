"""Status-level operators: repeated deliveries, repost resolution, filters.

A status may be delivered more than once.  Every post-level job starts from
one delivery per ``status_id`` -- the earliest by ``ingested_at`` -- chosen
with ``min_by``, which aggregates partially on the map side, so a status
delivered many times never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.functions.compute import once, with_computed
from murmur.functions.text import topic_tokens

#: Columns a post-level job may need from a status record.
STATUS_COLUMNS = ["status_id", "created_at", "ingested_at", "user_id", "screen_name",
                  "lang", "text", "retweeted_status", "coordinates"]


def first_deliveries(statuses: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``status_id``: the delivery with the earliest ``ingested_at``."""
    cols = [c for c in (columns or STATUS_COLUMNS) if c not in ("status_id", "ingested_at")]
    picked = F.min_by(F.struct("ingested_at", *cols), "ingested_at").alias("_first")
    return statuses.groupBy("status_id").agg(picked).select("status_id", "_first.*")


def has_text(c: Column) -> Column:
    return c.isNotNull() & (F.length(c) > 0)


def resolved_text(text: Column, original_text: Column) -> Column:
    """The original's text for a repost when it is usable, else the own text."""
    return F.when(has_text(original_text), original_text).otherwise(text)


def resolve_retweets(statuses: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per post: ``post_id, ts, created_at, is_retweet, text``.

    ``ts`` is the earliest arrival; posts whose own text is null or empty are
    dropped; a blank text is kept; text is never trimmed or re-cased.
    ``extra`` names further status columns to carry along.
    """
    extra = extra or []
    # Resolved first, so that deliveries are compared and moved with one text each.  A
    # delivery without a usable text of its own has none, and drops out if it is the first.
    text = F.when(has_text(F.col("text")), resolved_text(F.col("text"), F.col("retweeted_status.text")))
    resolved = statuses.select("status_id", "ingested_at", "created_at",
                               F.col("retweeted_status").isNotNull().alias("is_retweet"), text.alias("text"), *extra)
    first = first_deliveries(resolved, ["created_at", "is_retweet", "text", *extra])
    return first.where("text is not null").select(
        F.col("status_id").alias("post_id"), F.col("ingested_at").alias("ts"), "created_at", "is_retweet", "text", *extra)


def inside_box(west: float = -180.0, south: float = -90.0, east: float = 180.0, north: float = 90.0) -> Column:
    """Whether a row's point lies in the box, bounds included; null without a point."""
    return F.col("coordinates.lon").between(west, east) & F.col("coordinates.lat").between(south, north)


def bounding_box_filter(posts: DataFrame, west: float = -180.0, south: float = -90.0,
                        east: float = 180.0, north: float = 90.0) -> DataFrame:
    """``post_id, lon, lat`` of the posts inside the box; no point, no row."""
    return posts.where(inside_box(west, south, east, north)).select(
        "post_id", F.col("coordinates.lon").alias("lon"), F.col("coordinates.lat").alias("lat"))


def phrase_matches(tokens: Column, phrases: list[tuple[int, list[str]]]) -> Column:
    """Ascending ids of the phrases whose every word is among ``tokens``."""
    if not phrases:
        return F.array().cast("array<int>")
    table = F.array(*[
        F.struct(F.lit(pid).cast("int").alias("id"),
                 F.array(*[F.lit(w) for w in words]).alias("words"))
        for pid, words in phrases])
    hit = once(tokens, lambda ts: F.filter(table, lambda p: F.forall(p["words"], lambda w: F.array_contains(ts, w))))
    return F.array_sort(F.transform(hit, lambda p: p["id"]))


def topic_filter(statuses: DataFrame, phrases: list[tuple[int, list[str]]]) -> DataFrame:
    """Posts matching any tracked phrase: ``post_id, ts, is_retweet, text, phrase_ids``.

    A post's tokens are those of its own text and of the original's text;
    matching ignores case, punctuation and word order.
    """
    return matching_posts(first_deliveries(statuses, ["created_at", "text", "retweeted_status"]), phrases)


def matching_posts(first: DataFrame, phrases: list[tuple[int, list[str]]], extra: list[str] | None = None) -> DataFrame:
    """``topic_filter`` of a table or stream that holds one delivery of each status.

    ``extra`` names further status columns to carry along.
    """
    extra = extra or []
    posts = first.where(has_text(F.col("text")))
    tokens = F.array_union(topic_tokens(F.col("text")),
                           topic_tokens(F.coalesce(F.col("retweeted_status.text"), F.lit(""))))
    matched = with_computed(posts, ["status_id", "ingested_at", "text", "retweeted_status", *extra],
                            {"phrase_ids": phrase_matches(tokens, phrases)})
    return matched.where(F.size("phrase_ids") > 0).select(
        F.col("status_id").alias("post_id"),
        F.col("ingested_at").alias("ts"),
        F.col("retweeted_status").isNotNull().alias("is_retweet"),
        resolved_text(F.col("text"), F.col("retweeted_status.text")).alias("text"),
        "phrase_ids", *extra)
