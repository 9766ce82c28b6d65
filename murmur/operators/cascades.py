"""How reposted posts spread: accounts reached, speed, and the busiest interval.

A viral post may hold a large share of all reposts, so no step orders a post's
reposts in one task.  They are counted per interval; the interval that holds the
middle repost is then searched by second, and that second by time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.functions.windows import MICROS
from murmur.operators.posts import first_deliveries
from murmur.session import written

#: Length of the intervals in which reposts are counted, in seconds.
INTERVAL = 300


def reposts(statuses: DataFrame) -> DataFrame:
    """``original_id, user_id, at, posted`` (times in µs): each repost once."""
    first = first_deliveries(statuses, ["created_at", "user_id", "retweeted_status"])
    return first.select(F.col("retweeted_status.status_id").alias("original_id"), "user_id",
                        F.unix_micros("created_at").alias("at"),
                        F.unix_micros("retweeted_status.created_at").alias("posted")).where("original_id is not null")


def _per_step(rows: DataFrame, step: int, *keys: str) -> DataFrame:
    return rows.groupBy("original_id", *keys, (F.col("at") - F.pmod("at", F.lit(step))).alias("start")).agg(
        F.count(F.lit(1)).alias("n"))


def _holding(counts: DataFrame) -> DataFrame:
    """The step that holds repost number ``nth``, and its number within the step."""
    upto = F.sum("n").over(Window.partitionBy("original_id").orderBy("start"))
    return (counts.withColumn("before", upto - F.col("n")).where("before < nth and nth <= before + n")
            .select("original_id", "start", (F.col("nth") - F.col("before")).alias("nth")))


def repost_cascades(statuses: DataFrame) -> DataFrame:
    """One row per reposted post: its reposts, accounts, times and busiest 300 s.

    ``half_at`` is when half of the reposts had been made.  The original need not
    be in the table; ``posted_at`` is then what the reposts say, or null.
    """
    rows = written(reposts(statuses), "reposts")
    totals = rows.groupBy("original_id").agg(
        F.min("posted").alias("posted"), F.count(F.lit(1)).alias("retweets"), F.count_distinct("user_id").alias("accounts"),
        F.min("at").alias("first"), F.max("at").alias("last"))
    intervals = written(_per_step(rows, INTERVAL * MICROS), "repost-intervals")
    peaks = intervals.groupBy("original_id").agg(F.max(F.struct("n", (-F.col("start")).alias("back"))).alias("peak"))
    middle = intervals.groupBy("original_id").agg(F.ceil(F.sum("n") / 2).alias("nth"))
    half, step = _holding(intervals.join(middle, "original_id")), INTERVAL * MICROS
    for finer in (MICROS, 1):
        inside = rows.withColumn("within", F.col("at") - F.pmod("at", F.lit(step))).join(
            half.withColumnRenamed("start", "within"), ["original_id", "within"])
        half, step = _holding(_per_step(inside, finer, "nth")), finer
    time = lambda c: F.timestamp_micros(c)
    return (totals.join(peaks, "original_id").join(half, "original_id")
            .select("original_id", time("posted").alias("posted_at"), "retweets", "accounts", time("first").alias("first_at"),
                    time("last").alias("last_at"), time("start").alias("half_at"),
                    ((F.col("start") - F.col("posted")) / MICROS).alias("seconds_to_half"),
                    time(-F.col("peak.back")).alias("peak_start"), F.col("peak.n").alias("peak_retweets")))
