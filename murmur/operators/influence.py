"""Influence of accounts in the repost network.

An account passes its influence on to the accounts that it reposts, in equal
shares, so a repost by an influential account counts for more.  With ``n``
accounts and damping ``d``::

    influence(a) = (1 - d)/n + d * (idle/n + sum of influence(r)/links(r) over r reposting a)

where ``idle`` is the influence of accounts that repost nobody.  The first two
terms are the same for every account, so the solution is proportional to::

    reach(a) = 1 + d * sum of reach(r)/links(r)

which needs no sum over idle accounts: reach is found first and then scaled to 1.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.operators.posts import first_deliveries
from murmur.session import checkpoint_dir


def repost_links(statuses: DataFrame) -> DataFrame:
    """Distinct ``account, author`` pairs: who reposted whom, without oneself."""
    first = first_deliveries(statuses, ["user_id", "retweeted_status"])
    links = first.select(F.col("user_id").alias("account"), F.col("retweeted_status.user_id").alias("author"))
    return links.where("account <> author").distinct()


def account_influence(links: DataFrame, damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """``user_id, retweeters, influence`` of every account in ``links``.

    Every influence is within ``tolerance`` (a share) of the exact solution.

    Reach spreads in rounds along the links.  Each round sends on only what the
    last one brought, so it joins just the accounts that still receive some:
    without circles of reposts it ends by itself.  What is still to come is at
    most ``damping / (1 - damping)`` times what the round brought in all, and no
    reach is below 1, which tells when to stop.  Rounds are written to the shared
    checkpoint folder, so a lost executor never costs more than one round.
    """
    spark = links.sparkSession
    folder = f"{checkpoint_dir(spark)}/influence-{uuid.uuid4().hex}"

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    links = written(links, "links")
    shares = written(links.join(links.groupBy("account").agg((damping / F.count(F.lit(1))).alias("share")), "account"), "shares")
    arriving = links.select(F.col("account").alias("user_id")).distinct().withColumn("reach", F.lit(1.0))
    turn = 0
    while True:
        arriving = written(arriving.join(shares, arriving["user_id"] == shares["account"]).groupBy(F.col("author").alias("user_id"))
                           .agg(F.sum(F.col("reach") * F.col("share")).alias("reach")), f"reach/turn={turn}")
        brought = arriving.agg(F.sum("reach")).first()[0]
        if not brought or brought * damping / (1 - damping) < tolerance / 2:
            break
        turn += 1
    start = links.select(F.explode(F.array("account", "author")).alias("user_id")).distinct().select(
        "user_id", F.lit(1.0).alias("reach"), F.lit(0).cast("long").alias("retweeters"))
    followers = links.groupBy(F.col("author").alias("user_id")).agg(F.count(F.lit(1)).alias("retweeters")).select(
        "user_id", F.lit(0.0).alias("reach"), "retweeters")
    spread = spark.read.schema("user_id long, reach double").parquet(f"{folder}/reach").select(
        "user_id", "reach", F.lit(0).cast("long").alias("retweeters"))
    accounts = written(start.unionByName(followers).unionByName(spread).groupBy("user_id").agg(
        F.sum("retweeters").alias("retweeters"), F.sum("reach").alias("reach")), "accounts")
    total = accounts.agg(F.sum("reach")).first()[0] or 1.0
    return accounts.select("user_id", "retweeters", (F.col("reach") / F.lit(total)).alias("influence"))
