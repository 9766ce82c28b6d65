"""Connected components by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.storage import saved


def components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from every node of ``edges`` (a, b): rows (node, component).

    In each round every node merges into the neighbour with the most neighbours,
    or stays if it has more itself.  Ties are broken at random, afresh in each
    round, so chains shrink as fast as stars.  A node's neighbours are only ever
    reduced to a minimum, never gathered.
    """
    edges = saved(edges.where("a <> b").distinct(), "edges")
    labels, turn = None, 0
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        places = both.groupBy("a").agg(F.count(F.lit(1)).alias("n")).select(
            "a", F.struct(-F.col("n"), F.xxhash64(F.lit(turn), "a"), F.col("a").alias("to")).alias("place"))
        nearest = both.join(places.select(F.col("a").alias("b"), "place"), "b").select("a", "place")
        parents = saved(nearest.unionByName(places).groupBy("a").agg(F.min("place")["to"].alias("parent"))
                        .withColumnRenamed("a", "node"), "parents")
        if labels is None:
            labels = parents.withColumnRenamed("parent", "root")
        else:
            labels = saved(labels.join(parents.withColumnRenamed("node", "root"), "root", "left")
                           .select("node", F.coalesce("parent", "root").alias("root")), "labels")
        of = lambda c: parents.select(F.col("node").alias(c), F.col("parent").alias(f"{c}_to"))
        edges = saved(edges.join(of("a"), "a").join(of("b"), "b")
                      .select(F.col("a_to").alias("a"), F.col("b_to").alias("b"))
                      .where("a <> b").distinct(), "edges")
        turn += 1
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = labels.groupBy("root").agg(F.min("node").alias("component"))
    return saved(labels.join(smallest, "root").select("node", "component"), "components")
