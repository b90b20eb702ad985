"""Connected components of a link table, entirely in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import checkpointed


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every id in links ``a``-``b``: ``id`` and ``component``, the smallest id that links lead to.

    Alternating star contraction: each round points an id's larger neighbours, then its smaller ones, at
    the smallest neighbour, so chains shorten geometrically and a hub's links stay one row each. Rounds
    are checkpointed, which also bounds the work that a lost executor costs. Null ids have no links.
    """
    edges = checkpointed(links.filter("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                         .distinct())
    seen = None
    while True:
        state = tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first())
        if state == seen or not state[0]:
            return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
                edges.select("low", "low").distinct())
        seen = state
        both = edges.select(F.col("high").alias("at"), F.col("low").alias("to")).union(edges.select("low", "high"))
        least = both.groupBy("at").agg(F.min("to").alias("least")).withColumn("least", F.least("at", "least"))
        large = both.join(least, "at").filter("to > at").select(F.col("to").alias("high"), F.col("least").alias("low")).distinct()
        lowest = large.groupBy("high").agg(F.min("low").alias("lowest"))
        small = large.join(lowest, "high").select(F.explode(F.array("high", "low")).alias("high"), F.col("lowest").alias("low"))
        edges = checkpointed(small.filter("high != low").distinct())
