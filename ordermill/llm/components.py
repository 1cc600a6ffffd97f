"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.common import durable


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row (``node``, ``root``) per linked node; ``root`` is the smallest node it reaches.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours its smallest neighbour, then every node does so for its smaller
    ones.  Each step is an aggregation and a join on the node, so no component
    is ever gathered in one place, and a chain of n nodes needs about log(n)
    rounds.  The aggregates are stored before they are joined: Spark splits a node
    with very many neighbours only then.  Self links and repeated links count once; an empty input gives an
    empty result.
    """
    high, low = F.greatest(a, b), F.least(a, b)
    edges = durable(links.select(high.alias("u"), low.alias("v")).where("u <> v").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(state) == before or state[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
            )
        before = tuple(state)
        both = edges.union(edges.select("v", "u"))
        smallest = durable(both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")))
        larger = durable(both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = durable(larger.groupBy("u").agg(F.min("v").alias("m")))
        smaller = larger.join(least, "u")
        edges = durable(
            smaller.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
            .union(least.select("u", F.col("m").alias("v")))
            .distinct()
        )
