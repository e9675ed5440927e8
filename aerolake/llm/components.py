"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.tables import settled


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) of linked nodes; the smallest ones aren't listed.

    ``links`` has the long columns ``a`` and ``b``. Links are re-hung round
    after round (large star, then small star) until each node hangs on its
    component's smallest node. A round moves one row per link, takes minima
    with partial aggregation, and is stored before the next one starts. Nodes
    that only link to themselves, and an empty table, give no rows.
    """
    links = settled(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                    .distinct())
    before = None
    while (now := _fingerprint(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low"))
        far = (both.join(lowest, "node").where("root > node")
               .select(F.col("root").alias("node"), F.least("node", "low").alias("root")).distinct())
        lowest = far.groupBy("node").agg(F.min("root").alias("low"))
        near = far.join(lowest, "node")
        links = settled(near.select("node", F.col("low").alias("root"))
                        .unionByName(near.where("root <> low").select(F.col("root").alias("node"),
                                                                      F.col("low").alias("root")))
                        .distinct())
    return links.select("node", F.col("root").alias("component"))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
