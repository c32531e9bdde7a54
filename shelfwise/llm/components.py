"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.corpus import saved


def _nearest(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour or itself, whichever is smaller."""
    return links.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """node, component (its smallest node) for every node of ``links`` (two columns of one type).

    Alternates two steps until nothing changes: every node tells its larger neighbours, then its
    smaller ones, about the smallest node it knows.  Links never multiply, long chains shrink
    exponentially, and each step is a table in shared storage, so a lost executor repeats one step.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).where("node <> other")
    links, before = saved(links.distinct(), "links"), None
    while True:
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())
        if state == before:
            return links.select("node", F.col("other").alias("component")).unionByName(
                links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
        before = state
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        links = both.join(_nearest(both), "node").where("other > node").select(
            F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        smaller = links.join(_nearest(links), "node")
        links = smaller.select(F.col("other").alias("node"), F.col("least").alias("other")).unionByName(
            smaller.select("node", F.col("least").alias("other"))).where("node <> other").distinct()
        links = saved(links, "links")
