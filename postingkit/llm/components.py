"""Connected components of a graph of links, without ever gathering a component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingkit.sinks.tables import run_folder, write_table


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``links`` (columns ``a``, ``b``).

    In turn, each node hands its larger and its smaller neighbours over to the
    smallest node it knows, until every component is a star around its smallest
    node.  That takes about as many rounds as the logarithm of the longest chain.
    Each round is stored in the shared work folder, so a lost executor costs one
    round at most.  Links to itself and repeated links do no harm.
    """
    folder = run_folder(links.sparkSession, "components")
    down = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    edges = write_table(down.where("high > low").distinct(), f"{folder}/0")
    state, step = None, 0
    while True:
        step += 1
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.least(F.min("low"), F.first("high")).alias("root"))
        larger = both.where("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("root").alias("low"))
        larger = larger.distinct()
        least = larger.groupBy("high").agg(F.min("low").alias("root"))
        pairs = larger.join(least, "high")
        smaller = pairs.where("low > root").select(F.col("low").alias("high"), F.col("root").alias("low"))
        own = least.select("high", F.col("root").alias("low"))
        edges = write_table(smaller.unionByName(own).distinct(), f"{folder}/{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    stars = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.unionByName(edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
