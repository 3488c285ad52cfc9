"""Connected components of a graph whose nodes are long integers."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from clickcredit.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges(a, b)`` can reach, as ``(node, root)``.

    Alternates two steps until nothing changes: every node links its larger neighbours to
    its smallest neighbour, then every node links its smaller neighbours and itself to the
    smallest one.  The graph shrinks to stars in a number of rounds that grows with the
    logarithm of the longest path.  No step gathers the neighbours of a node: smallest
    neighbours are aggregates that combine before the shuffle, and joins can be split where
    a node has very many neighbours.  Each round is checkpointed in the shared folder.
    """
    shared_dir(edges.sparkSession)
    links = (edges.where("a <> b")
             .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .distinct().checkpoint())
    state = _signature(links)
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = (both.where("v > u").join(lowest, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(lowest.select("u", F.col("m").alias("v"))).distinct())
        links = small.checkpoint()
        before, state = state, _signature(links)
        if state == before:
            break
    return (links.select(F.col("u").alias("node"), F.col("v").alias("root"))
            .union(links.select("v", "v").distinct()))


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
