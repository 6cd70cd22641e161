"""Connected components by alternating large-star and small-star steps.

Each step points nodes at the smallest neighbour seen so far, until every component
is a star around its smallest node. Minima are taken by a grouped aggregate and
joined back, so a node's neighbours are never gathered in one place and a hub
with very many of them can be split over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.numbering import stored


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("high").alias("u"), F.col("low").alias("v")).union(edges.select("low", "high"))
    smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
    return (both.where("v > u").join(smallest, "u")
            .select(F.col("v").alias("high"), "low").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("high").agg(F.min("low").alias("root"))
    moved = edges.join(smallest, "high").where("low > root").select(F.col("low").alias("high"), "root")
    return moved.union(smallest).distinct().toDF("high", "low")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns ``a``, ``b``) but the components' smallest.

    ``component`` is the smallest node reachable. Loops, repeated links and links
    with a null end change nothing; without links there are no rows.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                   .distinct(), "links")
    before = _state(edges)
    while True:
        edges = stored(_small_star(_large_star(edges)), "links")
        after = _state(edges)
        if after == before:
            return edges.toDF("node", "component")
        before = after
