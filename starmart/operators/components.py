"""Connected components by alternating large-star and small-star steps.

Implements the algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
which converges in few iterations even on long chains. A node's neighbours are only aggregated to their
minimum, never collected, so high-degree nodes are not a bottleneck.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import skew_join
from starmart.sources import scratch


def connected_components(links: DataFrame, one: str, other: str) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by its minimum node. Minimum nodes are omitted."""
    edges = links.select(
        F.greatest(one, other).alias("high"), F.least(one, other).alias("low")
    )
    edges = scratch.save(edges.where("high != low").distinct()).rows
    while True:
        large_star_edges = scratch.save(_large_star(edges)).rows
        saved = scratch.save(_small_star(large_star_edges), moved=F.count_if("moved"))
        edges = saved.rows.drop("moved")
        if not saved.figures["moved"]:
            return edges.selectExpr("high AS node", "low AS component")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if it has a smaller one."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return skew_join(edges, min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and reconnect its other smaller neighbours to that minimum."""
    rewired = skew_join(edges, _find_min_neighbours(edges), "high").selectExpr(
        "if(low = lowest, high, low) AS high",
        "lowest AS low",
        "moved OR low != lowest AS moved",
    )
    return rewired.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))
