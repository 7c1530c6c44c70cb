"""Traverse parent-child hierarchies of any depth using pointer jumping.

Every node keeps a pointer to an ancestor. Each iteration follows the pointers a few times, multiplying
the distance they span, so the number of iterations is logarithmic in the depth. Each iteration produces
at most one row per node and is materialized to shared storage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import skew_join
from starmart.operators.stack import union_by_name
from starmart.sources import scratch

_HOPS = 3


@dataclass(frozen=True)
class AncestorTraversal:
    """The result of following each node's ancestor chain.

    ``ended`` holds the nodes whose chain terminates: ``id``, ``top`` (the chain's last node), ``depth``
    (the distance to it) and ``rooted`` (whether that node's parent is null rather than unknown).
    ``endless`` holds the ``id`` of the remaining nodes, which are on a cycle or descend from one.
    """

    ended: DataFrame
    endless: DataFrame
    endless_count: int
    max_depth: int


def traverse_ancestors(nodes: DataFrame) -> AncestorTraversal:
    """Follow ``parent`` upward from every ``id``."""
    is_resolved = F.col("rooted").isNotNull()
    pending = _initialize_traversal(nodes)
    resolved = []
    span = _HOPS + 1
    max_depth = 0
    while True:
        saved = scratch.save(
            pending,
            left=F.count_if(~is_resolved),
            deepest=F.max(F.when(is_resolved, F.col("depth"))),
        )
        resolved.append(saved.rows.where(is_resolved))
        pending = saved.rows.where(~is_resolved)
        max_depth = saved.figures["deepest"] or max_depth
        # Depths are contiguous: if no node has the maximum depth covered so far, no deeper chain terminates.
        if saved.figures["left"] == 0 or max_depth < span - 1:
            return AncestorTraversal(
                union_by_name(resolved),
                pending.select("id"),
                saved.figures["left"],
                max_depth,
            )
        pointers = union_by_name([*resolved, pending]).select(
            F.col("id").alias("top"), F.struct("*").alias("next")
        )
        for _ in range(_HOPS):
            pending = skew_join(pending, pointers, "top").selectExpr(
                "id", "next.top", "depth + next.depth AS depth", "next.rooted"
            )
        span *= _HOPS + 1


def _initialize_traversal(nodes: DataFrame) -> DataFrame:
    """Run the first iteration directly on the parent links. A chain terminates at a null or unknown parent."""
    pointers = nodes.selectExpr("id AS above", "struct(parent) AS next")
    state = nodes.selectExpr("id", "id AS top", "0L AS depth", "parent AS above")
    for _ in range(_HOPS + 1):
        state = skew_join(state, pointers, "above", "left").selectExpr(
            "id",
            "if(next IS NULL, top, above) AS top",
            "if(next IS NULL, depth, depth + 1) AS depth",
            "if(next IS NULL, above IS NULL, NULL) AS rooted",
            "if(next IS NULL, above, next.parent) AS above",
        )
    return state.drop("above")


def subtree_sizes(nodes: DataFrame, max_depth: int) -> DataFrame:
    """Return the number of ``descendants`` and the subtree ``height`` for each ``id``. The input must be acyclic.

    Each node holds aggregates over its subtree down to a given distance. Each iteration merges in the
    aggregates of its descendants at one, two and three times that distance.
    """
    state = nodes.selectExpr("id", "parent AS above", "1L AS members", "0L AS height")
    span = 1
    while span <= max_depth:
        pointers = state.selectExpr("id AS above", "above AS next")
        chains = state.withColumn("receivers", F.array("id"))
        for _ in range(_HOPS):
            chains = skew_join(chains, pointers, "above", "left").selectExpr(
                "array_append(receivers, above) AS receivers",
                "next AS above",
                "members",
                "height",
            )
        messages = chains.select(
            "*", F.posexplode("receivers").alias("hops", "id")
        ).where("id IS NOT NULL")
        merged = messages.groupBy("id").agg(
            F.max(F.when(F.col("hops") == 0, F.col("above"))).alias("above"),
            F.sum("members").alias("members"),
            F.max(F.col("height") + F.col("hops").cast("bigint") * span).alias(
                "height"
            ),
        )
        state = scratch.save(merged).rows
        span = span * (_HOPS + 1)
    return state.selectExpr("id", "members - 1 AS descendants", "height")


def find_cycles(nodes: DataFrame, count: int) -> DataFrame:
    """Return ``on_cycle`` and ``cycle_id`` (the cycle's minimum id) for ``count`` nodes that all lead into cycles.

    From any node, ``count`` steps are enough to reach the cycle and traverse it completely.
    """
    state = nodes.selectExpr("id", "parent AS ahead", "id AS lowest")
    span = 1
    while span < count:
        pointers = state.select(
            F.col("id").alias("ahead"), F.struct("ahead", "lowest").alias("next")
        )
        for _ in range(_HOPS):
            state = skew_join(state, pointers, "ahead").selectExpr(
                "id", "next.ahead", "least(lowest, next.lowest) AS lowest"
            )
        state = scratch.save(state).rows
        span = span * (_HOPS + 1)
    cycle_ids = state.selectExpr("id AS ahead", "lowest AS cycle_id")
    cycle_nodes = state.selectExpr("ahead AS id", "true AS reached").distinct()
    return (
        skew_join(state, cycle_ids, "ahead")
        .join(cycle_nodes, "id", "left")
        .selectExpr("id", "reached IS NOT NULL AS on_cycle", "cycle_id")
    )
