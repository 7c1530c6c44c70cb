"""Analytics for employee hierarchies of arbitrary depth. A root is an employee without a manager."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.forest import traverse_ancestors, find_cycles, subtree_sizes
from starmart.sources import scratch


def compute_hierarchy_levels(employees: DataFrame) -> DataFrame:
    """Return employees reachable from a root, with their hierarchy level. Roots have level 1."""
    reachable = traverse_ancestors(_get_manager_edges(employees)).ended.where("rooted")
    return employees.join(reachable.selectExpr("id", "int(depth + 1) AS level"), "id")


def compute_headcounts(employees: DataFrame) -> DataFrame:
    """Return the root, direct and total report counts, and subtree height of each employee reachable from a root."""
    edges = _get_manager_edges(employees)
    traversal = traverse_ancestors(edges)
    reachable = traversal.ended.where("rooted")
    compute_sizes = partial(
        subtree_sizes, edges.join(reachable, "id", "left_semi"), traversal.max_depth
    )
    subtree_stats = scratch.materialize_and_clean_up(
        employees.sparkSession, compute_sizes
    ).rows
    direct_reports = edges.groupBy(F.col("parent").alias("id")).count()
    return (
        reachable.join(subtree_stats, "id")
        .join(direct_reports, "id", "left")
        .selectExpr(
            "id",
            "top AS root_id",
            "coalesce(count, 0) AS direct_reports",
            "descendants AS total_reports",
            "int(height) AS levels_below",
        )
    )


def find_unreachable_employees(employees: DataFrame) -> DataFrame:
    """Return employees unreachable from any root, with the reason for each.

    ``cause_id`` is the employee whose manager is unknown, or the lowest id in the cycle.
    """
    edges = _get_manager_edges(employees)
    traversal = traverse_ancestors(edges)
    orphaned = traversal.ended.where("NOT rooted").selectExpr(
        "id",
        "if(depth = 0, 'MISSING_MANAGER', 'BELOW_MISSING') AS reason",
        "top AS cause_id",
    )
    detect_cycles = partial(
        find_cycles,
        edges.join(traversal.endless, "id", "left_semi"),
        traversal.endless_count,
    )
    cycle_affected = scratch.materialize_and_clean_up(
        employees.sparkSession, detect_cycles
    ).rows.selectExpr(
        "id",
        "if(on_cycle, 'IN_CYCLE', 'BELOW_CYCLE') AS reason",
        "cycle_id AS cause_id",
    )
    return orphaned.unionByName(cycle_affected)


def _get_manager_edges(employees: DataFrame) -> DataFrame:
    return employees.selectExpr("id", "manager_id AS parent")
