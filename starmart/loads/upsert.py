"""Upsert a batch into a fact table.

Inserts are appended as new files, and only partitions containing updated rows are rewritten.
Existing rows are not shuffled unless the updates are too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.logic import any_of
from starmart.operators.constraints import with_defaults
from starmart.operators.joins import broadcast_if_small, is_broadcastable
from starmart.operators.ordered import number_rows
from starmart.sources.transaction import Counts, Transaction, conform_to_schema
from starmart.table import Table

INSERT = "INSERT"
UPDATE = "UPDATE"
UNCHANGED = "UNCHANGED"


def merge_action(table: Table, update_cols: Sequence[str]) -> Column:
    """Classify a batch row as INSERT, UPDATE or UNCHANGED against the target row in the ``stored`` struct."""
    has_changes = any_of(
        ~F.col(name).eqNullSafe(F.col(f"stored.{name}")) for name in update_cols
    )
    return (
        F.when(F.isnull(f"stored.{table.key}"), INSERT)
        .when(has_changes, UPDATE)
        .otherwise(UNCHANGED)
    )


def change_metrics(tx: Transaction, table: Table) -> dict[str, Column]:
    """Return the metric expressions that `upsert` needs, to be collected while the changes are written."""
    action = F.col("action")
    return {
        "inserted": F.count_if(action == INSERT),
        "updated": F.count_if(action == UPDATE),
        "unchanged": F.count_if(action == UNCHANGED),
        "corrected_partitions": tx.partitions_where(table, action == UPDATE),
    }


def upsert(
    tx: Transaction,
    table: Table,
    changes: DataFrame,
    metrics: Counts,
    update_cols: Sequence[str],
    now: datetime,
) -> Counts:
    """Apply materialized ``changes``, which hold one row per fact with its `merge_action`.

    Inserts get consecutive surrogate keys after the table's highest key, in ``ingest_seq`` order.
    Updates locate the target row by key and partition, and set only ``update_cols``.
    """
    counts = {name: metrics[name] for name in ("inserted", "updated", "unchanged")}
    if not counts["inserted"] and not counts["updated"]:
        return counts
    inserts = number_rows(
        changes.where(F.col("action") == INSERT),
        table.key,
        ["ingest_seq"],
        after=tx.last_key(table),
        at_most=counts["inserted"],
        reread_by="ingest_seq",
    )
    inserts = conform_to_schema(with_defaults(inserts, table, now), table)
    updates = changes.where(F.col("action") == UPDATE).select(table.key, *update_cols)
    update_rows(
        tx, table, metrics["corrected_partitions"], updates, counts["updated"], inserts
    )
    return counts


def update_rows(
    tx: Transaction,
    table: Table,
    partitions: Collection[int],
    updates: DataFrame,
    update_count: int,
    *inserts: DataFrame,
) -> None:
    """Apply ``updates`` by key to ``update_count`` existing rows, all of which must be in ``partitions``."""
    key = table.key
    assignments = {
        name: F.expr(f"if(new_{key} IS NULL, {name}, new_{name})")
        for name in updates.columns
        if name != key
    }
    updates = updates.selectExpr(
        *(f"cast({c} AS {table.field(c).type}) AS new_{c}" for c in updates.columns)
    )

    def apply_updates(existing: DataFrame) -> DataFrame:
        joined = existing.join(
            broadcast_if_small(updates, update_count),
            F.expr(f"{key} = new_{key}"),
            "left",
        )
        return joined.withColumns(assignments).select(*table.columns)

    tx.rewrite(
        table,
        partitions,
        apply_updates,
        *inserts,
        shuffles=not is_broadcastable(updates, update_count),
    )
