"""Warehouse installation and file compaction."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection
from functools import partial

from pyspark.sql import SparkSession

from starmart.schemas import STORED_TABLES
from starmart.session import run_concurrently
from starmart.sources import catalog, ids, scratch
from starmart.sources.tables import Tables
from starmart.sources.transaction import Counts, Transaction
from starmart.sources.warehouse import Warehouse
from starmart.table import Table

TRIAL_NAMESPACE = "starmart_trial"


def install(
    spark: SparkSession,
    root: str,
    source: Tables | None = None,
    namespace: str = catalog.DEFAULT_NAMESPACE,
) -> Warehouse:
    """Create the warehouse at ``root`` and register its namespaces and tables in the catalog.

    Dimensions and facts are copied from ``source``; without a source, all tables start empty.
    Any existing warehouse data is replaced.
    """
    warehouse = Warehouse(spark, root)
    warehouse.run(_seed_from_source, source or Tables(spark, {}))
    catalog.register_tables(warehouse.tables(), namespace)
    return warehouse


def install_trial(
    spark: SparkSession, source: Tables, namespace: str = TRIAL_NAMESPACE
) -> Warehouse:
    """Run `install` in a scratch directory, removing this application's previous trial under ``namespace``."""
    with scratch.successive_folder(spark, namespace) as root:
        return install(spark, root, source, namespace)


def compact(tx: Transaction, tables: Collection[Table]) -> Counts:
    """Compact partitions written by multiple loads, and rewrite external tables into the warehouse layout.

    Returns the number of rows written per table.
    """
    row_counts = run_concurrently(
        tx.spark, *(partial(_compact_table, tx, table) for table in tables)
    )
    return {
        table.name: row_count
        for table, row_count in zip(tables, row_counts, strict=True)
    }


def _compact_table(tx: Transaction, table: Table) -> int:
    storage = tx.storage_of(table)
    folder_counts = Counter(partition for partition, _ in storage.folders)
    fragmented_partitions = [
        partition for partition, count in folder_counts.items() if count > 1
    ]
    if storage.source:
        return tx.replace(table, tx.read(table))["rows"]
    if not fragmented_partitions:
        return 0
    if storage.buckets:
        return ids.rebuild_index(tx, table)
    if table.layout or table.ranged_by:
        return tx.rewrite(table, fragmented_partitions, lambda df: df)["rows"]
    return tx.replace(table, tx.read(table).hint("rebalance"))["rows"]


def _seed_from_source(tx: Transaction, source: Tables) -> Counts:
    tx.start_over({table.name: source.storage_of(table) for table in STORED_TABLES})
    return compact(tx, STORED_TABLES)
