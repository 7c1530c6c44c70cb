"""Unique key and foreign key checks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart import schemas as t
from starmart.functions.dates import utc_day
from starmart.functions.json import json_object
from starmart.functions.measures import total
from starmart.functions.text import match_key
from starmart.operators.joins import broadcast_if_small, skew_join
from starmart.operators.stack import union_by_name
from starmart.session import run_concurrently
from starmart.sources import scratch
from starmart.sources.tables import Tables
from starmart.sources.transaction import Counts, Transaction
from starmart.table import Table


class ForeignKey(NamedTuple):
    """A foreign key constraint: values of ``column`` must exist in the ``target`` column of ``dimension``."""

    column: str
    dimension: Table
    target: str


UNIQUE_KEYS = {
    t.STG_SALES: ["transaction_id"],
    t.STG_INVENTORY: ["snapshot_date", "product_id", "location_id"],
    t.STG_WEB_EVENTS: ["event_id"],
    t.FACT_SALES: ["transaction_id"],
    t.FACT_INVENTORY: ["snapshot_date_key", "product_key", "location_key"],
    t.DIM_CUSTOMER: ["customer_id", "version"],
    t.DIM_PRODUCT: ["product_id"],
    t.DIM_LOCATION: ["location_id"],
    t.DIM_DATE: ["date"],
}

_PRODUCT_FK = ForeignKey("product_key", t.DIM_PRODUCT, "product_key")
_LOCATION_FK = ForeignKey("location_key", t.DIM_LOCATION, "location_key")
FOREIGN_KEYS = {
    t.FACT_SALES: [
        ForeignKey("date_key", t.DIM_DATE, "date_key"),
        ForeignKey("customer_key", t.DIM_CUSTOMER, "customer_key"),
        _PRODUCT_FK,
        _LOCATION_FK,
    ],
    t.FACT_INVENTORY: [
        ForeignKey("snapshot_date_key", t.DIM_DATE, "date_key"),
        _PRODUCT_FK,
        _LOCATION_FK,
    ],
    t.STG_WEB_EVENTS: [
        ForeignKey("event_timestamp", t.DIM_DATE, "date"),
        ForeignKey("customer_id", t.DIM_CUSTOMER, "customer_id"),
    ],
}


def find_duplicate_keys(df: DataFrame, table: Table, key: Sequence[str]) -> DataFrame:
    """Return the first and last row ID and the row count of each duplicate ``key``. Keys with nulls are ignored."""
    id_column = table.columns[0]
    return (
        df.dropna(subset=key)
        .groupBy(*(_normalize_key(table, column) for column in key))
        .agg(
            F.min(id_column).alias("first_id"),
            F.max(id_column).alias("last_id"),
            F.count("*").alias("row_count"),
        )
        .where("row_count > 1")
        .select(
            F.lit(table.name).alias("table_name"), "first_id", "last_id", "row_count"
        )
    )


def check_unique_keys(tables: Tables) -> DataFrame:
    """Run `find_duplicate_keys` on every feed and warehouse table in ``UNIQUE_KEYS``."""
    return union_by_name(
        find_duplicate_keys(tables.read(table), table, key)
        for table, key in UNIQUE_KEYS.items()
    )


def record_orphans(tx: Transaction, checked: Tables) -> Counts:
    """Overwrite ``orphan_rows`` with one row per foreign key violation in ``checked``. Null keys are ignored."""
    orphans = run_concurrently(
        tx.spark, *(partial(orphan_rows, checked, table) for table in FOREIGN_KEYS)
    )
    return {
        "orphan_rows": tx.replace(
            t.ORPHAN_ROWS, union_by_name(orphans).hint("rebalance")
        )["rows"]
    }


def orphan_rows(tables: Tables, table: Table) -> DataFrame:
    """Return the rows of ``table`` that violate a foreign key as JSON, with the column name and missing value.

    Missing values are first found among the distinct values of each key column. Full rows are then
    joined only to that small set, never to a dimension.
    """
    df = tables.read(table)
    foreign_keys = FOREIGN_KEYS[table]
    orphan_values = run_concurrently(
        tables.spark,
        *(partial(_find_orphan_values, tables, table, key) for key in foreign_keys),
    )
    for key, values in zip(foreign_keys, orphan_values, strict=True):
        orphan_lookup = broadcast_if_small(
            values.rows.withColumn(f"missing_{key.column}", F.col("value")),
            values.count,
        )
        df = skew_join(
            df.withColumn("value", _normalize_key(table, key.column)),
            orphan_lookup,
            "value",
            "left",
        )
    stack_args = ", ".join(
        f"'{key.column}', string(missing_{key.column})" for key in foreign_keys
    )
    return (
        df.dropna(how="all", subset=[f"missing_{key.column}" for key in foreign_keys])
        .select(
            F.lit(table.name).alias("table_name"),
            F.expr(
                f"stack({len(foreign_keys)}, {stack_args}) AS (column_name, missing_value)"
            ),
            F.col(table.columns[0]).alias("row_id"),
            json_object(F.struct(*table.columns)).alias("row"),
        )
        .where("missing_value IS NOT NULL")
    )


def summarize_orphans(tables: Tables) -> DataFrame:
    """Count checked rows, orphan rows and distinct orphan values per foreign key. Run `record_orphans` first."""
    checked_counts = []
    for table, foreign_keys in FOREIGN_KEYS.items():
        stack_args = ", ".join(
            f"'{key.column}', count({key.column})" for key in foreign_keys
        )
        stack_expr = (
            f"stack({len(foreign_keys)}, {stack_args}) AS (column_name, checked_rows)"
        )
        checked_counts.append(
            tables.read(table).selectExpr(f"'{table.name}' AS table_name", stack_expr)
        )
    return (
        union_by_name([*checked_counts, tables.read(t.ORPHAN_ROWS)])
        .groupBy("table_name", "column_name")
        .agg(
            total("checked_rows").alias("checked_rows"),
            F.count("missing_value").alias("orphan_rows"),
            F.count_distinct("missing_value").alias("orphan_values"),
        )
    )


def _normalize_key(table: Table, column: str) -> Column:
    """Normalize a key column for comparison: strings to their match key, timestamps to their UTC date."""
    normalize = {"string": match_key, "timestamp": utc_day}.get(
        table.field(column).type, F.col
    )
    return normalize(column)


def _find_orphan_values(
    tables: Tables, table: Table, key: ForeignKey
) -> scratch.MaterializedResult:
    def get_distinct_keys(source: Table, column: str) -> DataFrame:
        non_null_df = tables.read(source).where(F.isnotnull(column))
        return non_null_df.select(
            _normalize_key(source, column).alias("value")
        ).distinct()

    return scratch.save(
        get_distinct_keys(table, key.column).join(
            get_distinct_keys(key.dimension, key.target), "value", "left_anti"
        )
    )
