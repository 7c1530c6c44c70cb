"""Load inventory counts into daily snapshots and the current stock status per product and location."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.labels import stock_status
from starmart.functions.logic import first_matching_rule
from starmart.loads.records import quarantine
from starmart.loads.upsert import merge_action, change_metrics, upsert
from starmart.operators.constraints import (
    MISSING_VALUE,
    OUT_OF_DOMAIN_VALUE,
    UNKNOWN_DAY,
    violates_domain,
    is_missing_required,
)
from starmart.operators.dedupe import last_per_key
from starmart.operators.joins import prefilter_by_batch_keys
from starmart.operators.star import lookup_dimension, with_date_key
from starmart.run import Run
from starmart.schemas import (
    CURRENT_STOCK,
    DIM_DATE,
    DIM_LOCATION,
    DIM_PRODUCT,
    FACT_INVENTORY,
    QUARANTINED_INVENTORY,
    STG_INVENTORY,
)
from starmart.session import run_concurrently
from starmart.sources import scratch
from starmart.sources.tables import Tables
from starmart.sources.transaction import Counts, Transaction, conform_to_schema

UNKNOWN_PRODUCT = "Unknown product"
UNKNOWN_LOCATION = "Unknown location"

SNAPSHOT_GRAIN = ["snapshot_date_key", "product_key", "location_key"]

# Columns that a recount overwrites in an existing snapshot, even when the new value is null.
INVENTORY_UPDATE_COLUMNS = (
    "quantity_on_hand",
    "quantity_reserved",
    "reorder_point",
    "reorder_quantity",
    "unit_cost",
    "last_count_date",
)


def validate_inventory_counts(staged: DataFrame, tables: Tables) -> DataFrame:
    """Add dimension keys, derived columns and a rejection ``reason``, which is null for valid rows."""
    inventory = with_date_key(
        staged, tables.read(DIM_DATE), "snapshot_date", "snapshot_date_key"
    )
    inventory = lookup_dimension(
        inventory, tables.read(DIM_LOCATION), "location_id", "location_key"
    )
    inventory = lookup_dimension(
        inventory, tables.read(DIM_PRODUCT), "product_id", "product_key"
    )
    derived_columns = {
        field.name: F.expr(field.derived)
        for field in FACT_INVENTORY.fields
        if field.derived
    }
    rules = {
        MISSING_VALUE: is_missing_required(STG_INVENTORY, STG_INVENTORY.columns),
        UNKNOWN_DAY: F.isnull("snapshot_date_key"),
        UNKNOWN_PRODUCT: F.isnull("product_key"),
        UNKNOWN_LOCATION: F.isnull("location_key"),
        OUT_OF_DOMAIN_VALUE: violates_domain(FACT_INVENTORY, derived_columns),
    }
    return inventory.withColumns(derived_columns).withColumn(
        "reason", first_matching_rule(rules)
    )


def load_inventory(tx: Transaction, staged: DataFrame, run: Run) -> Counts:
    """Upsert inventory snapshots, keeping the last ingested count per date, product and location."""
    is_valid = F.isnull("reason")
    validated = scratch.save(
        validate_inventory_counts(staged, tx),
        valid=F.count_if(is_valid),
        months=tx.partitions_where(FACT_INVENTORY, is_valid),
    )
    existing = tx.read_partitions(FACT_INVENTORY, validated.figures["months"])
    upsert_counts, _ = run_concurrently(
        tx.spark,
        lambda: _upsert_inventory(
            tx,
            validated.rows.where(is_valid),
            validated.figures["valid"],
            existing,
            run,
        ),
        lambda: quarantine(tx, QUARANTINED_INVENTORY, validated.rows.where(~is_valid)),
    )
    return {**upsert_counts, "invalid": validated.count - validated.figures["valid"]}


def _upsert_inventory(
    tx: Transaction, batch: DataFrame, batch_size: int, existing: DataFrame, run: Run
) -> Counts:
    existing = prefilter_by_batch_keys(existing, batch, SNAPSHOT_GRAIN, batch_size)
    existing = existing.select(
        *SNAPSHOT_GRAIN,
        F.struct("inventory_key", *INVENTORY_UPDATE_COLUMNS).alias("stored"),
    )
    latest = last_per_key(
        batch.select(*SNAPSHOT_GRAIN, *INVENTORY_UPDATE_COLUMNS, "ingest_seq"),
        SNAPSHOT_GRAIN,
        "ingest_seq",
    )
    changes = latest.join(existing, SNAPSHOT_GRAIN, "left").select(
        *latest.columns,
        "stored.inventory_key",
        merge_action(FACT_INVENTORY, INVENTORY_UPDATE_COLUMNS).alias("action"),
    )
    materialized = scratch.save(changes, **change_metrics(tx, FACT_INVENTORY))
    return upsert(
        tx,
        FACT_INVENTORY,
        materialized.rows,
        materialized.figures,
        INVENTORY_UPDATE_COLUMNS,
        run.now,
    )


def update_stock_status(tx: Transaction, staged: DataFrame) -> Counts:
    """Update ``current_stock`` with the latest inventory count for each product and location.

    Rows are ranked by ``snapshot_date``, then ``ingest_seq``, so batch order does not matter. Only the
    partitions for the locations and product key ranges in the batch are rewritten.
    """
    usable = validate_inventory_counts(staged, tx).dropna(
        subset=[*SNAPSHOT_GRAIN, "quantity_on_hand"]
    )
    updates = scratch.save(
        conform_to_schema(
            usable.withColumn("stock_status", stock_status()), CURRENT_STOCK
        ),
        partitions=tx.partitions_where(CURRENT_STOCK),
    )
    key_columns = ["product_key", "location_key"]
    tx.rewrite(
        CURRENT_STOCK,
        updates.figures["partitions"],
        lambda existing: last_per_key(
            existing.unionByName(updates.rows),
            key_columns,
            "snapshot_date",
            "ingest_seq",
        ),
    )
    return {"counts": updates.count}
