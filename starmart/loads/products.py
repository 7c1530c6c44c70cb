"""SCD Type 1 updates to the product dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import last_non_null
from starmart.loads.records import filter_unprocessed
from starmart.operators.constraints import overwrite, with_defaults
from starmart.operators.joins import broadcast_if_small
from starmart.operators.ordered import with_running_aggregates
from starmart.operators.star import lookup_dimension
from starmart.run import Run
from starmart.schemas import DIM_PRODUCT, PRODUCT_UPDATE_LOG
from starmart.session import run_concurrently
from starmart.sources import scratch
from starmart.sources.transaction import Counts, Transaction

UPDATED_COLUMNS = ("unit_cost", "unit_price", "is_active", "discontinue_date")


def update_products(tx: Transaction, updates: DataFrame, run: Run) -> Counts:
    """Apply product updates in ingestion order. A null value leaves the column unchanged.

    After every update, even an empty one, the product is deactivated if its discontinue date is on or
    before the run date. Postponing the date does not reactivate it. An update is never applied twice,
    and only the key ranges that contain an updated product are rewritten.
    """
    existing = tx.read(DIM_PRODUCT).withColumnRenamed("discontinue_date", "stored_date")
    keyed_updates = lookup_dimension(
        updates, existing, "product_id", "product_key", "stored_date"
    )
    keyed_updates, skipped_count = filter_unprocessed(
        tx, PRODUCT_UPDATE_LOG, keyed_updates, F.col("product_key")
    )
    matched = scratch.save(
        keyed_updates.where("product_key IS NOT NULL"),
        touched=tx.partitions_where(DIM_PRODUCT),
    )
    if not matched.count:
        return {"updates": 0, "products_changed": 0, "passed_over": skipped_count}

    latest_values = broadcast_if_small(
        _get_latest_update_values(matched, run), matched.count
    )
    assignments = {name: F.coalesce(f"new_{name}", name) for name in UPDATED_COLUMNS}

    def apply_updates(products: DataFrame) -> DataFrame:
        return overwrite(
            products.join(latest_values, "product_key", "left"),
            assignments,
            F.lit(True),
            run.now,
        )

    write_metrics, _ = run_concurrently(
        tx.spark,
        lambda: tx.rewrite(
            DIM_PRODUCT,
            matched.figures["touched"],
            apply_updates,
            changed=F.count_if("changed"),
        ),
        lambda: tx.append(
            PRODUCT_UPDATE_LOG, with_defaults(matched.rows, PRODUCT_UPDATE_LOG, run.now)
        ),
    )
    return {
        "updates": matched.count,
        "products_changed": write_metrics["changed"],
        "passed_over": skipped_count,
    }


def _get_latest_update_values(
    updates: scratch.MaterializedResult, run: Run
) -> DataFrame:
    """Return the last non-null update value of each column per product, as ``new_<column>``."""
    with_previous_date = with_running_aggregates(
        updates.rows,
        ["product_key"],
        ["ingest_seq"],
        latest={"earlier_date": F.col("discontinue_date")},
        at_most=updates.count,
        reread_by="ingest_seq",
    )
    is_discontinued = (
        F.coalesce("discontinue_date", "earlier_date", "stored_date") <= run.today
    )
    return (
        with_previous_date.withColumn(
            "is_active", F.when(is_discontinued, False).otherwise(F.col("is_active"))
        )
        .groupBy("product_key")
        .agg(
            *(
                last_non_null(name, F.col("ingest_seq")).alias(f"new_{name}")
                for name in UPDATED_COLUMNS
            )
        )
    )
