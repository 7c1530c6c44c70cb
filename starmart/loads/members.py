"""Insert new members into the product and location dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.logic import first_matching_rule
from starmart.functions.text import match_key
from starmart.loads.records import quarantine
from starmart.operators.constraints import (
    MISSING_VALUE,
    OUT_OF_DOMAIN_VALUE,
    violates_domain,
    is_missing_required,
    with_defaults,
)
from starmart.operators.dedupe import first_per_key
from starmart.operators.joins import anti_join_stored
from starmart.operators.ordered import number_rows
from starmart.run import Run
from starmart.schemas import (
    DECLINED_LOCATIONS,
    DECLINED_PRODUCTS,
    DIM_LOCATION,
    DIM_PRODUCT,
    MEMBER_LOG,
)
from starmart.sources import scratch
from starmart.sources.transaction import Counts, Transaction
from starmart.table import Table

DUPLICATE_ID = "Id is already known"

# Maps each dimension to its natural key column and the quarantine table for rejected requests.
_DIMENSION_CONFIG = {
    DIM_PRODUCT: ("product_id", DECLINED_PRODUCTS),
    DIM_LOCATION: ("location_id", DECLINED_LOCATIONS),
}


def add_members(
    tx: Transaction, dimension: Table, requests: DataFrame, run: Run
) -> Counts:
    """Insert the first valid request for each new natural key, assigning surrogate keys in ingestion order.

    Omitted columns take their defaults, and existing rows are never updated. Every other request
    is quarantined once with its rejection reason, so the load is idempotent.
    """
    id_column, quarantine_table = _DIMENSION_CONFIG[dimension]
    rules = {
        MISSING_VALUE: is_missing_required(dimension, quarantine_table.columns),
        OUT_OF_DOMAIN_VALUE: violates_domain(dimension, quarantine_table.columns),
    }
    helper_columns = {
        "id_match": match_key(id_column),
        "table_name": F.lit(dimension.name),
        "reason": first_matching_rule(rules),
    }
    already_loaded = tx.read(MEMBER_LOG)
    candidates = with_defaults(requests, dimension, run.now).withColumns(helper_columns)
    candidates = candidates.join(already_loaded, already_loaded.columns, "left_anti")
    request_count = requests.count()

    existing = tx.read(dimension).withColumn("id_match", match_key(id_column))
    unmatched = anti_join_stored(
        candidates.where("reason IS NULL"), existing, "id_match", request_count
    )
    inserts = first_per_key(unmatched, ["id_match"], "ingest_seq")
    inserts = scratch.save(
        number_rows(
            inserts,
            dimension.key,
            ["ingest_seq"],
            after=tx.last_key(dimension),
            at_most=request_count,
        )
    )
    if inserts.count:
        tx.append(dimension, inserts.rows)
        tx.append(MEMBER_LOG, inserts.rows)
    rejected = candidates.join(inserts.rows, "ingest_seq", "left_anti").fillna(
        {"reason": DUPLICATE_ID}
    )
    return {
        "added": inserts.count,
        "declined": quarantine(tx, quarantine_table, rejected),
    }
