"""Transformations from staged sales lines to facts: key lookups, cost and profit, validation and corrections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.logic import first_matching_rule
from starmart.functions.text import match_key
from starmart.loads.upsert import merge_action
from starmart.operators.constraints import (
    MISSING_VALUE,
    OUT_OF_DOMAIN_VALUE,
    violates_domain,
    is_missing_required,
)
from starmart.operators.dedupe import first_per_key
from starmart.operators.joins import anti_join_stored
from starmart.operators.ordered import with_running_aggregates, number_rows
from starmart.operators.star import lookup_dimension, with_customer_key, with_date_key
from starmart.schemas import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_LOCATION,
    DIM_PRODUCT,
    FACT_SALES,
    STG_SALES,
)
from starmart.sources.tables import Tables

# Rejection reasons for the two sales business rules.
BAD_QUANTITY = "Quantity must be greater than 0"
BAD_PRICE = "Unit price cannot be negative"

DIMENSION_KEYS = ("date_key", "customer_key", "product_key", "location_key")

# The only columns updated for an existing transaction, unless the load also recomputes the derived columns.
CORRECTED_COLUMNS = ("quantity", "total_amount")
DERIVED_COLUMNS = ("cost_amount", "profit_amount")

_INPUT_COLUMNS = (*STG_SALES.columns, *DERIVED_COLUMNS)


def resolve_keys(staged: DataFrame, tables: Tables) -> DataFrame:
    """Add the four dimension keys (null where the lookup fails) and the product's ``unit_cost``.

    Lines resolve to the current customer version regardless of order date.
    """
    lines = with_customer_key(staged, tables.read(DIM_CUSTOMER))
    lines = with_date_key(lines, tables.read(DIM_DATE), "order_date")
    lines = lookup_dimension(
        lines, tables.read(DIM_LOCATION), "location_id", "location_key"
    )
    return lookup_dimension(
        lines, tables.read(DIM_PRODUCT), "product_id", "product_key", "unit_cost"
    )


def with_cost_and_profit(lines: DataFrame) -> DataFrame:
    """Compute cost and profit from ``unit_cost``, using a decimal type wide enough for any staged line."""
    with_cost = lines.withColumn(
        "cost_amount", F.expr("cast(unit_cost * quantity AS decimal(22,2))")
    )
    return with_cost.withColumn(
        "profit_amount", F.expr("cast(total_amount - cost_amount AS decimal(22,2))")
    )


def conform(staged: DataFrame, tables: Tables) -> DataFrame:
    """Add dimension keys, cost and profit, dropping lines for which any dimension lookup fails."""
    return with_cost_and_profit(
        resolve_keys(staged, tables).dropna(subset=DIMENSION_KEYS)
    )


def with_rejection_reason(lines: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed validation rule, or null if valid. Requires the cost and profit columns."""
    rules = {
        BAD_QUANTITY: F.col("quantity") <= 0,
        BAD_PRICE: F.col("unit_price") < 0,
        MISSING_VALUE: is_missing_required(FACT_SALES, _INPUT_COLUMNS),
        OUT_OF_DOMAIN_VALUE: violates_domain(FACT_SALES, _INPUT_COLUMNS),
    }
    return lines.withColumn("reason", first_matching_rule(rules))


def validate(staged: DataFrame, products: DataFrame) -> DataFrame:
    """Add cost, profit and ``reason`` to every staged line, whether or not its dimension keys resolve."""
    return with_rejection_reason(
        with_cost_and_profit(
            lookup_dimension(staged, products, "product_id", "unit_cost")
        )
    )


def compute_net_changes(
    lines: DataFrame, facts: DataFrame, line_count: int, update_cols: Sequence[str]
) -> DataFrame:
    """Return one net change to ``facts`` per transaction, given ``line_count`` valid, materialized lines.

    A new fact takes ``update_cols`` from its latest line and all other columns from its earliest. An
    existing fact keeps its original ``transaction_id`` and ``date_key``. ``rows_loaded`` counts affected
    rows as if the lines were applied sequentially: 1 per insert and 2 per line that changes a value.
    """
    batch = _aggregate_by_transaction(
        _with_transaction_match_key(lines), line_count, update_cols
    )
    stored_struct = F.struct(
        "sales_key", "transaction_id", "date_key", *update_cols
    ).alias("stored")
    joined = batch.join(
        _with_transaction_match_key(facts).select("transaction_match", stored_struct),
        "transaction_match",
        "left",
    )
    matches_stored = " AND ".join(
        f"opening.{name} <=> stored.{name}" for name in update_cols
    )
    first_line_weight = (
        f"CASE WHEN stored IS NULL THEN 1 WHEN {matches_stored} THEN 0 ELSE 2 END"
    )
    return joined.withColumns(
        {
            "action": merge_action(FACT_SALES, update_cols),
            "sales_key": F.col("stored.sales_key"),
            "transaction_id": F.coalesce("stored.transaction_id", "transaction_id"),
            "date_key": F.coalesce("stored.date_key", "date_key"),
            "old_quantity": F.col("stored.quantity"),
            "old_total": F.col("stored.total_amount"),
            "rows_loaded": F.expr(first_line_weight) + 2 * F.col("later_changes"),
        }
    )


def assign_surrogate_keys(
    staged: DataFrame, facts: DataFrame, last_key: int
) -> DataFrame:
    """Assign consecutive surrogate keys after ``last_key`` to transactions not in ``facts``, in ingestion order."""
    row_count = staged.count()
    staged_ids = _with_transaction_match_key(
        staged.select("transaction_id", F.col("ingest_seq").alias("first_seq")).dropna()
    )
    new_ids = anti_join_stored(
        staged_ids, _with_transaction_match_key(facts), "transaction_match", row_count
    )
    distinct_ids = first_per_key(new_ids, ["transaction_match"], "first_seq").select(
        "transaction_id", "first_seq"
    )
    return number_rows(
        distinct_ids, "sales_key", ["first_seq"], after=last_key, at_most=row_count
    )


def _with_transaction_match_key(df: DataFrame) -> DataFrame:
    return df.withColumn("transaction_match", match_key("transaction_id"))


def _aggregate_by_transaction(
    lines: DataFrame, line_count: int, update_cols: Sequence[str]
) -> DataFrame:
    amounts = F.struct(*update_cols)
    insert_only_cols = [
        name
        for name in FACT_SALES.columns
        if name in lines.columns and name not in update_cols
    ]
    with_previous = with_running_aggregates(
        lines,
        ["transaction_match"],
        ["ingest_seq"],
        latest={"before": amounts},
        at_most=line_count,
        reread_by="ingest_seq",
    )
    return (
        with_previous.groupBy("transaction_match")
        .agg(
            F.min_by(
                F.struct("ingest_seq", *insert_only_cols, amounts.alias("opening")),
                "ingest_seq",
            ).alias("first"),
            F.max_by(amounts, "ingest_seq").alias("last"),
            F.count("*").alias("staged_rows"),
            F.count_if(F.col("before") != amounts).alias("later_changes"),
        )
        .select(
            "transaction_match", "first.*", "last.*", "staged_rows", "later_changes"
        )
    )
