"""Jobs that load, validate and restate sales facts."""

from __future__ import annotations

import time
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import match_key
from starmart.loads import aggregates, sales_rules
from starmart.loads.records import log_run, quarantine
from starmart.loads.upsert import UNCHANGED, change_metrics, update_rows, upsert
from starmart.operators.constraints import violates_domain
from starmart.operators.joins import prefilter_by_batch_keys, skew_join
from starmart.run import Run
from starmart.schemas import (
    DIM_PRODUCT,
    FACT_SALES,
    INVALID_SALES,
    QUARANTINED_SALES,
    SALES_CHANGES,
    SALES_IDS,
    SALES_RESTATEMENTS,
    VALID_SALES,
)
from starmart.session import run_concurrently
from starmart.settings import SCANNED_IDS
from starmart.sources import ids, scratch
from starmart.sources.feeds import filter_by_order_date
from starmart.sources.transaction import Counts, Transaction

# Key in ``tx.notes`` for the high watermark: the highest sales key covered by the ID index.
_ID_INDEX_WATERMARK = "sales_ids_up_to"


class LoadRejectedError(ValueError):
    """Raised when a strict load finds invalid lines. Reports the earliest one; no data is changed."""

    def __init__(self, reason: str, ingest_seq: int, invalid_lines: int) -> None:
        super().__init__(
            f"{reason} (ingest_seq {ingest_seq}; invalid lines in all: {invalid_lines})"
        )
        self.reason = reason
        self.ingest_seq = ingest_seq
        self.invalid_lines = invalid_lines


def load_sales(
    tx: Transaction,
    staged: DataFrame,
    run: Run,
    start: date | None = None,
    end: date | None = None,
    *,
    strict: bool = False,
    recompute_profit: bool = False,
) -> Counts:
    """Upsert staged lines with order dates from ``start`` to ``end`` into the fact table and log the run.

    Lines with an unknown date, customer, product or location are skipped. Invalid lines are
    quarantined, or fail the whole load if ``strict`` is set. Reloading the same lines leaves the
    facts unchanged. The ``sales_changes`` table records the action taken for each transaction.

    Updates preserve the existing cost and profit unless ``recompute_profit`` is set.
    """
    start_time = time.monotonic()
    is_invalid = F.isnotnull("reason")
    validated = scratch.save(
        sales_rules.with_rejection_reason(
            sales_rules.conform(filter_by_order_date(staged, start, end), tx)
        ),
        invalid=F.count("reason"),
        first_invalid=F.min(F.when(is_invalid, F.col("ingest_seq"))),
    )
    invalid_count = validated.figures["invalid"]
    first_invalid_seq = validated.figures["first_invalid"]
    if strict and invalid_count:
        first_invalid_row = validated.rows.where(
            is_invalid & (F.col("ingest_seq") == first_invalid_seq)
        ).first()
        raise LoadRejectedError(
            first_invalid_row["reason"], first_invalid_seq, invalid_count
        )

    update_cols = sales_rules.CORRECTED_COLUMNS + (
        sales_rules.DERIVED_COLUMNS if recompute_profit else ()
    )
    counts, _ = run_concurrently(
        tx.spark,
        lambda: _upsert_sales(
            tx,
            validated.rows.where(~is_invalid),
            validated.count - invalid_count,
            update_cols,
            run,
        ),
        lambda: (
            quarantine(tx, QUARANTINED_SALES, validated.rows.where(is_invalid))
            if invalid_count
            else 0
        ),
    )
    log_run(tx, "load_sales", run, start_time, counts["rows_loaded"])
    return {**counts, "invalid": invalid_count}


def _upsert_sales(
    tx: Transaction,
    lines: DataFrame,
    line_count: int,
    update_cols: Sequence[str],
    run: Run,
) -> Counts:
    metrics = tx.replace(
        SALES_CHANGES,
        sales_rules.compute_net_changes(
            lines, _find_candidate_facts(tx, lines, line_count), line_count, update_cols
        ),
        rows_loaded=F.sum("rows_loaded"),
        days=aggregates.collect_days_where(F.col("action") != UNCHANGED),
        **change_metrics(tx, FACT_SALES),
    )
    counts = upsert(
        tx, FACT_SALES, tx.read(SALES_CHANGES), metrics, update_cols, run.now
    )
    aggregates.mark_stale(tx, metrics["days"])
    return {**counts, "rows_loaded": metrics["rows_loaded"] or 0}


def _find_candidate_facts(
    tx: Transaction, lines: DataFrame, line_count: int
) -> DataFrame:
    """Return a superset of the existing facts whose transaction IDs appear in ``lines``.

    For a large table, search the narrow ID index first and read only the matching partitions.
    """
    join_key = match_key("transaction_id")
    if _ID_INDEX_WATERMARK not in tx.notes and tx.key_span(
        FACT_SALES
    ).rows <= SCANNED_IDS.of(tx.spark):
        facts = tx.read(FACT_SALES).withColumn(ids.ID_MATCH_COLUMN, join_key)
        return prefilter_by_batch_keys(
            facts,
            lines.withColumn(ids.ID_MATCH_COLUMN, join_key),
            ids.ID_MATCH_COLUMN,
            line_count,
        )

    watermark = tx.notes.get(_ID_INDEX_WATERMARK)
    last_key = tx.last_key(FACT_SALES)
    if watermark != last_key:
        unindexed = (
            tx.read(FACT_SALES)
            if watermark is None
            else tx.read_above(FACT_SALES, watermark)
        )
        ids.add(tx, SALES_IDS, unindexed.withColumn(ids.ID_MATCH_COLUMN, join_key))
        tx.notes[_ID_INDEX_WATERMARK] = last_key
    matches = ids.find(
        tx,
        SALES_IDS,
        lines.select(join_key),
        partitions=tx.partitions_where(FACT_SALES),
    )
    return prefilter_by_batch_keys(
        tx.read_partitions(FACT_SALES, matches.figures["partitions"]),
        matches.rows,
        "sales_key",
        matches.count,
    )


def screen_sales(tx: Transaction, staged: DataFrame) -> Counts:
    """Split staged lines into the ``valid_sales`` and ``invalid_sales`` tables without loading any facts."""
    validated = sales_rules.validate(staged, tx.read(DIM_PRODUCT))
    valid_metrics, invalid_metrics = run_concurrently(
        tx.spark,
        lambda: tx.replace(VALID_SALES, validated.where("reason IS NULL")),
        lambda: tx.replace(
            INVALID_SALES, validated.where("reason IS NOT NULL").hint("rebalance")
        ),
    )
    return {"valid": valid_metrics["rows"], "invalid": invalid_metrics["rows"]}


def compute_restatements(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return lines with missing or inconsistent cost and profit, along with their old and new values.

    A line is ``restated`` from its product's current unit cost if that cost is known and the new
    values satisfy the column constraints.
    """
    stale = sales.where(
        "NOT coalesce(profit_amount = total_amount - cost_amount, false)"
    )
    stale = stale.withColumnsRenamed(
        {"cost_amount": "old_cost", "profit_amount": "old_profit"}
    )
    costs = products.select("product_key", "unit_cost")
    recomputed = sales_rules.with_cost_and_profit(
        skew_join(stale, costs, "product_key", "left")
    )
    can_restate = F.isnotnull("cost_amount") & ~violates_domain(
        FACT_SALES, sales_rules.DERIVED_COLUMNS
    )
    return recomputed.withColumn("restated", can_restate).selectExpr(
        "*",
        "if(restated, cost_amount, old_cost) AS new_cost",
        "if(restated, profit_amount, old_profit) AS new_profit",
    )


def restate_profit(tx: Transaction) -> Counts:
    """Recompute cost and profit left stale by corrections and record them in ``sales_restatements``."""
    is_restated = F.col("restated")
    metrics = tx.replace(
        SALES_RESTATEMENTS,
        compute_restatements(tx.read(FACT_SALES), tx.read(DIM_PRODUCT)).hint(
            "rebalance"
        ),
        restated=F.count_if(is_restated),
        partitions=tx.partitions_where(FACT_SALES, is_restated),
        days=aggregates.collect_days_where(is_restated),
    )
    if metrics["restated"]:
        updates = tx.read(SALES_RESTATEMENTS).where(is_restated)
        updates = updates.selectExpr(
            "sales_key", "new_cost AS cost_amount", "new_profit AS profit_amount"
        )
        update_rows(tx, FACT_SALES, metrics["partitions"], updates, metrics["restated"])
        aggregates.mark_stale(tx, metrics["days"])
    return {"stale": metrics["rows"], "restated": metrics["restated"]}
