"""SCD Type 2 customer history: a change expires the current version and inserts a new one."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.logic import all_matching_rules
from starmart.functions.text import match_key
from starmart.loads import audit
from starmart.loads.customers import (
    TRACKED_COLUMNS,
    build_initial_versions,
    is_storable,
)
from starmart.loads.records import filter_unprocessed
from starmart.operators.changes import filter_effective_changes
from starmart.operators.constraints import overwrite, with_defaults
from starmart.operators.dedupe import last_per_key
from starmart.operators.joins import (
    JoinKind,
    broadcast_if_small,
    prefilter_by_batch_keys,
    skew_join,
)
from starmart.operators.ordered import with_running_aggregates, number_rows
from starmart.operators.stack import union_by_name
from starmart.operators.star import with_customer_match_key
from starmart.run import Run
from starmart.schemas import CUSTOMER_CHANGE_LOG, DIM_CUSTOMER
from starmart.session import run_concurrently
from starmart.sources import scratch
from starmart.sources.transaction import Counts, Transaction, conform_to_schema

# The status recorded in the change log for each incoming change.
STATUS_UPDATED = "Customer updated with SCD Type 2"
STATUS_NO_CHANGES = "No changes detected"
STATUS_INSERTED = "New customer admitted"
STATUS_SKIPPED = "Skipped"

# Columns absent from change records. A new version loses their values unless they are carried forward.
UNTRACKED_COLUMNS = (
    "phone",
    "lifetime_value",
    "acquisition_channel",
    "address_line1",
    "country",
    "postal_code",
)


@dataclass(frozen=True)
class Scd2Rules:
    """SCD Type 2 options that reduce data loss, all disabled by default.

    ``null_safe`` detects changes to or from null. ``admit_new`` inserts an initial version for an unknown
    customer. ``carry_forward`` copies the untracked attributes into each new version.
    """

    null_safe: bool = False
    admit_new: bool = False
    carry_forward: bool = False


DEFAULT_RULES = Scd2Rules()
LOSSLESS_RULES = Scd2Rules(null_safe=True, admit_new=True, carry_forward=True)


def detect_changes(
    changes: DataFrame, customers: DataFrame, rules: Scd2Rules = DEFAULT_RULES
) -> DataFrame:
    """Preview which attributes differ from the current version, comparing each change independently."""
    change_conditions = {
        name: _normalize_for_comparison(name, rules)
        != _normalize_for_comparison(f"current.{name}", rules)
        for name in TRACKED_COLUMNS
    }
    changed_columns = F.when(F.isnull("customer_key"), "").otherwise(
        F.array_join(all_matching_rules(change_conditions), ",")
    )
    return (
        _with_current_version(
            changes, customers, changes.count(), TRACKED_COLUMNS, "left"
        )
        .withColumn("changed_columns", changed_columns)
        .selectExpr(
            "ingest_seq",
            "customer_key",
            "changed_columns != '' AS changed",
            "changed_columns",
        )
    )


def apply_customer_changes(
    tx: Transaction, changes: DataFrame, run: Run, rules: Scd2Rules = DEFAULT_RULES
) -> Counts:
    """Apply changes in ingestion order, audit them, and log a status for each.

    Changes already in the change log are ignored, so the load is idempotent. Only the dimension's
    key ranges that contain a newly expired version are rewritten.
    """
    max_rows = changes.count()
    changes, already_processed_count = filter_unprocessed(
        tx, CUSTOMER_CHANGE_LOG, changes, match_key("customer_id")
    )
    valid_changes = changes.where(is_storable())
    customers = tx.read(DIM_CUSTOMER)
    last_key = tx.last_key(DIM_CUSTOMER)

    new_customer_dfs, new_customer_count = [], 0
    if rules.admit_new:
        initial_versions = scratch.save(
            build_initial_versions(valid_changes, customers, last_key, run, max_rows)
        )
        new_customer_dfs = [initial_versions.rows]
        new_customer_count = initial_versions.count
        customers = union_by_name(
            [customers, conform_to_schema(initial_versions.rows, DIM_CUSTOMER)]
        )
    new_versions = scratch.save(
        _build_new_versions(
            valid_changes,
            customers,
            last_key + new_customer_count,
            run,
            rules,
            max_rows,
        )
    )

    all_versions = union_by_name(
        [customers, conform_to_schema(new_versions.rows, DIM_CUSTOMER)]
    )
    expiries = broadcast_if_small(
        new_versions.rows.selectExpr("replaces AS customer_key", "ingest_seq"),
        new_versions.count,
    )
    inserted = union_by_name([*new_customer_dfs, new_versions.rows])
    writes = [
        partial(
            tx.append, CUSTOMER_CHANGE_LOG, _build_change_log(changes, inserted, run)
        )
    ]
    if new_customer_count or new_versions.count:
        audit_records = audit.build_update_records(
            all_versions.join(expiries, "customer_key")
        ), audit.build_insert_records(inserted)
        writes.append(partial(audit.append_records, tx, run, *audit_records))
        writes.append(
            partial(
                _write_versions,
                tx,
                conform_to_schema(inserted, DIM_CUSTOMER),
                expiries,
                run,
            )
        )
    log_counts, *_ = run_concurrently(tx.spark, *writes)
    return {
        "changes": log_counts["rows"],
        "updated": new_versions.count,
        "admitted": new_customer_count,
        "passed_over": already_processed_count,
    }


def _normalize_for_comparison(column: str, rules: Scd2Rules) -> Column:
    """Normalize an attribute for comparison. With ``null_safe``, null maps to a distinct sentinel string."""
    key = match_key(column)
    return F.coalesce(F.concat(F.lit("="), key), F.lit("")) if rules.null_safe else key


def _with_current_version(
    changes: DataFrame,
    customers: DataFrame,
    max_rows: int,
    columns: tuple[str, ...],
    how: JoinKind,
) -> DataFrame:
    """Join each change to its current version, adding ``customer_key`` and a ``current`` struct of ``columns``."""
    changes = with_customer_match_key(changes)
    candidates = prefilter_by_batch_keys(
        with_customer_match_key(customers.where("is_current")),
        changes,
        "customer_match",
        max_rows,
    )
    current = last_per_key(candidates, ["customer_match"], "customer_key")
    current = current.select(
        "customer_match", "customer_key", F.struct(*columns).alias("current")
    )
    return skew_join(changes, current, "customer_match", how)


def _build_new_versions(
    changes: DataFrame,
    customers: DataFrame,
    last_key: int,
    run: Run,
    rules: Scd2Rules,
    max_rows: int,
) -> DataFrame:
    """Build one dimension row per effective change, with its ``ingest_seq`` and the key it ``replaces``.

    Surrogate keys are assigned in ingestion order, so they do not depend on how the changes are batched.
    """
    inherited_columns = (
        "customer_id",
        *(UNTRACKED_COLUMNS if rules.carry_forward else ()),
    )
    matched = _with_current_version(
        changes,
        customers,
        max_rows,
        (*inherited_columns, "version", *TRACKED_COLUMNS),
        "inner",
    )
    effective_changes = filter_effective_changes(
        matched.select(
            F.col("customer_key").alias("met_key"),
            "ingest_seq",
            "current",
            *TRACKED_COLUMNS,
        ),
        "met_key",
        ["ingest_seq"],
        values=[_normalize_for_comparison(name, rules) for name in TRACKED_COLUMNS],
        initial=[
            _normalize_for_comparison(f"current.{name}", rules)
            for name in TRACKED_COLUMNS
        ],
        at_most=max_rows,
    )
    sequenced_changes = with_running_aggregates(
        number_rows(
            effective_changes,
            "customer_key",
            ["ingest_seq"],
            after=last_key,
            at_most=max_rows,
        ),
        ["met_key"],
        ["ingest_seq"],
        sums={"earlier_changes": F.lit(1)},
        latest={"previous_key": F.col("customer_key")},
        at_most=max_rows,
    )
    new_versions = sequenced_changes.select(
        "customer_key",
        "ingest_seq",
        *TRACKED_COLUMNS,
        *(f"current.{name}" for name in inherited_columns),
        F.expr("current.version + earlier_changes + 1 AS version"),
        F.expr("coalesce(previous_key, met_key) AS replaces"),
        F.lit(run.today).alias("effective_date"),
    )
    return conform_to_schema(
        with_defaults(new_versions, DIM_CUSTOMER, run.now),
        DIM_CUSTOMER,
        "ingest_seq",
        "replaces",
    )


def _write_versions(
    tx: Transaction, inserted: DataFrame, expiries: DataFrame, run: Run
) -> None:
    expiry_values = {"expiry_date": F.lit(run.today), "is_current": F.lit(False)}

    def insert_and_expire(existing: DataFrame) -> DataFrame:
        versions = union_by_name([existing, inserted]).join(
            expiries, "customer_key", "left"
        )
        return overwrite(versions, expiry_values, F.isnotnull("ingest_seq"), run.now)

    tx.rewrite(
        DIM_CUSTOMER,
        expiries.agg(tx.partitions_where(DIM_CUSTOMER)).first()[0],
        insert_and_expire,
    )


def _build_change_log(changes: DataFrame, inserted: DataFrame, run: Run) -> DataFrame:
    outcome = (
        F.when(F.isnull("replaces"), STATUS_INSERTED)
        .otherwise(STATUS_UPDATED)
        .alias("outcome")
    )
    status = F.coalesce(
        "outcome", F.when(is_storable(), STATUS_NO_CHANGES).otherwise(STATUS_SKIPPED)
    )
    log_rows = changes.join(
        inserted.select("ingest_seq", outcome), "ingest_seq", "left"
    )
    return with_defaults(
        log_rows.withColumn("status", status), CUSTOMER_CHANGE_LOG, run.now
    )
