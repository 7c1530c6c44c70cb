"""Customer dimension loads that create no SCD Type 2 history: new customers, corrections and lifetime values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import zero_if_null
from starmart.loads import audit
from starmart.operators.constraints import (
    violates_domain,
    is_missing_required,
    overwrite,
    with_defaults,
)
from starmart.operators.dedupe import last_per_key
from starmart.operators.joins import anti_join_stored, skew_join
from starmart.operators.ordered import with_running_aggregates, number_rows
from starmart.operators.star import with_customer_match_key
from starmart.run import Run
from starmart.schemas import DIM_CUSTOMER, FACT_SALES, STG_CUSTOMER_CHANGES
from starmart.session import run_concurrently
from starmart.sources import scratch
from starmart.sources.transaction import Counts, Transaction, conform_to_schema

# Customer attributes set by a staged change.
TRACKED_COLUMNS = ("name", "email", "segment", "city", "state")


def is_storable() -> Column:
    """Return whether a staged change satisfies the dimension's not-null and domain constraints."""
    staged_columns = STG_CUSTOMER_CHANGES.columns
    return ~(
        is_missing_required(DIM_CUSTOMER, staged_columns)
        | violates_domain(DIM_CUSTOMER, staged_columns)
    )


def build_initial_versions(
    changes: DataFrame, customers: DataFrame, last_key: int, run: Run, max_rows: int
) -> DataFrame:
    """Build a dimension row from the first change of each customer not yet in the dimension.

    Omitted columns take their defaults. ``ingest_seq`` comes from the first change, and the
    ``latest`` struct holds the values of the last change.
    """
    unmatched = anti_join_stored(
        with_customer_match_key(changes),
        with_customer_match_key(customers),
        "customer_match",
        max_rows,
    )
    first_and_latest = unmatched.groupBy("customer_match").agg(
        F.min_by(
            F.struct("ingest_seq", "customer_id", *TRACKED_COLUMNS), "ingest_seq"
        ).alias("first"),
        F.max_by(F.struct(*TRACKED_COLUMNS), "ingest_seq").alias("latest"),
    )
    initial_versions = first_and_latest.select(
        "first.*", "latest", F.lit(run.today).alias("effective_date")
    )
    keyed = number_rows(
        initial_versions,
        "customer_key",
        ["ingest_seq"],
        after=last_key,
        at_most=max_rows,
    )
    return conform_to_schema(
        with_defaults(keyed, DIM_CUSTOMER, run.now),
        DIM_CUSTOMER,
        "ingest_seq",
        "latest",
    )


def register_customers(
    tx: Transaction, changes: DataFrame, run: Run, updated: Run | None = None
) -> Counts:
    """Insert each new customer from its first change, then update it in place with its latest change.

    Both steps are audited. The update uses the timestamp of ``updated``, if provided.
    """
    updated = updated or run
    customers = tx.read(DIM_CUSTOMER)
    last_key = tx.last_key(DIM_CUSTOMER)
    inserts = scratch.save(
        build_initial_versions(
            changes.where(is_storable()), customers, last_key, run, changes.count()
        )
    )
    latest = {name: F.col(f"latest.{name}") for name in TRACKED_COLUMNS}
    update_records = audit.build_update_records(
        inserts.rows, new=F.struct(*(latest[name] for name in audit.AUDITED_COLUMNS))
    )

    def write_audit() -> None:
        audit.append_records(tx, run, audit.build_insert_records(inserts.rows))
        audit.append_records(tx, updated, update_records.drop("ingest_seq"))

    if inserts.count:
        new_customers = overwrite(inserts.rows, latest, F.lit(True), updated.now)
        run_concurrently(
            tx.spark, lambda: tx.append(DIM_CUSTOMER, new_customers), write_audit
        )
    return {"registered": inserts.count}


def correct_customers(tx: Transaction, changes: DataFrame, run: Run) -> Counts:
    """Overwrite the name, email and segment of current rows (SCD Type 1), and audit each individual update."""
    corrections = with_customer_match_key(changes.where(is_storable())).select(
        "customer_match", "ingest_seq", F.struct(*audit.AUDITED_COLUMNS).alias("after")
    )
    customers = with_customer_match_key(tx.read(DIM_CUSTOMER))

    latest_corrections = last_per_key(corrections, ["customer_match"], "ingest_seq")
    corrected = overwrite(
        skew_join(customers, latest_corrections, "customer_match", "left"),
        {name: F.col(f"after.{name}") for name in audit.AUDITED_COLUMNS},
        F.col("is_current") & F.isnotnull("after"),
        run.now,
    )
    with_previous_values = with_running_aggregates(
        corrections,
        ["customer_match"],
        ["ingest_seq"],
        latest={"before": F.col("after")},
        at_most=changes.count(),
        reread_by="ingest_seq",
    )
    audit_records = audit.build_update_records(
        skew_join(
            with_previous_values, customers.where("is_current"), "customer_match"
        ),
        old=F.coalesce("before", F.struct(*audit.AUDITED_COLUMNS)),
        new=F.col("after"),
    )
    return _replace_with_audit(tx, corrected, audit_records, run)


def with_recomputed_lifetime_value(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Add ``fresh_value``, the total revenue per customer version, or 0 if the version has no sales."""
    revenue = sales.groupBy("customer_key").agg(
        F.sum("total_amount").alias("fresh_value")
    )
    return customers.join(revenue, "customer_key", "left").withColumn(
        "fresh_value", zero_if_null("fresh_value")
    )


def refresh_lifetime_values(tx: Transaction, run: Run) -> Counts:
    """Recompute the lifetime value of every current row from the sales facts, and audit each row."""
    customers = tx.read(DIM_CUSTOMER)
    recomputed = with_recomputed_lifetime_value(customers, tx.read(FACT_SALES))
    refreshed = overwrite(
        recomputed,
        {"lifetime_value": F.col("fresh_value")},
        F.col("is_current"),
        run.now,
    )
    return _replace_with_audit(
        tx, refreshed, audit.build_update_records(customers.where("is_current")), run
    )


def _replace_with_audit(
    tx: Transaction, customers: DataFrame, audit_records: DataFrame, run: Run
) -> Counts:
    write_metrics, audit_counts = run_concurrently(
        tx.spark,
        lambda: tx.replace(DIM_CUSTOMER, customers, changed=F.count_if("changed")),
        lambda: audit.append_records(tx, run, audit_records),
    )
    return {"customers_updated": write_metrics["changed"], **audit_counts}
