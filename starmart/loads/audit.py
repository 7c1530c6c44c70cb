"""The audit trail of the customer dimension: who inserted or updated which row, and when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.json import json_object
from starmart.operators.constraints import with_defaults
from starmart.operators.stack import union_by_name
from starmart.run import Run
from starmart.schemas import AUDIT_LOG, DIM_CUSTOMER
from starmart.sources.transaction import Counts, Transaction

# The columns included in an audit record's old and new JSON values.
AUDITED_COLUMNS = ("name", "email", "segment")


def build_insert_records(versions: DataFrame) -> DataFrame:
    """Build one audit record per inserted customer row."""
    return _build_audit_records(
        versions,
        "INSERT",
        F.lit(None).cast("string"),
        json_object(_audited_values_struct()),
    )


def build_update_records(
    versions: DataFrame, old: Column | None = None, new: Column | None = None
) -> DataFrame:
    """Build one audit record per updated customer row, even if no audited value changed.

    ``old`` and ``new`` are structs of the audited columns; each defaults to the row's own values.
    """
    old_json, new_json = (
        json_object(_audited_values_struct() if values is None else values)
        for values in (old, new)
    )
    return _build_audit_records(versions, "UPDATE", old_json, new_json)


def append_records(tx: Transaction, run: Run, *records: DataFrame) -> Counts:
    """Append records to the audit log with the run's user and timestamp. Existing records are never modified."""
    user = F.current_user() if run.user is None else F.lit(run.user)
    audit_rows = with_defaults(
        union_by_name(records).withColumn("user_name", user), AUDIT_LOG, run.now
    )
    return {"audit_records": tx.append_with_new_keys(AUDIT_LOG, audit_rows)["rows"]}


def audit_bulk_load(tx: Transaction, run: Run) -> Counts:
    """Log an insert for every stored customer row. Run this after bulk loading the dimension."""
    return append_records(tx, run, build_insert_records(tx.read(DIM_CUSTOMER)))


def unpack_audit_values(log: DataFrame) -> DataFrame:
    """Parse the JSON values into ``old_<column>`` and ``new_<column>`` for every audited column."""
    json_schema = ", ".join(f"{name} string" for name in AUDITED_COLUMNS)
    for side in ("old", "new"):
        log = log.withColumn(side, F.from_json(f"{side}_values", json_schema))
        log = log.withColumns(
            {f"{side}_{name}": F.col(side)[name] for name in AUDITED_COLUMNS}
        ).drop(side)
    return log


def summarize_latest_changes(log: DataFrame) -> DataFrame:
    """Return the insert and update counts, first user and latest change for each ``record_id``."""
    sort_key = F.struct("timestamp", "audit_id")
    return log.groupBy("record_id").agg(
        F.expr("count_if(operation = 'INSERT') AS inserts"),
        F.expr("count_if(operation = 'UPDATE') AS updates"),
        F.min_by("user_name", sort_key).alias("first_user"),
        F.max_by("operation", sort_key).alias("last_operation"),
        F.max("timestamp").alias("last_logged_at"),
        F.max_by("user_name", sort_key).alias("last_user"),
    )


def _audited_values_struct() -> Column:
    return F.struct(*AUDITED_COLUMNS)


def _build_audit_records(
    versions: DataFrame, operation: str, old_values: Column, new_values: Column
) -> DataFrame:
    """Build audit records. ``ingest_seq``, if present, links each record to the source change that caused it."""
    return versions.select(
        F.lit(DIM_CUSTOMER.name).alias("table_name"),
        F.lit(operation).alias("operation"),
        F.col("customer_id").alias("record_id"),
        old_values.alias("old_values"),
        new_values.alias("new_values"),
        *(
            name
            for name in ("customer_key", "version", "ingest_seq")
            if name in versions.columns
        ),
    )
