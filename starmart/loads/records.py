"""Helpers for the ETL run log, processed-row logs and quarantine tables."""

from __future__ import annotations

import time
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import skew_join
from starmart.run import Run
from starmart.schemas import ETL_LOG
from starmart.sources.transaction import Transaction, conform_to_schema
from starmart.table import Table

# The status of every logged run.
SUCCESS = "SUCCESS"


class DuplicateIngestSeqError(ValueError):
    """Raised when a batch reuses an earlier ``ingest_seq`` for a new row. No data is modified."""


def log_run(
    tx: Transaction,
    process_name: str,
    run: Run,
    start_monotonic: float,
    rows_processed: int,
) -> None:
    """Append a run log row for a job that started at ``start_monotonic``, a `time.monotonic` value.

    The row is committed with the job's tables, so a failed job is never logged.
    """
    values = {
        "process_name": process_name,
        "start_time": run.now,
        "end_time": run.now + timedelta(seconds=time.monotonic() - start_monotonic),
        "rows_processed": rows_processed,
        "status": SUCCESS,
    }
    columns = [F.lit(value).alias(name) for name, value in values.items()]
    tx.append(ETL_LOG, tx.spark.range(1, numPartitions=1).select(*columns))


def filter_unprocessed(
    tx: Transaction, log: Table, delivered: DataFrame, entity_key: Column
) -> tuple[DataFrame, int]:
    """Return the rows whose ``ingest_seq`` is not yet in ``log``, and the number of rows skipped.

    ``entity_key`` identifies a row's entity in both the batch and the log. A logged ``ingest_seq`` with
    a different entity key is not a replay, so the batch is rejected with `DuplicateIngestSeqError`.
    """
    if tx.is_empty(log):
        return delivered, 0
    key_struct = F.struct(entity_key.alias("subject"))
    processed = _read_log_range(tx, log, delivered).select(
        "ingest_seq", key_struct.alias("recorded")
    )
    joined = skew_join(delivered, processed, "ingest_seq", "left")
    is_conflict = key_struct != F.col("recorded")
    skipped_count, reused_seq = joined.agg(
        F.count("recorded"), F.min(F.when(is_conflict, F.col("ingest_seq")))
    ).first()
    if reused_seq is not None:
        raise DuplicateIngestSeqError(
            f"{log.name} has ingest_seq {reused_seq} for something else; numbers must not be used again"
        )
    return (
        joined.where("recorded IS NULL").drop("recorded")
        if skipped_count
        else delivered
    ), skipped_count


def quarantine(tx: Transaction, table: Table, rejected: DataFrame) -> int:
    """Deduplicate rejected rows and append those not already quarantined. Return the number appended."""
    rejected = rejected.select(*table.columns).distinct()
    if not tx.is_empty(table):
        content = F.struct(*(name for name in table.columns if name != "reason")).alias(
            "content"
        )
        existing = _read_log_range(tx, table, rejected).select("ingest_seq", content)
        rejected = (
            conform_to_schema(rejected, table)
            .select("*", content)
            .join(existing, ["ingest_seq", "content"], "left_anti")
        )
    return tx.append(table, rejected)["rows"]


def _read_log_range(tx: Transaction, log: Table, delivered: DataFrame) -> DataFrame:
    """Read only the log rows within the batch's ``ingest_seq`` range, avoiding a full scan as the log grows."""
    min_seq, max_seq = delivered.agg(F.min("ingest_seq"), F.max("ingest_seq")).first()
    return tx.read(log).where(F.col("ingest_seq").between(min_seq, max_seq))
