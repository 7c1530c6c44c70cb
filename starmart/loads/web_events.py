"""Load clickstream events into the fact table, the raw event archive and the hourly traffic aggregate.

Events are deduplicated against stored IDs rather than within a time window. Each event therefore counts
once however late it or its duplicates arrive, and a bad timestamp cannot cause other events to be dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import day_key, utc_day, utc_hour
from starmart.functions.logic import first_matching_rule
from starmart.functions.measures import active_seconds
from starmart.functions.text import match_key
from starmart.loads.records import quarantine
from starmart.operators.constraints import (
    MISSING_VALUE,
    OUT_OF_DOMAIN_VALUE,
    UNKNOWN_DAY,
    violates_domain,
    is_missing_required,
    with_defaults,
)
from starmart.operators.dedupe import first_per_key, split_duplicate_candidates
from starmart.operators.stack import union_by_name
from starmart.operators.star import with_customer_key, with_date_key
from starmart.run import Run
from starmart.schemas import (
    AGG_HOURLY_TRAFFIC,
    ARCHIVED_EVENTS,
    COUNTED_EVENTS,
    DIM_CUSTOMER,
    DIM_DATE,
    FACT_WEB_EVENTS,
    LOADED_EVENTS,
    QUARANTINED_WEB_EVENTS,
    STG_WEB_EVENTS,
    WEB_EVENT_ARCHIVE,
)
from starmart.session import run_concurrently
from starmart.sources import ids, scratch
from starmart.sources.transaction import Counts, Transaction
from starmart.table import Table

BAD_METADATA = "Metadata is not valid JSON"


def deduplicate_events(raw: DataFrame) -> DataFrame:
    """Keep the first ingested row for each event, dropping rows without an ID, type or timestamp."""
    return first_per_key(_filter_complete_events(raw), ["event_match"], "ingest_seq")


def validate_events(raw: DataFrame, dates: DataFrame) -> DataFrame:
    """Add the ``date_key`` of each row's UTC date and a rejection ``reason``, which is null for valid rows."""
    events = with_date_key(
        raw.withColumn("event_day", utc_day("event_timestamp")), dates, "event_day"
    )
    rules = {
        MISSING_VALUE: is_missing_required(FACT_WEB_EVENTS, STG_WEB_EVENTS.columns),
        UNKNOWN_DAY: F.isnull("date_key"),
        OUT_OF_DOMAIN_VALUE: violates_domain(
            FACT_WEB_EVENTS, set(STG_WEB_EVENTS.columns) - {"event_metadata"}
        ),
        BAD_METADATA: violates_domain(FACT_WEB_EVENTS, ["event_metadata"]),
    }
    return events.withColumn("reason", first_matching_rule(rules))


def load_events(tx: Transaction, raw: DataFrame, run: Run) -> Counts:
    """Append the first valid row for each new event to the fact table and quarantine invalid rows.

    Events from anonymous visitors or customers with no current version are loaded with a null customer key.
    """
    dates = tx.read(DIM_DATE)
    rejected = validate_events(raw, dates).where("reason IS NOT NULL")
    valid = _filter_and_deduplicate(
        raw, lambda events: validate_events(events, dates).where("reason IS NULL")
    )
    new_events = _register_new_events(tx, LOADED_EVENTS, valid)
    facts = with_defaults(
        with_customer_key(new_events.rows, tx.read(DIM_CUSTOMER)),
        FACT_WEB_EVENTS,
        run.now,
    )
    metrics, quarantined_count = run_concurrently(
        tx.spark,
        lambda: tx.append_with_new_keys(FACT_WEB_EVENTS, facts, new_events.count),
        lambda: quarantine(tx, QUARANTINED_WEB_EVENTS, scratch.save(rejected).rows),
    )
    return {"inserted": metrics["rows"], "quarantined": quarantined_count}


def archive_events(tx: Transaction, raw: DataFrame) -> Counts:
    """Archive each new event once, unmodified and regardless of its date, partitioned by UTC month."""
    new_events = _register_new_events(
        tx, ARCHIVED_EVENTS, _filter_and_deduplicate(raw)
    ).rows
    return {"archived": tx.append(WEB_EVENT_ARCHIVE, _with_day_key(new_events))["rows"]}


def count_traffic(tx: Transaction, raw: DataFrame) -> Counts:
    """Incrementally update the traffic counts per UTC hour and event type, skipping events already counted."""
    events = _with_day_key(deduplicate_events(raw))
    group_cols = ["date_key", "hour_start", "event_type"]
    events = events.withColumns(
        {
            "hour_start": utc_hour("event_timestamp"),
            "signed_in": F.isnotnull("customer_id"),
        }
    )
    events = events.select("event_match", *group_cols, "signed_in", "duration_seconds")
    new_events = _register_new_events(
        tx, COUNTED_EVENTS, events, months=tx.partitions_where(AGG_HOURLY_TRAFFIC)
    )
    measures = {
        "event_count": F.count("*"),
        "signed_in_events": F.count_if("signed_in"),
        "active_seconds": active_seconds(),
    }
    increments = new_events.rows.groupBy(*group_cols).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )

    def merge_increments(existing: DataFrame) -> DataFrame:
        return (
            existing.unionByName(increments)
            .groupBy(*group_cols)
            .agg(*(F.sum(name).alias(name) for name in measures))
        )

    tx.rewrite(AGG_HOURLY_TRAFFIC, new_events.figures["months"], merge_increments)
    return {"events": new_events.count}


def _filter_complete_events(raw: DataFrame) -> DataFrame:
    events = raw.where(~is_missing_required(STG_WEB_EVENTS, STG_WEB_EVENTS.columns))
    return events.withColumn("event_match", match_key("event_id"))


def _filter_and_deduplicate(
    raw: DataFrame, filter_fn: Callable[[DataFrame], DataFrame] = lambda events: events
) -> DataFrame:
    """Apply ``filter_fn``, then `deduplicate_events`. Full rows are shuffled only for duplicate candidates."""
    unique, duplicate_candidates = split_duplicate_candidates(
        _filter_complete_events(raw), ["event_match"]
    )
    return union_by_name(
        [filter_fn(unique), deduplicate_events(filter_fn(duplicate_candidates))]
    )


def _with_day_key(events: DataFrame) -> DataFrame:
    return events.withColumn("date_key", day_key(utc_day("event_timestamp")))


def _register_new_events(
    tx: Transaction, id_index: Table, events: DataFrame, **metrics: Column
) -> scratch.MaterializedResult:
    """Return the ``events`` not yet in ``id_index`` and add their IDs to it. The input must be deduplicated."""
    if not tx.is_empty(id_index):
        events = scratch.save(events).rows
        existing_ids = ids.find(tx, id_index, events.select("event_match")).rows
        events = events.join(
            existing_ids.toDF("event_match"), "event_match", "left_anti"
        )
    new_events = scratch.save(events, **metrics)
    if new_events.count:
        ids.add(
            tx,
            id_index,
            new_events.rows.withColumnRenamed("event_match", ids.ID_MATCH_COLUMN),
        )
    return new_events
