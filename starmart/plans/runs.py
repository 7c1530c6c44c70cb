"""The nightly close and full refresh pipelines.

Each stage commits atomically. An interrupted run resumes after its last completed stage when restarted
for the same day with the same input data; completed stages are marked as skipped. Any other call runs
all stages. A fully completed run is skipped on rerun only if it was given a run ID.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schemas as t
from starmart.loads.aggregates import refresh_stale_days
from starmart.loads.customer_history import apply_customer_changes
from starmart.loads.customers import refresh_lifetime_values
from starmart.loads.inventory import load_inventory
from starmart.loads.products import update_products
from starmart.loads.sales import load_sales
from starmart.loads.web_events import load_events
from starmart.quality import consistency, feeds, keys
from starmart.reports.views import build_standard_reports
from starmart.run import Run
from starmart.session import run_concurrently
from starmart.sources.tables import Tables
from starmart.sources.transaction import Counts, Transaction
from starmart.sources.warehouse import SKIPPED, Warehouse
from starmart.table import Table

Job = Callable[[Transaction], Counts]


def close_day(
    warehouse: Warehouse,
    staged: DataFrame,
    run: Run,
    start: date | None = None,
    run_id: str | None = None,
) -> Counts:
    """Load the sales ordered from ``start`` to today, then refresh lifetime values and daily aggregates."""
    stages = {
        "sales": partial(
            load_sales, staged=staged, run=run, start=start, end=run.today
        ),
        "lifetime_values": partial(refresh_lifetime_values, run=run),
        "aggregates": refresh_stale_days,
    }
    return _run_stages(
        warehouse,
        "close_day",
        f"{run.today} {start} {_fingerprint(staged)}",
        run_id,
        stages,
    )


def refresh_all(
    warehouse: Warehouse, delivered: Tables, run: Run, run_id: str | None = None
) -> Counts:
    """Ingest all five feeds in ``delivered``, refresh derived data, and write check results and reports.

    Dimensions are loaded first so that new facts use the new customer versions and product costs.
    """
    stages = {
        "dimensions": _combine_parallel_jobs(
            customers=partial(
                apply_customer_changes,
                changes=delivered.read(t.STG_CUSTOMER_CHANGES),
                run=run,
            ),
            products=partial(
                update_products, updates=delivered.read(t.STG_PRODUCT_UPDATES), run=run
            ),
        ),
        "facts": _combine_parallel_jobs(
            sales=partial(load_sales, staged=delivered.read(t.STG_SALES), run=run),
            inventory=partial(
                load_inventory, staged=delivered.read(t.STG_INVENTORY), run=run
            ),
            web_events=partial(
                load_events, raw=delivered.read(t.STG_WEB_EVENTS), run=run
            ),
        ),
        "derived": _combine_parallel_jobs(
            lifetime_values=partial(refresh_lifetime_values, run=run),
            aggregates=refresh_stale_days,
        ),
        "results": _combine_parallel_jobs(
            checks=partial(store_checks, delivered=delivered, as_of=run.today),
            reports=partial(store_reports, as_of=run.today),
        ),
    }
    fingerprints = run_concurrently(
        warehouse.spark,
        *(partial(_fingerprint, feed) for feed in delivered.read_all(*t.FEEDS)),
    )
    return _run_stages(
        warehouse, "refresh_all", f"{run.today} {fingerprints}", run_id, stages
    )


def store_reports(tx: Transaction, as_of: date) -> Counts:
    """Materialize the five reports as dashboard tables, such as ``report_inventory_status``."""
    reports = build_standard_reports(tx, as_of)
    return _write_results(
        tx, {f"report_{view.removeprefix('vw_')}": df for view, df in reports.items()}
    )


def store_checks(tx: Transaction, delivered: Tables, as_of: date) -> Counts:
    """Run data quality checks on the warehouse tables and feeds, and write the results to ``check_...`` tables."""
    orphan_counts = keys.record_orphans(tx, tx.including(delivered, t.FEEDS))
    tables = tx.including(delivered, t.FEEDS)
    check_results = {
        "check_required": feeds.check_required(tables),
        "check_domains": feeds.check_domains(tables),
        "check_unmatched_sales": feeds.find_unmatched_lines(
            tables.read(t.STG_SALES), tables
        ),
        "check_unique_keys": keys.check_unique_keys(tables),
        "check_foreign_keys": keys.summarize_orphans(tables),
        "check_customer_history": consistency.find_history_issues(
            tx.read(t.DIM_CUSTOMER)
        ),
        "check_catalog": consistency.find_catalog_issues(tx.read(t.DIM_PRODUCT), as_of),
        "check_load_lag": consistency.compute_load_lag(
            *tx.read_all(t.FACT_SALES, t.DIM_DATE)
        ),
        "check_revenue": consistency.reconcile_revenue(
            *tx.read_all(t.FACT_SALES, t.DIM_DATE, t.DIM_CUSTOMER, t.DIM_PRODUCT)
        ),
    }
    return orphan_counts | _write_results(tx, check_results)


def _fingerprint(delivery: DataFrame) -> str:
    """Return a content hash independent of the source files, since file names do not identify content."""
    row_hash = F.xxhash64(*delivery.columns, *map(F.isnull, delivery.columns))
    return "{}:{}".format(
        *delivery.agg(F.count("*"), F.sum(row_hash.cast("decimal(20,0)"))).first()
    )


def _run_stages(
    warehouse: Warehouse,
    pipeline: str,
    inputs: str,
    run_id: str | None,
    stages: Mapping[str, Job],
) -> Counts:
    run_identity = {"inputs": inputs, "run_id": run_id}
    checkpoint = warehouse.notes().get(pipeline, {})
    finished = (
        checkpoint["finished"] if checkpoint.get("identity") == run_identity else {}
    )

    def run_stage(tx: Transaction, name: str) -> Counts:
        finished[name] = stages[name](tx)
        should_clear_checkpoint = len(finished) == len(stages) and run_id is None
        tx.notes[pipeline] = (
            {}
            if should_clear_checkpoint
            else {"identity": run_identity, "finished": finished}
        )
        return finished[name]

    return {
        name: (
            finished[name] | SKIPPED
            if name in finished
            else warehouse.run(run_stage, name)
        )
        for name in stages
    }


def _combine_parallel_jobs(**jobs: Job) -> Job:
    """Return a job that runs ``jobs`` concurrently. No job may read a table that another writes."""

    def run_all(tx: Transaction) -> Counts:
        counts = run_concurrently(
            tx.spark, *(partial(job, tx) for job in jobs.values())
        )
        return dict(zip(jobs, counts, strict=True))

    return run_all


def _write_results(tx: Transaction, results: Mapping[str, DataFrame]) -> Counts:
    writes = (
        partial(tx.replace, Table.holding(name, df), df) for name, df in results.items()
    )
    return {
        name: counts["rows"]
        for name, counts in zip(
            results, run_concurrently(tx.spark, *writes), strict=True
        )
    }
