"""Named queries that preview the effect of each load on the tables at a location.

Each job runs in a sandbox warehouse initialized from those tables, and the result is read from the
job's output there. The source location is never modified.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas as t
from starmart.functions.dates import month_end, shift_months
from starmart.functions.logic import first_matching_rule
from starmart.loads import (
    aggregates,
    audit,
    customer_history,
    customers,
    sales,
    sales_rules,
    web_events,
)
from starmart.loads.date_dimension import extend_calendar
from starmart.loads.install import TRIAL_NAMESPACE, compact, install_trial
from starmart.loads.inventory import SNAPSHOT_GRAIN, load_inventory
from starmart.loads.members import add_members
from starmart.loads.products import UPDATED_COLUMNS, update_products
from starmart.loads.records import SUCCESS
from starmart.operators.stack import union_by_name
from starmart.run import DEFAULT_DAY, DEFAULT_LOAD_START, DEFAULT_RUN, Run
from starmart.sources import catalog, scratch
from starmart.sources.feeds import filter_by_order_date
from starmart.sources.warehouse import (
    Warehouse,
    open_tables,
    read_tables,
    create_sandbox,
)

# Named date ranges used to summarize stored facts, each mapped to its exclusive upper bound.
SALES_RANGES = {
    "p2023": 20240101,
    "p2024_q1": 20240401,
    "p2024_q2": 20240701,
    "p2024_q3": 20241001,
    "p2024_q4": 20250101,
    "p_future": None,
}
EVENT_RANGES = {
    "p202401": 202402,
    "p202402": 202403,
    "p202403": 202404,
    "p_current": None,
}

_AUDIT_LEADING_COLUMNS = (
    "customer_key",
    "audit_id",
    "table_name",
    "operation",
    "record_id",
)


def star_schema_create(
    spark: SparkSession, location: str, namespace: str = TRIAL_NAMESPACE
) -> DataFrame:
    """Install a trial warehouse and return each table's column and row counts, queried through the catalog.

    The warehouse exists until the application ends or another trial is installed in the namespace.
    """
    install_trial(spark, open_tables(spark, location), namespace)
    return scratch.save(
        catalog.describe_table_sizes(spark, namespace, t.STAR_SCHEMA)
    ).rows


def date_dimension(
    spark: SparkSession,
    location: str,
    start: date = date(2000, 1, 1),
    end: date = date(2049, 12, 31),
    fiscal_start_month: int = 2,
) -> DataFrame:
    """Extend the date dimension and return the added rows."""
    warehouse = create_sandbox(spark, location)
    before = warehouse.read(t.DIM_DATE)
    warehouse.run(extend_calendar, start, end, fiscal_start_month)
    return (
        warehouse.read(t.DIM_DATE)
        .join(before, "date", "left_anti")
        .select(*t.DIM_DATE.columns)
    )


def sales_partitioned_write(spark: SparkSession, location: str) -> DataFrame:
    """Write the sales facts partitioned by month and return totals per named date range."""
    warehouse = create_sandbox(spark, location)
    warehouse.run(compact, [t.FACT_SALES])
    return (
        warehouse.read(t.FACT_SALES)
        .groupBy(_range_name("date_key", SALES_RANGES))
        .agg(
            F.count("*").alias("row_count"),
            F.min("date_key").alias("first_date_key"),
            F.max("date_key").alias("last_date_key"),
            F.sum("total_amount").alias("total_revenue"),
        )
    )


def events_partitioned_write(spark: SparkSession, location: str) -> DataFrame:
    """Archive the web events partitioned by month and return event counts per month."""
    warehouse = create_sandbox(spark, location)
    warehouse.run(web_events.archive_events, warehouse.read(t.STG_WEB_EVENTS))
    return (
        warehouse.read(t.WEB_EVENT_ARCHIVE)
        .withColumn("year_month", F.expr("int(date_key div 100)"))
        .groupBy("year_month", _range_name("year_month", EVENT_RANGES))
        .agg(
            F.count("*").alias("event_count"),
            F.min("event_timestamp").alias("first_event"),
            F.max("event_timestamp").alias("last_event"),
        )
    )


def sales_conform(
    spark: SparkSession,
    location: str,
    start: date = DEFAULT_LOAD_START,
    as_of: date = DEFAULT_DAY,
) -> DataFrame:
    """Return staged sales in the date range that match every dimension, with surrogate keys, cost and profit."""
    tables = open_tables(spark, location)
    conformed = sales_rules.conform(
        filter_by_order_date(tables.read(t.STG_SALES), start, as_of), tables
    )
    measure_columns = ("quantity", "total_amount", "cost_amount", "profit_amount")
    return conformed.select(
        "ingest_seq", "transaction_id", *sales_rules.DIMENSION_KEYS, *measure_columns
    )


def sales_validation(spark: SparkSession, location: str) -> DataFrame:
    """Validate every staged sale, returning its profit if valid or its rejection reason otherwise."""
    warehouse = create_sandbox(spark, location)
    warehouse.run(sales.screen_sales, warehouse.read(t.STG_SALES))
    validated = union_by_name(
        warehouse.tables().read_all(t.VALID_SALES, t.INVALID_SALES)
    )
    return validated.selectExpr(
        "ingest_seq",
        "transaction_id",
        "reason IS NULL AS valid",
        "reason",
        "profit_amount",
    )


def surrogate_keys(spark: SparkSession, location: str) -> DataFrame:
    """Assign consecutive surrogate keys above the current maximum to new staged transactions, in ingestion order."""
    tables = open_tables(spark, location)
    staged, facts = tables.read_all(t.STG_SALES, t.FACT_SALES)
    return sales_rules.assign_surrogate_keys(
        staged, facts, tables.last_key(t.FACT_SALES)
    )


def sales_upsert(
    spark: SparkSession, location: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Upsert all staged sales into the fact table and return the net change per transaction."""
    warehouse = create_sandbox(spark, location)
    warehouse.run(sales.load_sales, warehouse.read(t.STG_SALES), run)
    return warehouse.read(t.SALES_CHANGES).selectExpr(
        "transaction_id",
        "action",
        "date_key",
        "old_quantity",
        "quantity AS new_quantity",
        "old_total",
        "total_amount AS new_total",
        "staged_rows",
    )


def sales_load(
    spark: SparkSession,
    location: str,
    start: date = DEFAULT_LOAD_START,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Return the sales facts after loading staged sales with order dates from ``start`` to the run date."""
    warehouse = create_sandbox(spark, location)
    warehouse.run(sales.load_sales, warehouse.read(t.STG_SALES), run, start, run.today)
    return _move_columns_first(
        warehouse.read(t.FACT_SALES).drop("shipping_method", "created_at"),
        "transaction_id",
    )


def sales_load_recompute_profit(
    spark: SparkSession,
    location: str,
    start: date = DEFAULT_LOAD_START,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Return the sales facts after a load that also recomputes cost and profit for corrected rows."""
    warehouse = create_sandbox(spark, location)
    warehouse.run(
        sales.load_sales,
        warehouse.read(t.STG_SALES),
        run,
        start,
        run.today,
        recompute_profit=True,
    )
    return _move_columns_first(
        warehouse.read(t.FACT_SALES).drop("shipping_method", "created_at"),
        "transaction_id",
    )


def sales_load_strict(
    spark: SparkSession, location: str, months: int = 3, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Run an all-or-nothing load for each recent month and return the status and table totals after each run."""
    warehouse = create_sandbox(spark, location)
    return union_by_name(
        [
            _run_strict_load(warehouse, start, run)
            for start in _recent_month_starts(run.today, months)
        ]
    )


def etl_run_log(
    spark: SparkSession, location: str, months: int = 2, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the run log after running a month-end sales load for each recent month."""
    warehouse = create_sandbox(spark, location)
    for start in _recent_month_starts(run.today, months):
        end = month_end(start)
        month_end_run = replace(run, now=run.now.replace(end.year, end.month, end.day))
        warehouse.run(
            sales.load_sales, warehouse.read(t.STG_SALES), month_end_run, start, end
        )
    return warehouse.read(t.ETL_LOG).drop("end_time")


def sales_profit_restatement(spark: SparkSession, location: str) -> DataFrame:
    """Restate stale cost and profit, and return each stale row with its old and new values."""
    warehouse = create_sandbox(spark, location)
    warehouse.run(sales.restate_profit)
    return warehouse.read(t.SALES_RESTATEMENTS)


def daily_sales_aggregate(spark: SparkSession, location: str) -> DataFrame:
    """Return the daily sales aggregate after a full backfill."""
    warehouse = create_sandbox(spark, location)
    warehouse.run(aggregates.backfill)
    return warehouse.read(t.AGG_DAILY_SALES)


def inventory_snapshot(
    spark: SparkSession, location: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the inventory snapshots after loading the staged inventory counts."""
    warehouse = create_sandbox(spark, location)
    warehouse.run(load_inventory, warehouse.read(t.STG_INVENTORY), run)
    return _move_columns_first(
        warehouse.read(t.FACT_INVENTORY).drop("created_at"), *SNAPSHOT_GRAIN
    )


def web_events_conform(
    spark: SparkSession, location: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the web event facts after loading the raw clickstream."""
    warehouse = create_sandbox(spark, location)
    warehouse.run(web_events.load_events, warehouse.read(t.STG_WEB_EVENTS), run)
    return _move_columns_first(
        warehouse.read(t.FACT_WEB_EVENTS).drop("created_at"), "event_id"
    )


def product_discontinue(
    spark: SparkSession, location: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the product dimension after applying the staged updates, with changed rows flagged."""
    warehouse = create_sandbox(spark, location)
    before = warehouse.read(t.DIM_PRODUCT)
    warehouse.run(update_products, warehouse.read(t.STG_PRODUCT_UPDATES), run)
    products = _flag_changed(
        before, warehouse.read(t.DIM_PRODUCT), "product_key", UPDATED_COLUMNS
    )
    return products.select("product_key", "product_id", *UPDATED_COLUMNS, "changed")


def dimension_members_load(
    spark: SparkSession, location: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return all products and locations after inserting the new members with surrogate keys and defaults."""
    warehouse = create_sandbox(spark, location)
    warehouse.run(add_members, t.DIM_PRODUCT, warehouse.read(t.STG_NEW_PRODUCTS), run)
    warehouse.run(add_members, t.DIM_LOCATION, warehouse.read(t.STG_NEW_LOCATIONS), run)
    products, locations = (
        warehouse.read(table).withColumn("table_name", F.lit(table.name))
        for table in (t.DIM_PRODUCT, t.DIM_LOCATION)
    )
    return union_by_name([products, locations]).selectExpr(
        "table_name",
        "coalesce(product_id, location_id) AS member_id",
        "coalesce(product_key, location_key) AS member_key",
        "coalesce(name, location_name) AS name",
        "coalesce(category, location_type) AS kind",
        *("sku", "unit_cost", "unit_price", "latitude", "longitude"),
        "coalesce(discontinue_date, closed_date) AS end_date",
        *("is_active", "created_at", "updated_at"),
    )


def customer_change_detect(spark: SparkSession, location: str) -> DataFrame:
    """Return the attributes that differ from the current version for each staged customer change."""
    return customer_history.detect_changes(
        *read_tables(spark, location, t.STG_CUSTOMER_CHANGES, t.DIM_CUSTOMER)
    )


def customer_scd2(
    spark: SparkSession, location: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return all customer versions after applying the staged changes as SCD Type 2 history."""
    warehouse = _build_warehouse_with_customer_changes(
        spark, location, run, customer_history.DEFAULT_RULES
    )
    return _read_customer_versions(warehouse)


def customer_scd2_carry_forward(
    spark: SparkSession, location: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return all customer versions after applying the staged changes with the lossless SCD Type 2 rules."""
    warehouse = _build_warehouse_with_customer_changes(
        spark, location, run, customer_history.LOSSLESS_RULES
    )
    return _read_customer_versions(warehouse)


def customer_change_status(
    spark: SparkSession, location: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the outcome of each staged customer change: new version, unchanged or skipped."""
    warehouse = _build_warehouse_with_customer_changes(
        spark, location, run, customer_history.DEFAULT_RULES
    )
    return warehouse.read(t.CUSTOMER_CHANGE_LOG).drop("created_at")


def customer_ltv_refresh(
    spark: SparkSession, location: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return all customer versions after recomputing lifetime values, with changed rows flagged."""
    warehouse = create_sandbox(spark, location)
    before = warehouse.read(t.DIM_CUSTOMER)
    warehouse.run(customers.refresh_lifetime_values, run)
    versions = _flag_changed(
        before, warehouse.read(t.DIM_CUSTOMER), "customer_key", ["lifetime_value"]
    )
    return versions.select(
        "customer_key",
        "customer_id",
        "is_current",
        "lifetime_value",
        "changed",
        "updated_at",
    )


def defaults_and_timestamps(
    spark: SparkSession, location: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the new customers from the staged changes, inserted an hour before the run and updated during it."""
    warehouse = create_sandbox(spark, location)
    last_key = warehouse.tables().last_key(t.DIM_CUSTOMER)
    insert_run = replace(run, now=run.now - timedelta(hours=1))
    warehouse.run(
        customers.register_customers,
        warehouse.read(t.STG_CUSTOMER_CHANGES),
        insert_run,
        updated=run,
    )
    defaulted_columns = (
        "lifetime_value",
        "is_current",
        "version",
        "effective_date",
        "created_at",
        "updated_at",
    )
    registered = warehouse.read(t.DIM_CUSTOMER).where(F.col("customer_key") > last_key)
    return registered.select(
        "customer_id", *customers.TRACKED_COLUMNS, *defaulted_columns
    )


def customer_insert_audit(
    spark: SparkSession, location: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the audit records for a single bulk load of the existing customer rows."""
    warehouse = create_sandbox(spark, location)
    last_id = warehouse.tables().last_key(t.AUDIT_LOG)
    warehouse.run(audit.audit_bulk_load, run)
    value_columns = (f"new_{name}" for name in audit.AUDITED_COLUMNS)
    return _read_audit_records_after(warehouse, last_id).selectExpr(
        *_AUDIT_LEADING_COLUMNS,
        "old_values",
        "new_values",
        *value_columns,
        "user_name",
        "timestamp AS logged_at",
    )


def customer_update_audit(
    spark: SparkSession, location: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the audit records from applying the staged changes in place to current customer rows."""
    warehouse = create_sandbox(spark, location)
    last_id = warehouse.tables().last_key(t.AUDIT_LOG)
    warehouse.run(
        customers.correct_customers, warehouse.read(t.STG_CUSTOMER_CHANGES), run
    )
    value_columns = (
        f"{prefix}_{name}"
        for prefix in ("old", "new")
        for name in audit.AUDITED_COLUMNS
    )
    return _read_audit_records_after(warehouse, last_id).select(
        "ingest_seq",
        *_AUDIT_LEADING_COLUMNS,
        "user_name",
        "old_values",
        "new_values",
        *value_columns,
    )


def audit_last_change(
    spark: SparkSession, location: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the last user to modify each customer, after a bulk load followed by a refresh as the session user."""
    warehouse = create_sandbox(spark, location)
    warehouse.run(compact, [t.DIM_CUSTOMER])
    warehouse.run(
        audit.audit_bulk_load, Run(run.now - timedelta(hours=1), "bulk_loader")
    )
    warehouse.run(customers.refresh_lifetime_values, Run(run.now))
    changes = audit.summarize_latest_changes(warehouse.read(t.AUDIT_LOG))
    return changes.withColumn("by_session_user", F.col("last_user") == F.current_user())


def _move_columns_first(rows: DataFrame, *first: str) -> DataFrame:
    return rows.select(*first, *(name for name in rows.columns if name not in first))


def _range_name(column: str, ranges: Mapping[str, int | None]) -> Column:
    rules = {
        name: F.lit(True) if bound is None else F.col(column) < bound
        for name, bound in ranges.items()
    }
    return first_matching_rule(rules).alias("range_name")


def _flag_changed(
    before: DataFrame, after: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    joined = after.join(before.select(key, F.struct(*columns).alias("before")), key)
    return joined.withColumn("changed", F.struct(*columns) != F.col("before"))


def _recent_month_starts(today: date, months: int) -> list[date]:
    return [
        shift_months(today.replace(day=1), -offset)
        for offset in reversed(range(months))
    ]


def _run_strict_load(warehouse: Warehouse, start: date, run: Run) -> DataFrame:
    end = month_end(start)
    staged = warehouse.read(t.STG_SALES)
    try:
        status, counts = SUCCESS, warehouse.run(
            sales.load_sales, staged, run, start, end, strict=True
        )
    except sales.LoadRejectedError:
        status, counts = "FAILED", {}
    return union_by_name(warehouse.tables().read_all(t.FACT_SALES, t.ETL_LOG)).agg(
        F.lit(start).alias("start_date"),
        F.lit(end).alias("end_date"),
        F.lit(status).alias("status"),
        F.lit(counts.get("rows_loaded")).cast("bigint").alias("rows_loaded"),
        F.count("total_amount").alias("fact_rows"),
        F.sum("total_amount").alias("fact_revenue"),
        F.count("process_name").alias("log_rows"),
    )


def _build_warehouse_with_customer_changes(
    spark: SparkSession, location: str, run: Run, rules: customer_history.Scd2Rules
) -> Warehouse:
    warehouse = create_sandbox(spark, location)
    warehouse.run(
        customer_history.apply_customer_changes,
        warehouse.read(t.STG_CUSTOMER_CHANGES),
        run,
        rules,
    )
    return warehouse


def _read_customer_versions(warehouse: Warehouse) -> DataFrame:
    versions = warehouse.read(t.DIM_CUSTOMER).drop("created_at", "updated_at")
    return _move_columns_first(versions, "customer_key", "customer_id", "version")


def _read_audit_records_after(warehouse: Warehouse, last_id: int) -> DataFrame:
    return audit.unpack_audit_values(
        warehouse.read(t.AUDIT_LOG).where(F.col("audit_id") > last_id)
    )
