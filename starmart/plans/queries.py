"""Named queries for the pipelines. Like the load queries, they run against a sandbox warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.labels import discount_tier
from starmart.functions.measures import zero_if_null
from starmart.loads.install import install_trial
from starmart.loads.sales import load_sales
from starmart.operators.stack import union_by_name
from starmart.plans.runs import close_day, refresh_all
from starmart.reports import views
from starmart.run import DEFAULT_LOAD_START, DEFAULT_RUN, Run
from starmart.schemas import AGG_DAILY_SALES, DIM_CUSTOMER, STG_SALES
from starmart.sources import scratch
from starmart.sources.warehouse import open_tables, create_sandbox

# A table's control total is the sum of the first of these columns present in its schema.
_MONEY_COLUMNS = (
    "total_amount",
    "total_revenue",
    "total_spent",
    "inventory_value",
    "lifetime_value",
)

_VISIBLE_STATE_SQL = """
    SELECT {loads} AS loads_done,
           (SELECT count(*) FROM fact_sales) AS fact_rows,
           (SELECT cast(sum(total_revenue) AS decimal(32,2)) FROM vw_monthly_sales_trend) AS view_revenue,
           count_if(trend = 'GROWING') AS growing_customers
    FROM (SELECT fn_sales_trend(customer_key, 3) AS trend FROM dim_customer WHERE is_current)
"""


def nightly_sales_close(
    spark: SparkSession,
    location: str,
    start: date = DEFAULT_LOAD_START,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Run the nightly close and return each current customer's lifetime value, tier and daily aggregate totals."""
    warehouse = create_sandbox(spark, location)
    close_day(warehouse, warehouse.read(STG_SALES), run, start)
    customers, daily_sales = warehouse.tables().read_all(DIM_CUSTOMER, AGG_DAILY_SALES)
    totals = daily_sales.groupBy("customer_key").agg(
        F.count("*").alias("rows"), F.sum("total_revenue").alias("revenue")
    )
    current_customers = customers.where("is_current")
    return current_customers.join(totals, "customer_key", "left").select(
        "customer_key",
        "customer_id",
        "lifetime_value",
        discount_tier("lifetime_value").alias("tier"),
        zero_if_null("rows").alias("aggregate_rows"),
        zero_if_null("revenue").cast("decimal(22,2)").alias("aggregate_revenue"),
    )


def warehouse_full_refresh(
    spark: SparkSession, location: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Run a full refresh and return the row count and control total of every table written."""
    warehouse = create_sandbox(spark, location)
    before = warehouse.tables()
    refresh_all(warehouse, before, run)
    after = warehouse.tables()
    written = sorted(
        name
        for name, entry in after.storage.items()
        if not entry.source and entry != before.storage.get(name)
    )
    return union_by_name(
        _control_total(name, after.read_by_name(name)) for name in written
    )


def sql_names_follow_loads(
    spark: SparkSession, location: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the state visible in SQL before any load, after loading prior months' sales, and after the rest."""
    source_tables = open_tables(spark, location)
    warehouse = install_trial(spark, source_tables)
    views.register_all(warehouse.tables(), run.today)
    is_before_month_start = (F.col("order_date") < run.today.replace(day=1)).eqNullSafe(
        True
    )
    snapshots = [scratch.save(spark.sql(_VISIBLE_STATE_SQL, loads=0)).rows]
    for batch_filter in (is_before_month_start, ~is_before_month_start):
        warehouse.run(
            load_sales, source_tables.read(STG_SALES).where(batch_filter), run
        )
        snapshots.append(
            scratch.save(spark.sql(_VISIBLE_STATE_SQL, loads=len(snapshots))).rows
        )
    return union_by_name(snapshots)


def _control_total(name: str, rows: DataFrame) -> DataFrame:
    amount_column = next(
        (column for column in _MONEY_COLUMNS if column in rows.columns), "NULL"
    )
    return rows.selectExpr(
        f"'{name}' AS table_name",
        "count(*) AS row_count",
        f"cast(sum({amount_column}) AS decimal(32,2)) AS amount",
    )
