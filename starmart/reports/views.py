"""SQL views and functions that expose the reports and business rules.

Views and functions registered on a warehouse are refreshed after the jobs this application runs on it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import month_number
from starmart.functions.json import register_json_functions
from starmart.functions.labels import tier_sql, trend_sql
from starmart.operators.star import join_date_dimension
from starmart.reports import customers, sales, stock
from starmart.schemas import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_LOCATION,
    DIM_PRODUCT,
    FACT_INVENTORY,
    FACT_SALES,
    STAR_SCHEMA,
)
from starmart.sources import catalog
from starmart.sources.files import HadoopDirectory
from starmart.sources.tables import Tables

# The amount column summed for each view's control total.
CONTROL_COLUMNS = {
    "vw_customer_sales_summary": "total_revenue",
    "vw_product_performance": "total_revenue",
    "vw_monthly_sales_trend": "total_revenue",
    "vw_inventory_status": "inventory_value",
    "vw_customer_segmentation": "total_spent",
}


def build_standard_reports(tables: Tables, as_of: date) -> dict[str, DataFrame]:
    """Return the five standard reports, keyed by view name."""
    sales_lines, dates, customer_versions, products = tables.read_all(
        FACT_SALES, DIM_DATE, DIM_CUSTOMER, DIM_PRODUCT
    )
    snapshots = tables.read_period(FACT_INVENTORY, as_of, as_of)
    locations = tables.read(DIM_LOCATION)
    return {
        "vw_customer_sales_summary": customers.sales_summary(
            customer_versions, sales_lines, dates, as_of
        ),
        "vw_product_performance": sales.product_performance(products, sales_lines),
        "vw_monthly_sales_trend": sales.monthly_trend(sales_lines, dates),
        "vw_inventory_status": stock.inventory_status(
            snapshots, products, locations, dates, as_of
        ),
        "vw_customer_segmentation": customers.segmentation(
            customer_versions, sales_lines, dates, as_of
        ),
    }


def register_views(tables: Tables, as_of: date) -> None:
    """Create or replace the five report views in the session. The views are not materialized."""
    catalog.register_refresh_callback(tables, _define_views, as_of)


def register_all(tables: Tables, as_of: date) -> None:
    """Register the base tables, report views, business rule functions and JSON functions in the session."""
    catalog.register_refresh_callback(tables, _define_tables)
    register_views(tables, as_of)
    register_functions(tables, as_of)
    register_json_functions(tables.spark)


def compute_control_totals(spark: SparkSession) -> DataFrame:
    """Return the row count and total amount of each registered report view."""
    queries = (
        f"SELECT '{view}' AS view_name, count(*) AS row_count,"
        f" cast(sum({column}) AS decimal(32,2)) AS amount FROM {view}"
        for view, column in CONTROL_COLUMNS.items()
    )
    return spark.sql(" UNION ALL ".join(queries))


def register_functions(tables: Tables, as_of: date) -> None:
    """Define ``fn_get_discount_tier(lifetime_value)`` and ``fn_sales_trend(customer_key, months)``.

    Spark inlines both. Calling the trend on a whole table costs one aggregation of the sales and one
    join, not a lookup per row.
    """
    catalog.register_refresh_callback(tables, _define_spend_view, as_of)

    def build_spend_sql(condition: str) -> str:
        return (
            f"aggregate(filter(history, part -> {condition}), cast(0 AS decimal(32,2)),"
            " (so_far, part) -> cast(so_far + part.spend AS decimal(32,2)))"
        )

    recent_sql = build_spend_sql("part.age <= months")
    previous_sql = build_spend_sql("part.age > months AND part.age <= 2 * months")
    # The subquery must aggregate, or Spark falls back to a nested-loop join once it is too large to broadcast.
    history_sql = "(SELECT collect_list(struct(age, spend)) FROM starmart_spend_by_age WHERE customer_key = customer)"
    definitions = {
        "fn_get_discount_tier(lifetime_value decimal(15,2))": tier_sql(
            "lifetime_value"
        ),
        "starmart_trend(recent decimal(32,2), previous decimal(32,2))": trend_sql(
            "recent", "previous"
        ),
        "starmart_trend_of(history array<struct<age: int, spend: decimal(22,2)>>, months int)": (
            f"starmart_trend(coalesce({recent_sql}, 0), coalesce({previous_sql}, 0))"
        ),
        "fn_sales_trend(customer bigint, months int)": f"starmart_trend_of({history_sql}, months)",
    }
    for signature, body in definitions.items():
        tables.spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS string RETURN {body}"
        )


def _define_tables(tables: Tables) -> None:
    """Register each table as a temp view. Missing sources are skipped, as a directory may not contain every feed."""
    sources = {
        name: storage.source
        for name, storage in tables.storage.items()
        if storage.source
    }
    missing_tables = {
        name
        for name, source in sources.items()
        if not HadoopDirectory(tables.spark, source).has("")
    }
    for name in {
        *tables.storage,
        *(table.name for table in STAR_SCHEMA),
    } - missing_tables:
        tables.read_by_name(name).createOrReplaceTempView(name)


def _define_views(tables: Tables, as_of: date) -> None:
    for name, report in build_standard_reports(tables, as_of).items():
        report.createOrReplaceTempView(name)


def _define_spend_view(tables: Tables, as_of: date) -> None:
    _spend_by_age(
        *tables.read_all(FACT_SALES, DIM_DATE), as_of
    ).createOrReplaceTempView("starmart_spend_by_age")


def _spend_by_age(sales_lines: DataFrame, dates: DataFrame, as_of: date) -> DataFrame:
    """Sum spend by customer version and age, the shortest lookback in months from ``as_of`` that covers the sale.

    Each customer version has at most one row per month in the date dimension.
    """
    as_of_col = F.lit(as_of)
    month_diff = month_number(as_of_col) - month_number("date")
    ages = dates.withColumn(
        "age",
        month_diff + (F.col("date") < F.add_months(as_of_col, -month_diff)).cast("int"),
    )
    return (
        join_date_dimension(sales_lines, ages, "age")
        .groupBy("customer_key", "age")
        .agg(F.sum("total_amount").alias("spend"))
    )
