"""Named queries that run the standard reports on the tables at a given location."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.reports import customers, sales, stock, views
from starmart.run import DEFAULT_DAY
from starmart.schemas import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_LOCATION,
    DIM_PRODUCT,
    FACT_INVENTORY,
    FACT_SALES,
)
from starmart.sources.warehouse import open_tables, read_tables

_CUSTOMERS_BY_TIER_AND_TREND_SQL = """
    SELECT tier, trend, count(*) AS customers, sum(lifetime_value) AS lifetime_value
    FROM (
        SELECT fn_get_discount_tier(lifetime_value) AS tier,
               fn_sales_trend(customer_key, {months}) AS trend,
               lifetime_value
        FROM {customers}
        WHERE is_current
    )
    GROUP BY tier, trend
"""


def monthly_sales_trend(spark: SparkSession, location: str) -> DataFrame:
    """Return transactions, units, revenue, profit, unique customers and mean line value per calendar month."""
    return sales.monthly_trend(*read_tables(spark, location, FACT_SALES, DIM_DATE))


def product_performance(spark: SparkSession, location: str) -> DataFrame:
    """Return units, revenue, profit, mean price, unique customers and margin for each product sold."""
    return sales.product_performance(
        *read_tables(spark, location, DIM_PRODUCT, FACT_SALES)
    )


def customer_sales_summary(
    spark: SparkSession, location: str, as_of: date = DEFAULT_DAY
) -> DataFrame:
    """Return orders, items, revenue, recency and discount tier for each current customer with sales."""
    return customers.sales_summary(
        *read_tables(spark, location, DIM_CUSTOMER, FACT_SALES, DIM_DATE), as_of
    )


def customer_segmentation(
    spark: SparkSession, location: str, as_of: date = DEFAULT_DAY
) -> DataFrame:
    """Return tier, three-month trend, recency, frequency and spend for every current customer."""
    return customers.segmentation(
        *read_tables(spark, location, DIM_CUSTOMER, FACT_SALES, DIM_DATE), as_of
    )


def inventory_status(
    spark: SparkSession, location: str, as_of: date = DEFAULT_DAY
) -> DataFrame:
    """Return the stock status (out of stock, low or in stock) per product and location on ``as_of``."""
    tables = open_tables(spark, location)
    snapshots = tables.read_period(FACT_INVENTORY, as_of, as_of)
    return stock.inventory_status(
        snapshots, *tables.read_all(DIM_PRODUCT, DIM_LOCATION, DIM_DATE), as_of
    )


def discount_tier(spark: SparkSession, location: str) -> DataFrame:
    """Return the discount tier of every customer version."""
    return customers.discount_tiers(*read_tables(spark, location, DIM_CUSTOMER))


def sales_trend(
    spark: SparkSession,
    location: str,
    as_of: date = DEFAULT_DAY,
    periods: Sequence[int] = (1, 3, 6, 12),
) -> DataFrame:
    """Classify each customer version as new, growing, declining or stable for each period length in months."""
    tables = open_tables(spark, location)
    sales_lines = tables.read_period(
        FACT_SALES, first=customers.trend_start_date(as_of, max(periods))
    )
    return customers.trends(
        tables.read(DIM_CUSTOMER), sales_lines, tables.read(DIM_DATE), as_of, periods
    )


def report_views(
    spark: SparkSession, location: str, as_of: date = DEFAULT_DAY
) -> DataFrame:
    """Register the five report views and query each for its row count and control total."""
    views.register_views(open_tables(spark, location), as_of)
    return views.compute_control_totals(spark)


def sql_functions(
    spark: SparkSession, location: str, as_of: date = DEFAULT_DAY, months: int = 6
) -> DataFrame:
    """Register the tier and trend SQL functions and use them to count current customers by tier and trend."""
    tables = open_tables(spark, location)
    views.register_functions(tables, as_of)
    return spark.sql(
        _CUSTOMERS_BY_TIER_AND_TREND_SQL,
        customers=tables.read(DIM_CUSTOMER),
        months=months,
    )
