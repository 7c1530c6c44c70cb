"""Named queries that run the data quality checks on the tables at a given location."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.quality import consistency, feeds, keys
from starmart.run import DEFAULT_DAY
from starmart.schemas import DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT, FACT_SALES, STG_SALES
from starmart.sources.warehouse import open_tables, read_tables, create_sandbox


def not_null_check(spark: SparkSession, location: str) -> DataFrame:
    """Count the nulls in every required feed column."""
    return feeds.check_required(open_tables(spark, location))


def column_domain_check(spark: SparkSession, location: str) -> DataFrame:
    """Find feed values that violate column constraints: over-length strings, numeric overflow and invalid JSON."""
    return feeds.check_domains(open_tables(spark, location))


def sales_unmatched_lines(spark: SparkSession, location: str) -> DataFrame:
    """Find staged sales that a load drops because a date, customer, product or location lookup fails."""
    tables = open_tables(spark, location)
    return feeds.find_unmatched_lines(tables.read(STG_SALES), tables)


def unique_key_check(spark: SparkSession, location: str) -> DataFrame:
    """Find duplicate natural and composite keys in the feeds and warehouse tables."""
    return keys.check_unique_keys(open_tables(spark, location))


def foreign_key_check(spark: SparkSession, location: str) -> DataFrame:
    """Count the orphan rows and values for each foreign key of the facts."""
    warehouse = create_sandbox(spark, location)
    warehouse.run(keys.record_orphans, warehouse.tables())
    return keys.summarize_orphans(warehouse.tables())


def customer_history_check(spark: SparkSession, location: str) -> DataFrame:
    """Find customers whose version history has gaps or overlaps, or does not have exactly one current row."""
    return consistency.find_history_issues(*read_tables(spark, location, DIM_CUSTOMER))


def product_catalog_check(
    spark: SparkSession, location: str, as_of: date = DEFAULT_DAY
) -> DataFrame:
    """Find products active past their discontinue date, priced below cost, or with missing or invalid attributes."""
    return consistency.find_catalog_issues(
        *read_tables(spark, location, DIM_PRODUCT), as_of
    )


def sales_load_lag(spark: SparkSession, location: str) -> DataFrame:
    """Return the load lag per sales month and the revenue that arrived after month end."""
    return consistency.compute_load_lag(
        *read_tables(spark, location, FACT_SALES, DIM_DATE)
    )


def revenue_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile each month's revenue across the customer, product and monthly reports."""
    tables = read_tables(
        spark, location, FACT_SALES, DIM_DATE, DIM_CUSTOMER, DIM_PRODUCT
    )
    return consistency.reconcile_revenue(*tables)
