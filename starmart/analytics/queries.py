"""Named analytics queries over the tables at a storage location."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.analytics import (
    estimates,
    products,
    sales,
    spend,
    staff,
    stock,
    versions,
    web,
)
from starmart.functions.json import json_contains, json_length, with_json_fields
from starmart.loads.web_events import deduplicate_events
from starmart.operators.search import SearchQuery, search
from starmart.run import DEFAULT_DAY
from starmart.schemas import (
    AGG_DAILY_BUYERS,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_LOCATION,
    DIM_PRODUCT,
    EMPLOYEES,
    FACT_INVENTORY,
    FACT_SALES,
    STG_WEB_EVENTS,
)
from starmart.sources.warehouse import open_tables, read_tables, create_sandbox

SEARCHED_COLUMNS = ("name", "description")
SAVED_SEARCHES = {
    1: SearchQuery(any_of=["smartphone", "5G"], min_length=2),
    2: SearchQuery(all_of=["smartphone", "5G"], none_of=["refurbished"], min_length=2),
    3: SearchQuery(
        all_of=["wireless"],
        any_of=["cafe", "travel", "speaker"],
        none_of=["smartphone", "router"],
        min_length=2,
    ),
}


# Customers


def customer_running_total(spark: SparkSession, location: str) -> DataFrame:
    """Return each sales line with its customer's cumulative spend through that day."""
    return spend.compute_running_totals(
        *read_tables(spark, location, FACT_SALES, DIM_CUSTOMER, DIM_DATE)
    )


def customer_purchase_rank(spark: SparkSession, location: str) -> DataFrame:
    """Rank each customer's sales lines by descending amount."""
    return spend.rank_purchases(
        *read_tables(spark, location, FACT_SALES, DIM_CUSTOMER, DIM_DATE)
    )


def customer_tier_milestones(spark: SparkSession, location: str) -> DataFrame:
    """Return the date on which each customer's cumulative spend first reached each discount tier."""
    return spend.find_tier_milestones(
        *read_tables(spark, location, FACT_SALES, DIM_CUSTOMER, DIM_DATE)
    )


def customer_tier_migration(spark: SparkSession, location: str) -> DataFrame:
    """Count current customers by old and new tier if lifetime values were recomputed."""
    return spend.compute_tier_migration(
        *read_tables(spark, location, DIM_CUSTOMER, FACT_SALES)
    )


def customer_rfm_scores(
    spark: SparkSession, location: str, as_of: date = DEFAULT_DAY
) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value from 1 to 5 relative to other buyers."""
    return spend.compute_rfm_scores(
        *read_tables(spark, location, FACT_SALES, DIM_CUSTOMER, DIM_DATE), as_of
    )


def customer_cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first-purchase month."""
    return spend.compute_cohort_retention(
        *read_tables(spark, location, FACT_SALES, DIM_CUSTOMER, DIM_DATE)
    )


def customer_profile_all_versions(spark: SparkSession, location: str) -> DataFrame:
    """Build one profile per customer, including spend and attributes from historical versions."""
    return versions.build_customer_profiles(
        *read_tables(spark, location, DIM_CUSTOMER, FACT_SALES)
    )


def customer_segments_by_month(
    spark: SparkSession, location: str, as_of: date = DEFAULT_DAY
) -> DataFrame:
    """Count customers per segment using the versions in effect at each month end."""
    return versions.count_segments_by_month(
        *read_tables(spark, location, DIM_CUSTOMER, DIM_DATE), as_of
    )


def customer_identity_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Cluster customer ids that belong to the same person, linked by shared emails or phone numbers."""
    return versions.find_identity_clusters(*read_tables(spark, location, DIM_CUSTOMER))


def sales_version_at_order_date(spark: SparkSession, location: str) -> DataFrame:
    """Return each sale with the customer version in effect on its order date."""
    return versions.get_version_at_order_date(
        *read_tables(spark, location, FACT_SALES, DIM_CUSTOMER, DIM_DATE)
    )


# Sales and products


def order_summary(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate sales lines to one row per order."""
    return sales.orders(*read_tables(spark, location, FACT_SALES, DIM_DATE))


def fiscal_sales_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Roll up sales by fiscal year, fiscal quarter and category, with subtotals and a grand total."""
    return sales.build_fiscal_rollup(
        *read_tables(spark, location, FACT_SALES, DIM_DATE, DIM_PRODUCT)
    )


def location_performance(spark: SparkSession, location: str) -> DataFrame:
    """Return orders, buyers, revenue and profit for each store and warehouse, ranked within its region."""
    return sales.compute_location_performance(
        *read_tables(spark, location, DIM_LOCATION, FACT_SALES)
    )


def category_monthly_growth(spark: SparkSession, location: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth per category."""
    return sales.compute_category_growth(
        *read_tables(spark, location, FACT_SALES, DIM_DATE, DIM_PRODUCT)
    )


def top_products_per_category(
    spark: SparkSession, location: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` products by revenue in each category and calendar quarter."""
    return products.get_top_products_per_category(
        *read_tables(spark, location, FACT_SALES, DIM_DATE, DIM_PRODUCT), count
    )


def product_abc_classes(spark: SparkSession, location: str) -> DataFrame:
    """Classify every product as A, B or C by cumulative revenue share."""
    return products.assign_abc_classes(
        *read_tables(spark, location, DIM_PRODUCT, FACT_SALES)
    )


def product_tag_sales(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate sales by product metadata tag."""
    return products.aggregate_sales_by_tag(
        *read_tables(spark, location, DIM_PRODUCT, FACT_SALES)
    )


def basket_product_pairs(
    spark: SparkSession, location: str, min_orders: int = 3
) -> DataFrame:
    """Return pairs of products bought in the same orders, with their support and lift."""
    return products.find_basket_pairs(
        *read_tables(spark, location, FACT_SALES), min_orders
    )


# Product metadata and text search


def product_json_extract(spark: SparkSession, location: str) -> DataFrame:
    """Extract the tags from each product's metadata as a compact JSON string."""
    catalog = _with_metadata(spark, location, "tags")
    return catalog.select("product_key", "product_id", "tags")


def product_json_length(spark: SparkSession, location: str) -> DataFrame:
    """Count the features in each product's metadata."""
    catalog = _with_metadata(spark, location, "features")
    return catalog.select(
        "product_key", "product_id", json_length("features").alias("feature_count")
    )


def product_json_contains(
    spark: SparkSession, location: str, tier: str = "premium"
) -> DataFrame:
    """Return products whose metadata matches ``tier``, with their tags and feature count."""
    catalog = _with_metadata(spark, location, "tier", "tags", "features")
    return catalog.where(json_contains("tier", tier)).select(
        "product_key",
        "product_id",
        "tags",
        json_length("features").alias("feature_count"),
    )


def product_text_search(
    spark: SparkSession,
    location: str,
    terms: Sequence[str] = ("smartphone", "5G"),
    min_length: int = 3,
    stop_words: Collection[str] = (),
) -> DataFrame:
    """Return products whose name or description contains any of the terms as a whole word."""
    query = SearchQuery(any_of=terms, min_length=min_length, stop_words=stop_words)
    matches = search(
        *read_tables(spark, location, DIM_PRODUCT), SEARCHED_COLUMNS, {1: query}
    )
    return matches.select("product_key", "product_id", *SEARCHED_COLUMNS)


def product_boolean_search(
    spark: SparkSession,
    location: str,
    searches: Mapping[int, SearchQuery] = SAVED_SEARCHES,
) -> DataFrame:
    """Run multiple boolean (AND, OR, NOT) product searches in a single scan."""
    matches = search(
        *read_tables(spark, location, DIM_PRODUCT), SEARCHED_COLUMNS, searches
    )
    return matches.select("search_id", "product_key", "name", "hits")


# Inventory


def inventory_movements(spark: SparkSession, location: str) -> DataFrame:
    """Compute stock movements between consecutive snapshots of each product at each location."""
    return stock.compute_movements(
        *read_tables(spark, location, FACT_INVENTORY, DIM_DATE)
    )


def inventory_stockout_spells(spark: SparkSession, location: str) -> DataFrame:
    """Return continuous stockout periods per product and location, with their restock dates."""
    return stock.find_stockout_periods(
        *read_tables(spark, location, FACT_INVENTORY, DIM_DATE)
    )


def inventory_month_end_value(spark: SparkSession, location: str) -> DataFrame:
    """Compute closing inventory value per location and month."""
    return stock.compute_month_end_value(
        *read_tables(spark, location, FACT_INVENTORY, DIM_DATE, DIM_LOCATION)
    )


def inventory_days_of_cover(
    spark: SparkSession, location: str, as_of: date = DEFAULT_DAY, days: int = 90
) -> DataFrame:
    """Compute each product's days of cover at its recent sales rate, and the quantity to reorder."""
    tables = open_tables(spark, location)
    snapshots = tables.read_period(FACT_INVENTORY, as_of, as_of)
    lines = tables.read_period(FACT_SALES, stock.cover_period_start(as_of, days), as_of)
    return stock.compute_days_of_cover(
        snapshots, lines, *tables.read_all(DIM_PRODUCT, DIM_DATE), as_of, days
    )


def inventory_turnover(
    spark: SparkSession, location: str, as_of: date = DEFAULT_DAY, months: int = 12
) -> DataFrame:
    """Compute each product's inventory turnover and gross margin return on inventory over the last ``months``."""
    tables = open_tables(spark, location)
    start = stock.turnover_period_start(as_of, months)
    snapshots, lines = (
        tables.read_period(fact_table, start, as_of)
        for fact_table in (FACT_INVENTORY, FACT_SALES)
    )
    return stock.compute_turnover(
        snapshots, lines, *tables.read_all(DIM_PRODUCT, DIM_DATE), as_of, months
    )


# Clickstream


def web_session_summary(spark: SparkSession, location: str) -> DataFrame:
    """Summarize each clickstream session's time range, visitor, pages and outcome."""
    return web.summarize_sessions(_events(spark, location))


def web_conversion_funnel(spark: SparkSession, location: str) -> DataFrame:
    """Count sessions per device type at each funnel stage: page view, cart, checkout and purchase."""
    return web.compute_conversion_funnel(_events(spark, location))


def web_page_engagement(spark: SparkSession, location: str) -> DataFrame:
    """Compute views, sessions, time spent and scroll depth per page."""
    return web.compute_page_engagement(_events(spark, location))


def web_campaign_attribution(
    spark: SparkSession, location: str, days: int = 14
) -> DataFrame:
    """Credit web orders and their revenue to campaigns using last-touch attribution."""
    lines = open_tables(spark, location).read(FACT_SALES)
    return web.attribute_orders_to_campaigns(
        _events(spark, location), lines, timedelta(days=days)
    )


def web_abandoned_carts(
    spark: SparkSession, location: str, as_of: date = DEFAULT_DAY, days: int = 7
) -> DataFrame:
    """Return products that known customers added to a web cart but did not buy, online or in store, within ``days``."""
    tables = read_tables(
        spark, location, FACT_SALES, DIM_CUSTOMER, DIM_PRODUCT, DIM_DATE
    )
    return web.find_abandoned_carts(_events(spark, location), *tables, as_of, days)


# Employee hierarchy


def hierarchy_levels(spark: SparkSession, location: str) -> DataFrame:
    """Return the hierarchy level of each employee reachable from a root."""
    return staff.compute_hierarchy_levels(*read_tables(spark, location, EMPLOYEES))


def hierarchy_headcount(spark: SparkSession, location: str) -> DataFrame:
    """Count each employee's direct and total reports."""
    return staff.compute_headcounts(*read_tables(spark, location, EMPLOYEES))


def hierarchy_unreachable(spark: SparkSession, location: str) -> DataFrame:
    """Return employees unreachable from any root because of a missing manager or a cycle."""
    return staff.find_unreachable_employees(*read_tables(spark, location, EMPLOYEES))


# Approximate aggregations


def approx_unique_customers(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct buyers per month, quarter and year from stored daily sketches."""
    warehouse = create_sandbox(spark, location)
    warehouse.run(estimates.summarize_buyers)
    return estimates.estimate_buyers_per_period(warehouse.read(AGG_DAILY_BUYERS))


def approx_line_value_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of line value per month and category."""
    return estimates.estimate_line_value_quantiles(
        *read_tables(spark, location, FACT_SALES, DIM_DATE, DIM_PRODUCT)
    )


def approx_frequent_pages(
    spark: SparkSession, location: str, share: float = 0.002, tolerance: float = 0.0005
) -> DataFrame:
    """Return the most requested pages in the raw clickstream, with approximate hit counts."""
    return estimates.find_frequent_pages(
        *read_tables(spark, location, STG_WEB_EVENTS), share, tolerance
    )


def _with_metadata(spark: SparkSession, location: str, *members: str) -> DataFrame:
    return with_json_fields(
        open_tables(spark, location).read(DIM_PRODUCT), "metadata", *members
    )


def _events(spark: SparkSession, location: str) -> DataFrame:
    return deduplicate_events(open_tables(spark, location).read(STG_WEB_EVENTS))
