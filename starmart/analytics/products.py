"""Product analytics: top sellers, ABC classification, sales by tag and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.json import json_strings, with_json_fields
from starmart.functions.logic import first_matching_rule
from starmart.functions.measures import zero_if_null, ratio, total
from starmart.functions.text import match_key
from starmart.operators.dedupe import top_per_key
from starmart.operators.ordered import with_running_aggregates
from starmart.operators.pairs import frequent_pairs
from starmart.operators.stack import union_by_name
from starmart.operators.star import join_date_dimension
from starmart.sources import scratch

# A product gets the first class whose threshold exceeds the revenue percentage of all higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95}
DEFAULT_ABC_CLASS = "C"


def get_top_products_per_category(
    sales: DataFrame, dates: DataFrame, products: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` products by revenue in each calendar quarter and category."""
    quarterly_sales = (
        join_date_dimension(sales, dates, "year", "quarter")
        .groupBy("product_key", "year", "quarter")
        .agg(F.sum("total_amount").alias("revenue"), F.sum("quantity").alias("units"))
        .join(products, "product_key")
    )
    group_keys = ["year", "quarter", "category"]
    top_products = top_per_key(
        quarterly_sales, group_keys, [F.desc("revenue"), "product_key"], top_n
    )
    return top_products.select(
        *group_keys, "position", "product_id", "revenue", "units"
    )


def assign_abc_classes(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Assign ABC classes by cumulative revenue share. Products without positive revenue get class C and no rank."""
    revenue = F.col("revenue")
    catalog = scratch.save(
        _with_sales(products, sales).select(
            "product_key", "product_id", zero_if_null(revenue).alias("revenue")
        ),
        earned=total("revenue", revenue > 0),
    )
    total_revenue = F.lit(catalog.figures["earned"])
    ranked = with_running_aggregates(
        catalog.rows.where(revenue > 0),
        [],
        [-revenue, "product_key"],
        sums={"products_ahead": F.lit(1), "revenue_ahead": revenue},
        at_most=catalog.count,
        reread_by="product_key",
    )
    preceding_revenue = F.col("revenue_ahead")
    class_rules = {
        name: preceding_revenue * 100 < total_revenue * percent
        for name, percent in ABC_THRESHOLDS.items()
    }
    return union_by_name([ranked, catalog.rows.where(revenue <= 0)]).select(
        "product_id",
        "revenue",
        (F.col("products_ahead") + 1).alias("position"),
        ratio(preceding_revenue + revenue, total_revenue).alias("cumulative_share"),
        F.coalesce(first_matching_rule(class_rules), F.lit(DEFAULT_ABC_CLASS)).alias(
            "abc_class"
        ),
    )


def aggregate_sales_by_tag(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Aggregate product counts, units and revenue by product metadata tag."""
    tagged = with_json_fields(products, "metadata", "tags").select(
        "product_key", F.array_distinct(json_strings("tags")).alias("tags")
    )
    return (
        _with_sales(tagged, sales)
        .withColumn("tag", F.explode("tags"))
        .groupBy("tag")
        .agg(
            F.count("*").alias("products"),
            F.count("units").alias("sold_products"),
            total("units").alias("units"),
            total("revenue").cast("decimal(22,2)").alias("revenue"),
        )
    )


def find_basket_pairs(sales: DataFrame, min_orders: int) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with their lift."""
    basket_items = sales.where("order_number IS NOT NULL").select(
        match_key("order_number").alias("basket"), F.col("product_key").alias("item")
    )
    return frequent_pairs(basket_items, min_orders).selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "shared AS pair_orders",
        "baskets_a AS orders_a",
        "baskets_b AS orders_b",
        "double(shared) * all_baskets / (double(baskets_a) * baskets_b) AS lift",
    )


def _with_sales(products: DataFrame, sales: DataFrame) -> DataFrame:
    totals = sales.groupBy("product_key").agg(
        F.sum("quantity").alias("units"), F.sum("total_amount").alias("revenue")
    )
    return products.join(totals, "product_key", "left")
