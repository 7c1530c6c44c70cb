"""Sales aggregations by order, fiscal period, location and category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_number, month_start
from starmart.functions.measures import zero_if_null, order_count, ratio, total
from starmart.functions.text import match_key
from starmart.operators.joins import skew_join
from starmart.operators.stack import union_by_name
from starmart.operators.star import join_date_dimension
from starmart.operators.summary import summarize
from starmart.sources import scratch


def orders(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Return one row per order, taking the raw order number and customer from its first line.

    Profit is null if any line's profit is null. Aggregating a string forces a sort-based aggregation, so
    the order number is resolved separately, and only for lines where it differs from its match key.
    """
    lines = sales.where("order_number IS NOT NULL").withColumn(
        "order_match", match_key("order_number")
    )
    measures = {
        "customer_key": F.min_by("customer_key", "sales_key"),
        "order_date": F.min("date"),
        "line_count": F.count("*"),
        "product_count": F.count_distinct("product_key"),
        "units": F.sum("quantity"),
        "order_value": F.sum("total_amount"),
        "discount": total("discount_amount"),
        "profit": F.when(
            F.count("profit_amount") == F.count("*"), F.sum("profit_amount")
        ),
    }
    first_line = {"first_sales_key": F.min("sales_key")}
    with_dates = join_date_dimension(lines, dates, "date", how="left")
    metrics = summarize(
        with_dates, "order_match", first_line | measures, apart=["product_count"]
    )
    raw_order_numbers = summarize(
        lines.where("order_number != order_match"),
        "order_match",
        {"respelled": F.min(F.struct("sales_key", "order_number"))},
    )
    order_number_expr = (
        "if(respelled.sales_key = first_sales_key, respelled.order_number, order_match)"
    )
    return metrics.join(raw_order_numbers, "order_match", "left").selectExpr(
        "first_sales_key", f"{order_number_expr} AS order_number", *measures
    )


def build_fiscal_rollup(
    sales: DataFrame, dates: DataFrame, products: DataFrame
) -> DataFrame:
    """Roll up sales by fiscal year, quarter and category. ``depth`` is the number of grouping columns in a row.

    Sums are rolled up from the finest grain. Only the order counts, which are non-additive, are
    computed from the sales lines at every level.
    """
    levels = ("fiscal_year", "fiscal_quarter", "category")
    sums = {"units": "quantity", "revenue": "total_amount", "profit": "profit_amount"}
    lines = join_date_dimension(sales, dates, "fiscal_year", "fiscal_quarter")
    lines = skew_join(
        lines, products.select("product_key", "category"), "product_key", "left"
    )

    depth = (len(levels) - F.bit_count(F.grouping_id())).alias("depth")
    base_totals = lines.groupBy(*levels).agg(
        *(F.sum(column).alias(name) for name, column in sums.items())
    )
    totals = base_totals.rollup(*levels).agg(
        depth, *(F.sum(name).alias(name) for name in sums)
    )
    counts = lines.rollup(*levels).agg(depth, order_count().alias("orders"))
    return (
        union_by_name([totals, counts])
        .groupBy("depth", *levels)
        .agg(*(F.max(name).alias(name) for name in (*sums, "orders")))
        .withColumns(
            {name: F.col(name).cast("decimal(22,2)") for name in ("revenue", "profit")}
        )
    )


def compute_location_performance(locations: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute orders, buyers, revenue and profit per location, with its regional revenue rank and share."""
    measures = {
        "orders": order_count(),
        "unique_customers": F.count_distinct("customer_key"),
        "revenue": F.sum("total_amount"),
        "profit": F.sum("profit_amount"),
    }
    metrics = summarize(
        sales, "location_key", measures, apart=["orders", "unique_customers"]
    )
    zero_fill_columns = ("orders", "unique_customers", "revenue")
    region_window = Window.partitionBy("region")
    return (
        locations.join(metrics, "location_key", "left")
        .withColumns({name: zero_if_null(name) for name in zero_fill_columns})
        .select(
            "location_id",
            "location_type",
            "region",
            *zero_fill_columns,
            "profit",
            F.rank()
            .over(region_window.orderBy(F.desc("revenue")))
            .alias("region_rank"),
            ratio(F.col("revenue"), F.sum("revenue").over(region_window)).alias(
                "region_share"
            ),
        )
    )


def compute_category_growth(
    sales: DataFrame, dates: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth per category, zero-filling months without sales."""
    lines = join_date_dimension(
        sales, dates.withColumn("month", month_number("date")), "month"
    )
    product_months = lines.groupBy("product_key", "month").agg(
        F.sum("total_amount").alias("revenue")
    )
    monthly = scratch.save(
        product_months.join(products.select("product_key", "category"), "product_key")
        .groupBy("category", "month")
        .agg(F.sum("revenue").cast("decimal(22,2)").alias("revenue")),
        first=zero_if_null(F.min("month")),
        last=zero_if_null(F.max("month")),
    )
    all_months = F.sequence(
        F.lit(monthly.figures["first"]), F.lit(monthly.figures["last"])
    )
    filled = (
        monthly.rows.groupBy("category")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "revenue"))).alias(
                "by_month"
            )
        )
        .withColumn("month", F.explode(all_months))
        .withColumn("revenue", zero_if_null(F.try_element_at("by_month", "month")))
        .select("category", month_start("month").alias("month_start"), "revenue")
    )
    window = Window.partitionBy("category").orderBy("month_start")
    ytd_window = Window.partitionBy("category", F.year("month_start")).orderBy(
        "month_start"
    )
    return filled.withColumns(
        {
            "previous_revenue": F.lag("revenue").over(window),
            "year_ago_revenue": F.lag("revenue", 12).over(window),
        }
    ).withColumns(
        {
            "month_growth": _growth_rate(F.col("previous_revenue")),
            "year_growth": _growth_rate(F.col("year_ago_revenue")),
            "year_to_date": F.sum("revenue").over(ytd_window).cast("decimal(22,2)"),
        }
    )


def _growth_rate(prior_revenue: Column) -> Column:
    return F.when(
        prior_revenue > 0, ratio(F.col("revenue") - prior_revenue, prior_revenue)
    )
