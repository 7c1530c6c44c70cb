"""Sales reports by month and by product. Unique customer counts treat each customer version as distinct."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import exact_mean, exact_ratio, mean_line_value
from starmart.operators.star import join_date_dimension
from starmart.operators.summary import summarize


def monthly_trend(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Return transactions, units, revenue, profit, unique customers and mean line value per month, oldest first."""
    month_columns = ("year", "month", "month_name")
    return (
        join_date_dimension(sales, dates, *month_columns)
        .groupBy(*month_columns)
        .agg(
            # Transaction IDs are unique, so count rows to avoid shuffling every ID for a distinct count.
            F.count("*").alias("transaction_count"),
            F.sum("quantity").alias("total_quantity"),
            F.sum("total_amount").alias("total_revenue"),
            F.sum("profit_amount").alias("total_profit"),
            F.count_distinct("customer_key").alias("unique_customers"),
            mean_line_value().alias("avg_transaction_value"),
        )
        .orderBy("year", "month")
    )


def product_performance(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Return units, revenue, profit, mean price, unique customers and margin for each product with units sold.

    The mean price is per sales line, not weighted by quantity.
    """
    margin = exact_ratio(F.sum("profit_amount") * 100, F.sum("total_amount"))
    measures = {
        "units_sold": F.sum("quantity"),
        "total_revenue": F.sum("total_amount"),
        "total_profit": F.sum("profit_amount"),
        "avg_selling_price": exact_mean("unit_price").cast("decimal(14,6)"),
        "unique_customers": F.count_distinct("customer_key"),
        "profit_margin_percent": margin.cast("decimal(30,6)"),
    }
    metrics = summarize(
        sales, "product_key", measures, apart=["unique_customers"]
    ).where("units_sold > 0")
    return products.join(metrics, "product_key").select(
        "product_id",
        F.col("name").alias("product_name"),
        "category",
        "brand",
        *measures,
    )
