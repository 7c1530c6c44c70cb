"""Inventory analytics over daily snapshots.

A product has at most one snapshot per location and day, so window partition sizes are bounded by the number of days.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starmart.functions.dates import shift_months
from starmart.functions.measures import total
from starmart.operators.dedupe import last_per_key
from starmart.operators.star import join_date_dimension
from starmart.reports.stock import get_snapshots_for_day

_PRODUCT_LOCATION_KEYS = ("product_key", "location_key")


def compute_movements(inventory: DataFrame, dates: DataFrame) -> DataFrame:
    """Compute quantity and value changes between consecutive snapshots of each product and location."""
    lag_columns = {
        "previous_date": "date",
        "earlier_stock": "quantity_on_hand",
        "earlier_value": "inventory_value",
    }
    return (
        _join_snapshot_dates(inventory, dates, "date")
        .withColumns(
            {
                name: F.lag(column).over(_snapshot_window())
                for name, column in lag_columns.items()
            }
        )
        .where("previous_date IS NOT NULL")
        .selectExpr(
            *_PRODUCT_LOCATION_KEYS,
            "date AS snapshot_date",
            "previous_date",
            "datediff(date, previous_date) AS days_between",
            "bigint(quantity_on_hand) - earlier_stock AS quantity_change",
            "inventory_value - earlier_value AS value_change",
        )
    )


def find_stockout_periods(inventory: DataFrame, dates: DataFrame) -> DataFrame:
    """Return each period of consecutive out-of-stock snapshots, with its restock date."""
    is_out_of_stock = F.col("is_out")
    snapshot_date = F.col("date")
    # Gaps and islands: a stockout period and its restock snapshot share the same count of preceding in-stock snapshots.
    period_id = F.count_if(~is_out_of_stock).over(
        _snapshot_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _join_snapshot_dates(inventory, dates, "date")
        .withColumn("is_out", F.expr("coalesce(quantity_available <= 0, false)"))
        .withColumn("spell", period_id)
        .groupBy(*_PRODUCT_LOCATION_KEYS, "spell")
        .agg(
            F.min(snapshot_date).alias("first_date"),
            F.max(F.when(is_out_of_stock, snapshot_date)).alias("last_date"),
            F.count_if(is_out_of_stock).alias("snapshots"),
            F.max(F.when(~is_out_of_stock, snapshot_date)).alias("restocked_date"),
        )
        .where("snapshots > 0")
        .drop("spell")
    )


def compute_month_end_value(
    inventory: DataFrame, dates: DataFrame, locations: DataFrame
) -> DataFrame:
    """Compute closing inventory per location and month from each product's last snapshot of the month."""
    month_keys = ("year", "month")
    closing = last_per_key(
        _join_snapshot_dates(inventory, dates, "date", *month_keys),
        [*_PRODUCT_LOCATION_KEYS, *month_keys],
        "date",
    )
    metrics = closing.groupBy(*month_keys, "location_key").agg(
        F.count("*").alias("products"),
        F.sum("quantity_on_hand").alias("units"),
        F.sum("inventory_value").alias("stock_value"),
        F.count_if(F.isnull("inventory_value")).alias("uncosted_products"),
    )
    return metrics.join(locations, "location_key").select(
        *month_keys, "location_id", *metrics.columns[3:]
    )


def cover_period_start(as_of: date, days: int) -> date:
    return as_of - timedelta(days=days - 1)


def compute_days_of_cover(
    inventory: DataFrame,
    sales: DataFrame,
    products: DataFrame,
    dates: DataFrame,
    as_of: date,
    days: int,
) -> DataFrame:
    """Compute each product's days of cover at its sales rate over the last ``days``, and the quantity to reorder."""
    needs_reorder = F.col("quantity_available") <= F.col("reorder_point")
    stock = (
        get_snapshots_for_day(inventory, dates, as_of)
        .groupBy("product_key")
        .agg(
            F.sum("quantity_available").alias("available"),
            total("reorder_quantity", needs_reorder).alias("reorder_units"),
        )
    )
    period = dates.where(F.col("date").between(cover_period_start(as_of, days), as_of))
    product_sales = (
        join_date_dimension(sales, period, how="left_semi")
        .groupBy("product_key")
        .agg(F.sum("quantity").alias("sold"))
    )
    return (
        stock.join(product_sales, "product_key", "left")
        .join(products, "product_key")
        .selectExpr(
            "product_id",
            "available",
            "coalesce(sold, 0) AS units_sold",
            f"if(sold > 0, {days} * double(if(available < 0, 0, available)) / sold, NULL) AS days_of_cover",
            "reorder_units",
        )
    )


def turnover_period_start(as_of: date, months: int) -> date:
    return shift_months(as_of.replace(day=1), 1 - months)


def compute_turnover(
    inventory: DataFrame,
    sales: DataFrame,
    products: DataFrame,
    dates: DataFrame,
    as_of: date,
    months: int,
) -> DataFrame:
    """Compute each product's inventory turnover and gross margin return on inventory over the last ``months``.

    Both ratios use the average month-end inventory value. A month without a snapshot counts as zero inventory.
    """
    period = dates.where(
        F.col("date").between(turnover_period_start(as_of, months), as_of)
    )
    snapshots = _join_snapshot_dates(inventory, period, "date", "year", "month")
    closing = snapshots.groupBy(*_PRODUCT_LOCATION_KEYS, "year", "month").agg(
        F.max_by("inventory_value", "date").alias("value")
    )
    stock = closing.groupBy("product_key").agg(
        F.count_distinct("year", "month").alias("months"), F.sum("value").alias("value")
    )
    product_sales = join_date_dimension(sales, period, how="left_semi").groupBy(
        "product_key"
    )
    product_sales = product_sales.agg(
        F.sum("cost_amount").alias("cost"), F.sum("profit_amount").alias("profit")
    )
    metrics = products.join(product_sales, "product_key", "left").join(
        stock, "product_key", "left"
    )
    return metrics.selectExpr(
        "product_id",
        "category",
        "coalesce(cost, 0) AS cost_of_sales",
        "coalesce(profit, 0) AS gross_profit",
        "coalesce(months, 0) AS stocked_months",
        f"double(coalesce(value, 0)) / {months} AS avg_stock_value",
        "if(value > 0, double(cost_of_sales) / avg_stock_value, NULL) AS turnover",
        "if(value > 0, double(gross_profit) / avg_stock_value, NULL) AS margin_return",
    )


def _join_snapshot_dates(
    inventory: DataFrame, dates: DataFrame, *columns: str
) -> DataFrame:
    return join_date_dimension(inventory, dates, *columns, key="snapshot_date_key")


def _snapshot_window() -> WindowSpec:
    return Window.partitionBy(*_PRODUCT_LOCATION_KEYS).orderBy("date")
