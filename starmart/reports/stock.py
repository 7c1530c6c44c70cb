"""The inventory status report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.labels import stock_status
from starmart.operators.joins import skew_join
from starmart.operators.star import join_date_dimension


def get_snapshots_for_day(
    inventory: DataFrame, dates: DataFrame, day: date
) -> DataFrame:
    """Return the inventory snapshots for ``day``. Missing snapshots are not forward-filled from earlier days."""
    return join_date_dimension(
        inventory,
        dates.where(F.col("date") == day),
        key="snapshot_date_key",
        how="left_semi",
    )


def inventory_status(
    inventory: DataFrame,
    products: DataFrame,
    locations: DataFrame,
    dates: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return the stock status (out of stock, low or in stock) per known product and location on ``as_of``."""
    stock = get_snapshots_for_day(inventory, dates, as_of)
    stock = skew_join(
        stock,
        locations.select("location_key", "location_id", "location_name"),
        "location_key",
    )
    stock = skew_join(
        stock,
        products.select("product_key", "product_id", "name", "category"),
        "product_key",
    )
    return stock.select(
        "product_id",
        "location_id",
        F.col("name").alias("product_name"),
        "category",
        "location_name",
        "quantity_on_hand",
        "quantity_reserved",
        "quantity_available",
        "reorder_point",
        stock_status().alias("stock_status"),
        "inventory_value",
    )
