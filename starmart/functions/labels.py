"""Business rules that map metrics to labels.

The tier and trend rules are written as SQL strings so that DataFrame jobs and the registered
SQL functions share one definition. Their arguments are column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum lifetime value for each discount tier, highest first.
TIER_THRESHOLDS = {"PLATINUM": 50_000, "GOLD": 20_000, "SILVER": 5_000}
BASE_TIER = "BRONZE"

# Spend above or below these multiples of the previous period's spend counts as growth or decline.
GROWTH_FACTOR = "1.1"
DECLINE_FACTOR = "0.9"


def tier_sql(value: str) -> str:
    branches = " ".join(
        f"WHEN {value} >= {threshold} THEN '{tier}'"
        for tier, threshold in TIER_THRESHOLDS.items()
    )
    return f"CASE {branches} ELSE '{BASE_TIER}' END"


def trend_sql(recent: str, previous: str) -> str:
    return (
        f"CASE WHEN {previous} = 0 THEN 'NEW'"
        f" WHEN {recent} > {GROWTH_FACTOR} * {previous} THEN 'GROWING'"
        f" WHEN {recent} < {DECLINE_FACTOR} * {previous} THEN 'DECLINING'"
        " ELSE 'STABLE' END"
    )


def discount_tier(value: str) -> Column:
    """Return the discount tier for a lifetime value. Null and negative values map to the base tier."""
    return F.expr(tier_sql(value))


def spend_trend(recent: str, previous: str) -> Column:
    """Classify the change in spend between two periods using exact decimal arithmetic."""
    return F.expr(trend_sql(recent, previous))


def stock_status() -> Column:
    """Return the stock status of an inventory row. A null available quantity is treated as in stock."""
    available = F.col("quantity_available")
    return (
        F.when(available <= 0, "OUT_OF_STOCK")
        .when(available <= F.col("reorder_point"), "LOW_STOCK")
        .otherwise("IN_STOCK")
    )
