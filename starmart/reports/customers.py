"""Reports at customer version grain. Each version includes only the sales recorded against its surrogate key."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import shift_months
from starmart.functions.labels import discount_tier, spend_trend
from starmart.functions.measures import (
    mean_line_value,
    zero_if_null,
    order_count,
    total,
)
from starmart.operators.star import join_date_dimension
from starmart.operators.summary import summarize


def sales_summary(
    customers: DataFrame, sales: DataFrame, dates: DataFrame, as_of: date
) -> DataFrame:
    """Return orders, items, revenue, recency and discount tier for each current customer with dated sales.

    ``avg_order_value`` is the mean per sales line, and the tier is based on the stored lifetime value.
    """
    measures = {
        "total_orders": order_count(),
        "total_items": F.sum("quantity"),
        "total_revenue": F.sum("total_amount"),
        "avg_order_value": mean_line_value(),
        "last_order_date": F.max("date"),
    }
    metrics = summarize(
        join_date_dimension(sales, dates, "date"),
        "customer_key",
        measures,
        apart=["total_orders"],
    )
    return metrics.join(customers.where("is_current"), "customer_key").select(
        "customer_key",
        "customer_id",
        F.col("name").alias("customer_name"),
        "segment",
        "city",
        "state",
        *measures,
        F.datediff(F.lit(as_of), "last_order_date").alias("days_since_last_order"),
        discount_tier("lifetime_value").alias("discount_tier"),
    )


def segmentation(
    customers: DataFrame, sales: DataFrame, dates: DataFrame, as_of: date
) -> DataFrame:
    """Return tier, three-month trend, recency, frequency and spend for every current customer.

    Lines with no match in the date dimension count toward spend and orders, but not recency or trend.
    """
    recent_spend, previous_spend = _period_totals(as_of, 3)
    measures = {
        "recent": recent_spend,
        "previous": previous_spend,
        "order_count": order_count(),
        "avg_order_value": mean_line_value(),
        "recency_days": F.datediff(F.lit(as_of), F.max("date")),
        "total_spent": F.sum("total_amount"),
    }
    sales_lines = join_date_dimension(sales, dates, "date", how="left")
    metrics = summarize(sales_lines, "customer_key", measures, apart=["order_count"])
    current_customers = customers.where("is_current")
    return current_customers.join(metrics, "customer_key", "left").select(
        "customer_key",
        "customer_id",
        "name",
        "segment",
        "lifetime_value",
        discount_tier("lifetime_value").alias("tier"),
        spend_trend("coalesce(recent, 0)", "coalesce(previous, 0)").alias(
            "trend_3month"
        ),
        zero_if_null("order_count").alias("order_count"),
        "avg_order_value",
        "recency_days",
        "total_spent",
    )


def discount_tiers(customers: DataFrame) -> DataFrame:
    """Return the discount tier of every customer version, based on its stored lifetime value."""
    return customers.select(
        "customer_key",
        "customer_id",
        "lifetime_value",
        discount_tier("lifetime_value").alias("tier"),
    )


def trends(
    customers: DataFrame,
    sales: DataFrame,
    dates: DataFrame,
    as_of: date,
    periods: Sequence[int],
) -> DataFrame:
    """Return the period-over-period spend trend for every customer version and period length in months."""
    period_structs = []
    for months in periods:
        recent_spend, previous_spend = _period_totals(as_of, months)
        period_structs.append(
            F.struct(recent_spend.alias("recent"), previous_spend.alias("previous"))
        )
    metrics = (
        join_date_dimension(sales, dates, "date")
        .groupBy("customer_key")
        .agg(F.array(*period_structs).alias("totals"))
    )
    return (
        customers.join(metrics, "customer_key", "left")
        .select(
            "customer_key",
            "totals",
            F.posexplode(F.lit(list(periods))).alias("index", "months"),
        )
        .selectExpr(
            "customer_key",
            "months",
            "cast(coalesce(totals[index].recent, 0) AS decimal(15,2)) AS current_total",
            "cast(coalesce(totals[index].previous, 0) AS decimal(15,2)) AS previous_total",
        )
        .withColumn("trend", spend_trend("current_total", "previous_total"))
    )


def trend_start_date(as_of: date, months: int) -> date:
    """Return the first date of the lookback window for a trend over ``months``."""
    return shift_months(as_of, -2 * months)


def _period_totals(as_of: date, months: int) -> tuple[Column, Column]:
    """Return spend totals for the last ``months`` (including future dates) and the preceding ``months``."""
    sale_date = F.col("date")
    cutoff = shift_months(as_of, -months)
    in_previous_period = (sale_date >= trend_start_date(as_of, months)) & (
        sale_date < cutoff
    )
    return total("total_amount", sale_date >= cutoff), total(
        "total_amount", in_previous_period
    )
