"""Consistency checks within and across warehouse tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import utc_day
from starmart.functions.json import is_json
from starmart.functions.logic import all_matching_rules
from starmart.functions.measures import total
from starmart.operators.ordered import with_running_aggregates
from starmart.operators.stack import union_by_name
from starmart.operators.star import join_date_dimension


def find_history_issues(customers: DataFrame) -> DataFrame:
    """Return one row per customer and SCD Type 2 history issue. Zero-length versions are valid."""
    with_previous_version = with_running_aggregates(
        customers,
        ["customer_id"],
        ["effective_date", "customer_key"],
        latest={"before": F.struct("expiry_date")},
        at_most=customers.count(),
        reread_by="customer_key",
    )
    rules = {
        "NO_CURRENT": "count_if(is_current) = 0",
        "MANY_CURRENT": "count_if(is_current) > 1",
        "VERSION_GAP": "count(DISTINCT version) != count(*) OR min(version) != 1 OR max(version) != count(*)",
        "DATE_GAP": "bool_or(before.expiry_date < effective_date)",
        "DATE_OVERLAP": "bool_or(before IS NOT NULL AND coalesce(before.expiry_date > effective_date, true))",
    }
    issues = all_matching_rules(
        {issue: F.expr(condition) for issue, condition in rules.items()}
    )
    return (
        with_previous_version.groupBy("customer_id")
        .agg(issues.alias("issues"), F.count("*").alias("versions"))
        .select("customer_id", F.explode("issues").alias("issue"), "versions")
    )


def find_catalog_issues(products: DataFrame, as_of: date) -> DataFrame:
    """Return one row per product and data quality issue.

    The discontinue rule is applied only on update, so a product can stay active past its discontinue
    date. Profit cannot be computed for sales of a product with no cost.
    """
    rules = {
        "ACTIVE_PAST_DISCONTINUE_DATE": F.col("is_active")
        & (F.col("discontinue_date") <= as_of),
        "NO_COST": F.isnull("unit_cost"),
        "NO_PRICE": F.isnull("unit_price"),
        "PRICE_BELOW_COST": F.col("unit_price") < F.col("unit_cost"),
        "NO_CATEGORY": F.isnull("category"),
        "INVALID_METADATA": F.isnotnull("metadata") & ~is_json("metadata"),
    }
    return products.select(
        "product_key", "product_id", F.explode(all_matching_rules(rules)).alias("issue")
    )


def compute_load_lag(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Return the load lag per sales month, with the lines and revenue loaded after month end.

    This shows how much late-arriving data changes a closed month. Lines without a load timestamp are
    included in the line count but not in the lag metrics.
    """
    load_date = utc_day("created_at")
    is_late = load_date > F.last_day("date")
    lag_days = F.datediff(load_date, "date")
    return (
        join_date_dimension(sales, dates, "date", "year", "month")
        .groupBy("year", "month")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_late).alias("late_lines"),
            total("total_amount", is_late).alias("late_revenue"),
            F.avg(lag_days).alias("avg_lag_days"),
            F.max(lag_days).alias("max_lag_days"),
        )
    )


def reconcile_revenue(
    sales: DataFrame, dates: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Break down monthly revenue to show the amounts excluded from the customer and product reports.

    Lines with no match in the date dimension are grouped under a null year and month.
    """
    month_columns = ("year", "month")
    lines = join_date_dimension(sales, dates, *month_columns, how="left")

    def aggregate_monthly_by(key: str) -> DataFrame:
        return lines.groupBy(key, *month_columns).agg(
            F.count("*").alias("lines"), F.sum("total_amount").alias("revenue")
        )

    customer_versions = customers.selectExpr(
        "customer_key", "is_current <=> true AS is_current"
    )
    by_customer = aggregate_monthly_by("customer_key").join(
        customer_versions, "customer_key", "left"
    )
    unknown_products = aggregate_monthly_by("product_key").join(
        products, "product_key", "left_anti"
    )
    is_current = F.col("is_current")
    measures = {
        "total_revenue": total("revenue"),
        "current_revenue": total("revenue", is_current),
        "expired_revenue": total("revenue", ~is_current),
        "unknown_customer_revenue": total("revenue", is_current.isNull()),
        "unknown_product_revenue": total("unlisted"),
    }
    return (
        union_by_name(
            [
                by_customer,
                unknown_products.selectExpr(*month_columns, "revenue AS unlisted"),
            ]
        )
        .groupBy(*month_columns)
        .agg(
            F.sum("lines").alias("line_count"),
            *(
                expr.cast("decimal(22,2)").alias(name)
                for name, expr in measures.items()
            ),
        )
    )
