"""Customer spend over time. Unlike the standard reports, these aggregate across all versions of a customer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_number
from starmart.functions.labels import TIER_THRESHOLDS, discount_tier
from starmart.functions.measures import order_count, total
from starmart.loads.customers import with_recomputed_lifetime_value
from starmart.operators.joins import skew_join
from starmart.operators.ordered import with_running_aggregates, number_rows
from starmart.operators.star import (
    daily_spend,
    join_date_dimension,
    spend_per_version_and_day,
    with_customer_id,
    with_customer_match_key,
)
from starmart.sources import scratch

RFM_SCORES = 5

# SQL expression for each score's measure, signed so that higher is better.
_RFM_MEASURES = {
    "r_score": "-recency_days",
    "f_score": "order_count",
    "m_score": "total_spent",
}
_LINE_COLUMNS = (
    "transaction_id",
    "customer_id",
    "date AS order_date",
    "total_amount AS amount",
)


def compute_running_totals(
    sales: DataFrame, customers: DataFrame, dates: DataFrame
) -> DataFrame:
    """Return each sales line with its customer's cumulative spend through the end of that day.

    Totals are computed per customer version and day, so the sales lines are shuffled only once,
    when joined to those totals.
    """
    totals = with_running_aggregates(
        with_customer_match_key(spend_per_version_and_day(sales, customers, dates)),
        ["customer_match"],
        ["date"],
        sums={"running_total": F.col("spend")},
        inclusive=True,
    )
    return skew_join(sales, totals, ["customer_key", "date_key"]).selectExpr(
        *_LINE_COLUMNS, "cast(running_total AS decimal(22,2)) AS running_total"
    )


def rank_purchases(
    sales: DataFrame, customers: DataFrame, dates: DataFrame
) -> DataFrame:
    """Rank each customer's sales lines by descending amount, breaking ties by transaction id."""
    ranked = number_rows(
        with_customer_match_key(
            with_customer_id(join_date_dimension(sales, dates, "date"), customers)
        ),
        "purchase_rank",
        [-F.col("total_amount"), "transaction_id"],
        by=["customer_match"],
        at_most=sales.count(),
        reread_by="transaction_id",
    )
    return ranked.selectExpr(*_LINE_COLUMNS, "purchase_rank")


def find_tier_milestones(
    sales: DataFrame, customers: DataFrame, dates: DataFrame
) -> DataFrame:
    """Return the first date on which each customer's end-of-day cumulative spend reached each discount tier."""
    window = Window.partitionBy("customer_id").orderBy("date")
    daily_totals = daily_spend(sales, customers, dates).withColumns(
        {
            "running_total": F.sum("spend").over(window).cast("decimal(22,2)"),
            "days_to_reach": F.datediff("date", F.min("date").over(window)),
        }
    )
    earlier_peak = F.max("running_total").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_tiers = (
        F.expr(
            f"if(running_total >= {threshold} AND coalesce(earlier_peak < {threshold}, true), '{name}', NULL)"
        )
        for name, threshold in TIER_THRESHOLDS.items()
    )
    return (
        daily_totals.where(F.col("running_total") >= min(TIER_THRESHOLDS.values()))
        .withColumn("earlier_peak", earlier_peak)
        .withColumn("tier", F.explode(F.array(*new_tiers)))
        .where("tier IS NOT NULL")
        .selectExpr(
            "customer_id",
            "tier",
            "date AS reached_date",
            "running_total",
            "days_to_reach",
        )
    )


def compute_tier_migration(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Count current customer rows by old and new tier if lifetime values were recomputed."""
    return (
        with_recomputed_lifetime_value(customers.where("is_current"), sales)
        .groupBy(
            discount_tier("lifetime_value").alias("old_tier"),
            discount_tier("fresh_value").alias("new_tier"),
        )
        .agg(
            F.count("*").alias("customers"),
            total("lifetime_value").alias("stored_value"),
            total("fresh_value").cast("decimal(25,2)").alias("fresh_value"),
        )
    )


def compute_rfm_scores(
    sales: DataFrame, customers: DataFrame, dates: DataFrame, as_of: date
) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value from 1 to 5, using sales through ``as_of``.

    Scores are based on the fraction of buyers with a strictly worse value, so ties get the same score.
    """
    lines = with_customer_id(
        join_date_dimension(sales, dates.where(F.col("date") <= as_of), "date"),
        customers,
    )
    buyers = scratch.save(
        lines.groupBy("customer_id").agg(
            F.datediff(F.lit(as_of), F.max("date")).alias("recency_days"),
            order_count().alias("order_count"),
            F.sum("total_amount").alias("total_spent"),
        )
    )
    return buyers.rows.withColumns(_build_rfm_score_columns(buyers))


def compute_cohort_retention(
    sales: DataFrame, customers: DataFrame, dates: DataFrame
) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first-purchase month."""
    lines = join_date_dimension(
        sales, dates.withColumn("month_start", F.trunc("date", "month")), "month_start"
    )
    monthly_spend = lines.groupBy("customer_key", "month_start").agg(
        F.sum("total_amount").alias("spend")
    )
    cohort_activity = (
        with_customer_id(monthly_spend, customers)
        .groupBy("customer_id", "month_start")
        .agg(F.sum("spend").alias("spend"))
        .withColumn(
            "cohort_month", F.min("month_start").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            (month_number("month_start") - month_number("cohort_month")).alias(
                "months_since"
            ),
        )
        .agg(
            F.count("*").alias("active_customers"),
            F.sum("spend").cast("decimal(22,2)").alias("revenue"),
        )
    )
    # Every customer is active in the cohort's first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.withColumn("cohort_size", cohort_size).selectExpr(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        "active_customers / cohort_size AS retention",
        "revenue",
    )


def _build_rfm_score_columns(buyers: scratch.MaterializedResult) -> dict[str, Column]:
    """Build a CASE expression per score from exact thresholds. At most 15 thresholds are collected to the driver."""
    entries = ", ".join(
        f"'{name}', cast({sql} AS decimal(22,2))" for name, sql in _RFM_MEASURES.items()
    )
    values = buyers.rows.selectExpr(
        f"stack({len(_RFM_MEASURES)}, {entries}) AS (measure, value)"
    )
    ranked = with_running_aggregates(
        values.groupBy("measure", "value").count(),
        ["measure"],
        ["value"],
        sums={"worse": F.col("count")},
        at_most=len(_RFM_MEASURES) * buyers.count,
    )
    score = F.expr(f"1 + {RFM_SCORES} * worse div {max(buyers.count, 1)}").alias(
        "score"
    )
    thresholds = (
        ranked.groupBy("measure", score).agg(F.min("value").alias("lowest")).collect()
    )

    score_columns = dict.fromkeys(_RFM_MEASURES, F.lit(1))
    for row in sorted(thresholds, key=lambda row: row.score):
        meets_threshold = F.expr(_RFM_MEASURES[row.measure]) >= row.lowest
        score_columns[row.measure] = F.when(meets_threshold, row.score).otherwise(
            score_columns[row.measure]
        )
    return score_columns
