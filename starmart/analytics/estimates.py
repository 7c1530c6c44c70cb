"""Approximate aggregations that use fixed-size sketches where an exact result would need a large shuffle."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import strip_query_and_fragment
from starmart.operators.joins import skew_join
from starmart.operators.star import join_date_dimension
from starmart.schemas import AGG_DAILY_BUYERS, DIM_DATE, FACT_SALES
from starmart.sources.transaction import Counts, Transaction

GRAINS = ("month", "quarter", "year")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2**14 registers take 8 KB per day and have a standard error of 0.8%.
_BUYER_SKETCH_BITS = 14

# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 2_000

# A frequent-items sketch's count error is at most this factor * rows / counters.
_COUNT_ERROR_FACTOR = 3.5

# Pre-aggregate page sketches into this many groups so that no single task merges every partial sketch.
_MERGE_GROUPS = 256


def summarize_buyers(tx: Transaction) -> Counts:
    """Write each day's sales line count and a HyperLogLog sketch of the customer versions with a purchase."""
    sales, dates = tx.read_all(FACT_SALES, DIM_DATE)
    daily_buyers = sales.groupBy("date_key").agg(
        F.count("*").alias("line_count"),
        F.hll_sketch_agg("customer_key", _BUYER_SKETCH_BITS).alias("buyers"),
    )
    return {
        "days": tx.replace(
            AGG_DAILY_BUYERS, join_date_dimension(daily_buyers, dates, "date")
        )["rows"]
    }


def estimate_buyers_per_period(daily_buyers: DataFrame) -> DataFrame:
    """Estimate distinct buyers per month, quarter and year by merging the daily sketches."""
    periods = ", ".join(f"'{grain}', trunc(date, '{grain}')" for grain in GRAINS)
    return (
        daily_buyers.selectExpr(
            "*", f"stack({len(GRAINS)}, {periods}) AS (grain, period_start)"
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_customers"),
        )
    )


def estimate_line_value_quantiles(
    sales: DataFrame, dates: DataFrame, products: DataFrame
) -> DataFrame:
    """Estimate the median and upper percentiles of line value per month and category, without interpolation."""
    lines = join_date_dimension(sales, dates, "year", "month")
    lines = skew_join(lines, products.select("product_key", "category"), "product_key")
    estimates = F.percentile_approx(
        "total_amount", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return lines.groupBy("year", "month", "category").agg(
        F.count("*").alias("line_count"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def find_frequent_pages(
    raw_events: DataFrame, min_share: float, tolerance: float
) -> DataFrame:
    """Return pages with at least ``min_share`` of all hits, with a count error of at most ``tolerance`` of all hits.

    There are no false negatives. Pages less than twice the tolerance below the threshold may be included.
    """
    if not 0 < 2 * tolerance < min_share:
        raise ValueError("The tolerance must be positive and below half of the share")
    num_counters = math.ceil(_COUNT_ERROR_FACTOR / tolerance)
    max_pages = math.ceil(1 / (min_share - 2 * tolerance))
    sketches = (
        raw_events.where("page_url IS NOT NULL")
        .select(
            strip_query_and_fragment("page_url").alias("page"),
            (F.spark_partition_id() % _MERGE_GROUPS).alias("group"),
        )
        .groupBy("group")
        .agg(
            F.count("*").alias("hits"),
            F.expr(f"approx_top_k_accumulate(page, {num_counters}) AS sketch"),
        )
    )
    # Spark cannot combine zero sketches. Grouping by a constant skips the aggregation on empty input.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.sum("hits").alias("total_hits"),
        F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
    )
    top_pages_expr = (
        f"inline(approx_top_k_estimate(sketch, {max_pages})) AS (page, approx_hits)"
    )
    is_frequent = F.col("approx_hits") >= (min_share - tolerance) * F.col("total_hits")
    return merged.selectExpr(top_pages_expr, "total_hits").where(is_frequent)
