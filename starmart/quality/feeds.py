"""Data quality checks that find invalid feed rows before a load drops or rejects them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.loads.sales_rules import resolve_keys
from starmart.operators.constraints import TOO_LONG, domain_violations
from starmart.operators.stack import union_by_name
from starmart.schemas import (
    DIM_CUSTOMER,
    FACT_SALES,
    FACT_WEB_EVENTS,
    FEEDS,
    STG_CUSTOMER_CHANGES,
    STG_SALES,
    STG_WEB_EVENTS,
)
from starmart.sources.tables import Tables
from starmart.table import Table

# (feed, target) pairs where feed values can violate the target table's column constraints.
FEED_TARGETS = (
    (STG_SALES, FACT_SALES),
    (STG_WEB_EVENTS, FACT_WEB_EVENTS),
    (STG_CUSTOMER_CHANGES, DIM_CUSTOMER),
)


def count_required_nulls(df: DataFrame, feed: Table) -> DataFrame:
    """Return each required column's null count and the ``ingest_seq`` of its first null, in a single pass."""
    null_stats = (
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(field.name)).alias("null_count"),
            F.min(F.when(F.isnull(field.name), F.col("ingest_seq"))).alias("first_seq"),
        )
        for field in feed.fields
        if field.required and field.name != "ingest_seq"
    )
    return df.agg(F.array(*null_stats).alias("findings")).select(
        F.lit(feed.name).alias("table_name"), F.inline("findings")
    )


def find_domain_violations(df: DataFrame, feed: Table, target: Table) -> DataFrame:
    """Find feed values that violate the constraints of ``target``: too long, too large or invalid JSON."""
    violation_exprs = domain_violations(target, feed.columns)
    flagged_df = df.withColumns(
        {f"{name}_problem": expr for name, expr in violation_exprs.items()}
    )
    stack_args = ", ".join(
        f"'{name}', {name}_problem, if({name}_problem = '{TOO_LONG}', length({name}), NULL)"
        for name in violation_exprs
    )
    stack_expr = f"stack({len(violation_exprs)}, {stack_args}) AS (column_name, problem, text_length)"
    unpivoted_df = flagged_df.selectExpr(
        f"'{feed.name}' AS table_name", "ingest_seq", stack_expr
    )
    return unpivoted_df.where("problem IS NOT NULL").distinct()


def check_required(tables: Tables) -> DataFrame:
    """Run `count_required_nulls` on every feed."""
    return union_by_name(
        count_required_nulls(tables.read(feed), feed) for feed in FEEDS
    )


def check_domains(tables: Tables) -> DataFrame:
    """Run `find_domain_violations` on every feed in ``FEED_TARGETS``."""
    return union_by_name(
        find_domain_violations(tables.read(feed), feed, target)
        for feed, target in FEED_TARGETS
    )


def find_unmatched_lines(staged: DataFrame, tables: Tables) -> DataFrame:
    """Return the staged sales that a load skips, with a flag for each failed dimension lookup."""
    return (
        resolve_keys(staged, tables)
        .selectExpr(
            "ingest_seq",
            "transaction_id",
            "total_amount",
            "date_key IS NULL AS no_date",
            "customer_key IS NULL AS no_customer",
            "customer_key IS NULL AND customer_known IS NOT NULL AS customer_expired",
            "product_key IS NULL AS no_product",
            "location_key IS NULL AS no_location",
        )
        .where("no_date OR no_customer OR no_product OR no_location")
    )
