"""The daily sales aggregate, partitioned by day so that each day can be overwritten independently.

Jobs that modify sales mark the affected days as stale, and `refresh_stale_days` recomputes only those.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import to_date_key
from starmart.functions.logic import is_in
from starmart.functions.measures import mean_line_value, order_count
from starmart.operators.star import join_date_dimension
from starmart.operators.summary import summarize_by_range
from starmart.schemas import AGG_DAILY_SALES, DIM_DATE, FACT_SALES
from starmart.sources.transaction import Counts, Transaction
from starmart.sources.warehouse import Warehouse

# Key in ``tx.notes`` for the days whose aggregates lag behind the fact table. Initialized by the first backfill.
_STALE_DAYS = "stale_sales_days"


def aggregate_daily_sales(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Aggregate units, revenue, cost, profit, orders and mean line value by day, customer version and product.

    The result is range-partitioned by day, so it can be written without another shuffle.
    """
    measures = {
        "total_quantity": F.sum("quantity"),
        "total_revenue": F.sum("total_amount"),
        "total_cost": F.sum("cost_amount"),
        "total_profit": F.sum("profit_amount"),
        "order_count": order_count(),
        "avg_order_value": mean_line_value(),
    }
    return summarize_by_range(
        join_date_dimension(sales, dates, how="left_semi"),
        ["date_key", "customer_key", "product_key"],
        measures,
    )


def backfill(tx: Transaction) -> Counts:
    """Rebuild the aggregate from the full sales history."""
    write_counts = tx.replace(
        AGG_DAILY_SALES,
        aggregate_daily_sales(*tx.read_all(FACT_SALES, DIM_DATE)),
        arranged=True,
    )
    tx.notes[_STALE_DAYS] = []
    return {"aggregates_created": write_counts["rows"]}


def refresh_day(tx: Transaction, day: date) -> Counts:
    """Overwrite one day's aggregates. A day without sales is cleared; one not in the date dimension is ignored."""
    return _refresh_aggregates(tx, [to_date_key(day)])


def refresh_stale_days(tx: Transaction) -> Counts:
    """Recompute the days marked as stale, or backfill all history on the first run."""
    return (
        _refresh_aggregates(tx, tx.notes[_STALE_DAYS])
        if _STALE_DAYS in tx.notes
        else backfill(tx)
    )


def catch_up(warehouse: Warehouse) -> None:
    """Run `refresh_stale_days`, unless the aggregate is known to be up to date."""
    if warehouse.notes().get(_STALE_DAYS) != []:
        warehouse.run(refresh_stale_days)


def collect_days_where(condition: Column) -> Column:
    """Return an aggregate expression that collects the days with sales matching ``condition``, for `mark_stale`."""
    return F.collect_set(F.when(condition, F.expr(AGG_DAILY_SALES.layout.partition)))


def mark_stale(tx: Transaction, date_keys: Collection[int]) -> None:
    if _STALE_DAYS in tx.notes:
        tx.notes[_STALE_DAYS] = sorted({*tx.notes[_STALE_DAYS], *date_keys})


def _refresh_aggregates(tx: Transaction, date_keys: Collection[int]) -> Counts:
    dates = tx.read(DIM_DATE).where(is_in("date_key", date_keys))
    valid_date_keys = [row["date_key"] for row in dates.select("date_key").collect()]
    rows_written = 0
    if valid_date_keys:
        sales = tx.read_days(FACT_SALES, valid_date_keys)
        partitions = [
            AGG_DAILY_SALES.layout.partition_of(key) for key in valid_date_keys
        ]
        rows_written = tx.replace_partitions(
            AGG_DAILY_SALES,
            partitions,
            aggregate_daily_sales(sales, dates),
            arranged=True,
        )["rows"]
    if _STALE_DAYS in tx.notes:
        tx.notes[_STALE_DAYS] = sorted(set(tx.notes[_STALE_DAYS]) - set(date_keys))
    return {"aggregates_created": rows_written}
