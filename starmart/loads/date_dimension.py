"""Build and extend the date dimension."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import day_key, to_date_key
from starmart.functions.logic import is_in
from starmart.loads import aggregates
from starmart.schemas import DIM_DATE
from starmart.sources.transaction import Counts, Transaction

_SUNDAY, _SATURDAY = 1, 7


def build_date_dimension(
    spark: SparkSession,
    start: date,
    end: date,
    fiscal_start_month: int = 1,
    holidays: Collection[date] = (),
) -> DataFrame:
    """Return one row per day from ``start`` to ``end``, inclusive.

    Weeks are ISO weeks, day 1 of the week is Sunday, and day and month names are in English. A fiscal
    year begins in ``fiscal_start_month`` and is named for the year in which it ends.
    """
    if start > end:
        raise ValueError(f"The calendar starts on {start}, after its end on {end}")
    if not 1 <= fiscal_start_month <= 12:
        raise ValueError(f"The fiscal year cannot start in month {fiscal_start_month}")
    dates = spark.range((end - start).days + 1).select(
        F.date_add(F.lit(start), F.expr("int(id)")).alias("date")
    )
    fiscal_date = F.add_months("date", (13 - fiscal_start_month) % 12)
    return dates.withColumn("date_key", day_key("date")).select(
        "date_key",
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.date_format("date", "MMMM").alias("month_name"),
        F.weekofyear("date").alias("week"),
        F.dayofmonth("date").alias("day_of_month"),
        F.dayofweek("date").alias("day_of_week"),
        F.date_format("date", "EEEE").alias("day_name"),
        F.dayofweek("date").isin(_SATURDAY, _SUNDAY).alias("is_weekend"),
        is_in("date_key", [to_date_key(day) for day in holidays]).alias("is_holiday"),
        F.year(fiscal_date).alias("fiscal_year"),
        F.quarter(fiscal_date).alias("fiscal_quarter"),
    )


def extend_calendar(
    tx: Transaction,
    start: date,
    end: date,
    fiscal_start_month: int = 1,
    holidays: Collection[date] = (),
) -> Counts:
    """Insert the dates in the range that are missing from the date dimension. Existing rows are unchanged."""
    existing = tx.read(DIM_DATE)
    new_dates = build_date_dimension(
        tx.spark, start, end, fiscal_start_month, holidays
    ).join(existing, "date", "left_anti")
    extended = existing.withColumn("added", F.lit(False)).unionByName(
        new_dates.withColumn("added", F.lit(True))
    )
    added_days = tx.replace(
        DIM_DATE,
        extended.hint("rebalance"),
        days=aggregates.collect_days_where(F.col("added")),
    )["days"]
    # Sales on the newly added dates must now be included in the daily aggregate.
    aggregates.mark_stale(tx, added_days)
    return {"days_added": len(added_days)}
