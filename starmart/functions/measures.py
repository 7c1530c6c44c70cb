"""Aggregates and ratios shared by the reports. Monetary values stay decimal throughout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import match_key


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def total(column: str, where: Column | None = None) -> Column:
    """Sum ``column`` over the rows matching ``where``, returning 0 if there are no non-null values."""
    return zero_if_null(
        F.sum(column if where is None else F.when(where, F.col(column)))
    )


def exact_ratio(amount: Column, divisor: Column) -> Column:
    """Return ``amount / divisor`` rounded half away from zero to six decimals, or null for a zero divisor.

    Casting the numerator to maximum precision makes Spark divide at scale 6, which avoids double rounding.
    """
    return F.try_divide(amount.cast("decimal(38,2)"), divisor)


def ratio(amount: Column, divisor: Column) -> Column:
    """Return ``amount / divisor`` as a double, or null for a zero divisor."""
    return F.try_divide(amount.cast("double"), divisor.cast("double"))


def exact_mean(column: str) -> Column:
    """Return the decimal mean of a monetary column. Spark's ``avg`` uses doubles for low-precision decimals."""
    return exact_ratio(F.sum(column), F.count(column))


def mean_line_value() -> Column:
    return exact_mean("total_amount").cast("decimal(16,6)")


def order_count() -> Column:
    """Count distinct order numbers after normalizing them with `match_key`."""
    return F.count_distinct(match_key("order_number"))


def active_seconds() -> Column:
    """Sum web event durations, excluding negative values, which are clock errors."""
    return total("duration_seconds", F.col("duration_seconds") >= 0)


def first_non_null(column: str, order_by: Column) -> Column:
    """Return the non-null value of ``column`` with the lowest ``order_by``."""
    return F.min_by(column, F.when(F.col(column).isNotNull(), order_by))


def last_non_null(column: str, order_by: Column) -> Column:
    """Return the non-null value of ``column`` with the highest ``order_by``."""
    return F.max_by(column, F.when(F.col(column).isNotNull(), order_by))
