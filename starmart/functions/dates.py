"""Helpers for date keys and UTC periods, all independent of the session time zone."""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def to_date_key(day: date) -> int:
    """Convert a date to a ``yyyyMMdd`` integer key."""
    return day.year * 10_000 + day.month * 100 + day.day


def shift_months(day: date, months: int) -> date:
    """Shift ``day`` by whole months in one step, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    target_month_end = month_end(date(year, month + 1, 1))
    return target_month_end.replace(day=min(day.day, target_month_end.day))


def month_end(day: date) -> date:
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def day_key(date_col: Column | str) -> Column:
    """Convert a date column to a ``yyyyMMdd`` integer key."""
    return (
        F.year(date_col).cast("bigint") * 10_000
        + F.month(date_col) * 100
        + F.dayofmonth(date_col)
    )


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_start(month_index: Column | str) -> Column:
    """Return the first day of the month for a `month_number` value."""
    return F.add_months(F.expr("DATE '0000-01-01'"), month_index)


def _floor_micros(instant: Column | str, interval_micros: int) -> Column:
    micros = F.unix_micros(instant)
    return micros - F.pmod(micros, F.lit(interval_micros))


def utc_day(instant: Column | str) -> Column:
    epoch_days = F.call_function(
        "div", _floor_micros(instant, MICROS_PER_DAY), F.lit(MICROS_PER_DAY)
    )
    return F.date_from_unix_date(epoch_days.cast("int"))


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(_floor_micros(instant, MICROS_PER_HOUR))
