"""Forecast daily demand per category over a horizon of several weeks.

A forecast is the product of three estimates: the category's exponentially smoothed weekly level,
the weekday's share of the category's weekly units, and a seasonal factor. The seasonal factor is
the ratio of total sales in the same week a year earlier to their baseline level.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import zero_if_null
from starmart.operators.joins import skew_join
from starmart.operators.star import join_date_dimension
from starmart.sources import scratch

# Weekly exponential decay factors. The level adapts to changes within about a month,
# while the weekday pattern is averaged over about a year.
LEVEL_DECAY = 0.8
PATTERN_DECAY = 0.98

_WEEKS_PER_YEAR = 52

# Minimum weeks of history in the baseline level before seasonality is estimated against it.
_MIN_LEVEL_WEEKS = 4


def aggregate_daily_units(
    sales: DataFrame, dates: DataFrame, products: DataFrame
) -> DataFrame:
    """Sum ``units`` by non-null ``category`` and ``date``. Dates without sales are omitted."""
    categories = products.where("category IS NOT NULL").select(
        "product_key", "category"
    )
    grouped = skew_join(sales, categories, "product_key").groupBy(
        "category", "date_key"
    )
    return join_date_dimension(
        grouped.agg(F.sum("quantity").alias("units")), dates, "date"
    )


def forecast(daily_units: DataFrame, cutoff: date, horizon_weeks: int) -> DataFrame:
    """Forecast daily units for ``horizon_weeks`` from ``cutoff``, for each category with earlier sales.

    Each row also includes the actual units, which are never a model input, and a naive baseline:
    the units sold on the same weekday in the last week before the cutoff.
    """
    daily = daily_units.withColumn("day", F.datediff("date", F.lit(cutoff))).where(
        F.col("day") < 7 * horizon_weeks
    )
    daily = scratch.save(
        daily.withColumn("weeks_back", F.expr("floor((-day - 1) / 7)"))
    ).rows
    weekly_units = (
        daily.where("day < 0").groupBy("weeks_back").agg(F.sum("units")).collect()
    )
    seasonal_factors = F.lit(
        _compute_seasonal_factors(dict(weekly_units), horizon_weeks)
    )

    category_stats = daily.groupBy("category").agg(
        (F.max("weeks_back") + 1).alias("weeks_known"),
        _weighted_units(LEVEL_DECAY).alias("recent_units"),
        F.array(
            *(_weighted_units(PATTERN_DECAY, weekday) for weekday in range(7))
        ).alias("pattern"),
        _weighted_units(PATTERN_DECAY).alias("pattern_total"),
        F.map_from_entries(
            F.collect_list(F.when(F.col("day") >= -7, F.struct("day", "units")))
        ).alias("shown"),
    )
    level = (
        F.col("recent_units")
        * (1 - LEVEL_DECAY)
        / (1 - F.pow(LEVEL_DECAY, "weeks_known"))
    )
    weekday_share = F.expr("(pattern[day % 7] + 1) / (pattern_total + 7)")
    return (
        category_stats.where("weeks_known > 0")
        .withColumn("day", F.expr(f"explode(sequence(0, {7 * horizon_weeks - 1}))"))
        .select(
            "category",
            F.date_add(F.lit(cutoff), "day").alias("forecast_date"),
            F.expr("coalesce(shown[day], 0) AS actual_units"),
            F.expr("coalesce(shown[day % 7 - 7], 0) AS naive_units"),
            F.round(
                level * weekday_share * seasonal_factors[F.expr("int(day div 7)")], 3
            ).alias("forecast_units"),
        )
    )


def _weighted_units(decay: float, weekday: int | None = None) -> Column:
    """Sum the units before the cutoff, discounted by ``decay`` per week. Negative daily totals count as 0."""
    condition = (
        "day < 0" if weekday is None else f"day < 0 AND pmod(day, 7) = {weekday}"
    )
    return zero_if_null(
        F.expr(
            f"sum(if({condition}, greatest(units, 0) * pow({decay}, weeks_back), NULL))"
        )
    )


def _compute_seasonal_factors(
    weekly_units: Mapping[int, int], horizon_weeks: int
) -> list[float]:
    """Return each forecast week's prior-year units divided by the level one year before the cutoff."""
    weights = {
        lag: LEVEL_DECAY**lag
        for lag in range(_WEEKS_PER_YEAR, max(weekly_units, default=0))
    }
    weighted_sum = sum(
        weight * weekly_units.get(lag, 0) for lag, weight in weights.items()
    )
    if len(weights) < _MIN_LEVEL_WEEKS or weighted_sum <= 0:
        return [1.0] * horizon_weeks
    level = weighted_sum / sum(weights.values())
    return [
        max(weekly_units.get((-1 - week) % _WEEKS_PER_YEAR, 0), 0) / level
        for week in range(horizon_weeks)
    ]
