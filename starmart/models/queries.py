"""Named queries for the models. Each is trained up to a cutoff so it can be evaluated on later sales."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.dates import shift_months
from starmart.models import demand
from starmart.models.recommendations import write_recommendations
from starmart.models.repurchase import RepurchaseModel
from starmart.models.segments import SegmentModel, compute_rfm
from starmart.operators.star import daily_spend
from starmart.run import DEFAULT_DAY
from starmart.schemas import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_SALES,
    RECOMMENDATIONS,
)
from starmart.sources import scratch
from starmart.sources.warehouse import Warehouse, read_tables, create_sandbox

_ONE_DAY = timedelta(days=1)


def customer_repurchase_model(
    spark: SparkSession, location: str, as_of: date = DEFAULT_DAY, months: int = 3
) -> DataFrame:
    """Backtest on the last ``months``, returning each customer's repurchase probability and actual outcome."""
    warehouse = create_sandbox(spark, location)
    cutoff = shift_months(as_of + _ONE_DAY, -months)
    purchases = scratch.save(
        _read_daily_spend(warehouse).select("customer_id", "date")
    ).rows
    warehouse.run(RepurchaseModel.fit(purchases, cutoff, months).save)
    return RepurchaseModel.load(warehouse.tables()).score(purchases, cutoff)


def customer_behaviour_clusters(
    spark: SparkSession, location: str, as_of: date = DEFAULT_DAY, segments: int = 5
) -> DataFrame:
    """Cluster customers who have made a purchase by recency, frequency and monetary value (RFM)."""
    warehouse = create_sandbox(spark, location)
    rfm = scratch.save(compute_rfm(_read_daily_spend(warehouse), as_of)).rows
    warehouse.run(SegmentModel.fit(rfm, segments).save)
    return SegmentModel.load(warehouse.tables()).assign(rfm)


def product_recommendations(
    spark: SparkSession,
    location: str,
    as_of: date = DEFAULT_DAY,
    held_out_months: int = 3,
    count: int = 10,
) -> DataFrame:
    """Recommend unpurchased products to each customer, excluding the last ``held_out_months`` from training."""
    warehouse = create_sandbox(spark, location)
    warehouse.run(
        write_recommendations, shift_months(as_of + _ONE_DAY, -held_out_months), count
    )
    return warehouse.read(RECOMMENDATIONS)


def category_demand_forecast(
    spark: SparkSession, location: str, as_of: date = DEFAULT_DAY, weeks: int = 4
) -> DataFrame:
    """Backtest on the last ``weeks``, returning forecast, naive baseline and actual daily units per category."""
    daily_units = demand.aggregate_daily_units(
        *read_tables(spark, location, FACT_SALES, DIM_DATE, DIM_PRODUCT)
    )
    return demand.forecast(
        daily_units, as_of + _ONE_DAY - timedelta(weeks=weeks), weeks
    )


def _read_daily_spend(warehouse: Warehouse) -> DataFrame:
    return daily_spend(*warehouse.tables().read_all(FACT_SALES, DIM_CUSTOMER, DIM_DATE))
