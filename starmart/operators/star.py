"""Star schema joins: facts to their dimensions, and natural keys to surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import match_key
from starmart.operators.joins import JoinKind, skew_lookup_join, skew_join


def join_date_dimension(
    facts: DataFrame,
    dates: DataFrame,
    *columns: str,
    key: str = "date_key",
    how: JoinKind = "inner",
) -> DataFrame:
    """Add date dimension ``columns`` to facts. The dimension has one row per day, so it can be broadcast."""
    return facts.join(
        F.broadcast(dates.select(F.col("date_key").alias(key), *columns)), key, how
    )


def with_date_key(
    df: DataFrame, dates: DataFrame, date_column: str, key: str = "date_key"
) -> DataFrame:
    """Add the date dimension key for ``date_column``, or null if the date is not in the dimension."""
    return df.join(
        F.broadcast(dates.select("date", "date_key").toDF(date_column, key)),
        date_column,
        "left",
    )


def lookup_dimension(
    df: DataFrame, dimension: DataFrame, id_column: str, *columns: str
) -> DataFrame:
    """Add ``columns`` from the dimension row matching ``id_column``, or nulls if there is no match."""
    join_key = match_key(id_column).alias("_id")
    lookup_df = dimension.select(join_key, *columns)
    return skew_join(df.select("*", join_key), lookup_df, "_id", "left").drop("_id")


def with_customer_match_key(df: DataFrame) -> DataFrame:
    """Add ``customer_match``, a normalized join key shared by all spellings of a ``customer_id``."""
    return df.withColumn("customer_match", match_key("customer_id"))


def with_customer_key(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the current ``customer_key`` for each row's ``customer_id``, and a ``customer_known`` flag.

    If several versions are current, the highest key is used. A customer with no current version is known
    but has a null key. For an unknown id, both columns are null. ``df`` should be cheap to rescan.
    """
    customer_lookup = (
        with_customer_match_key(customers)
        .groupBy("customer_match")
        .agg(
            F.expr("max(if(is_current, customer_key, NULL)) AS customer_key"),
            F.expr("true AS customer_known"),
        )
    )
    return skew_lookup_join(
        with_customer_match_key(df), customer_lookup, "customer_match"
    ).drop("customer_match")


def with_customer_id(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the ``customer_id`` shared by all versions of a customer, dropping facts with an unknown key."""
    return skew_join(
        facts, customers.select("customer_key", "customer_id"), "customer_key"
    )


def spend_per_version_and_day(
    sales: DataFrame, customers: DataFrame, dates: DataFrame
) -> DataFrame:
    """Aggregate ``spend`` per known ``customer_key`` and ``date_key``, adding ``customer_id`` and ``date``."""
    daily_totals = sales.groupBy("customer_key", "date_key").agg(
        F.sum("total_amount").alias("spend")
    )
    return with_customer_id(join_date_dimension(daily_totals, dates, "date"), customers)


def daily_spend(sales: DataFrame, customers: DataFrame, dates: DataFrame) -> DataFrame:
    """Aggregate ``spend`` per ``customer_id`` and ``date``. The date dimension's size bounds the rows per customer."""
    daily_totals = spend_per_version_and_day(sales, customers, dates)
    return daily_totals.groupBy("customer_id", "date").agg(
        F.sum("spend").alias("spend")
    )
