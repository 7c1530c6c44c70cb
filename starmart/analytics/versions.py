"""Analytics over the SCD Type 2 history of the customer dimension.

A version is valid from its effective date (inclusive) to its expiry date (exclusive). Where versions
overlap, the one with the highest surrogate key takes precedence.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import month_number, month_start
from starmart.functions.labels import discount_tier
from starmart.functions.measures import last_non_null, zero_if_null, order_count
from starmart.functions.text import match_key
from starmart.operators.components import connected_components
from starmart.operators.dedupe import top_per_key
from starmart.operators.joins import skew_join
from starmart.operators.star import join_date_dimension, with_customer_id
from starmart.sources import scratch

# An email or phone shared by more customers than this is treated as a placeholder and not used for matching.
MAX_CUSTOMERS_PER_CONTACT = 20

# Maximum number of versions attached to each sales line. Longer histories also need a lookup by order date.
_SHORT_HISTORY_THRESHOLD = 16


def build_customer_profiles(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Return one row per customer with the latest known attributes and total spend across all versions."""
    customer_key = F.col("customer_key")
    attributes = customers.groupBy("customer_id").agg(
        *(F.max_by(name, customer_key).alias(name) for name in ("name", "segment")),
        *(
            last_non_null(name, customer_key).alias(name)
            for name in ("phone", "country", "acquisition_channel")
        ),
        F.count("*").alias("versions"),
        F.min("effective_date").alias("customer_since"),
    )
    spend = (
        with_customer_id(sales, customers)
        .groupBy("customer_id")
        .agg(
            order_count().alias("total_orders"),
            F.sum("total_amount").alias("total_spent"),
        )
    )
    return (
        attributes.join(spend, "customer_id", "left")
        .withColumns(
            {name: zero_if_null(name) for name in ("total_orders", "total_spent")}
        )
        .withColumn("tier", discount_tier("total_spent"))
    )


def get_version_at_order_date(
    sales: DataFrame, customers: DataFrame, dates: DataFrame
) -> DataFrame:
    """Return each sales line's customer version as of its order date, alongside the key it was loaded with."""
    valid_versions = customers.where(
        "expiry_date IS NULL OR expiry_date > effective_date"
    )
    history_entry = F.struct(
        F.struct("customer_key", "segment").alias("version"),
        "effective_date",
        "expiry_date",
    )
    latest_versions = (
        top_per_key(
            valid_versions,
            ["customer_id"],
            [F.desc("customer_key")],
            _SHORT_HISTORY_THRESHOLD,
        )
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_list(history_entry), asc=False).alias("newest"))
    )
    histories = skew_join(
        customers.select("customer_key", "customer_id"),
        latest_versions,
        "customer_id",
        "left",
    )
    sales_lines = skew_join(
        join_date_dimension(sales, dates, "date"), histories, "customer_key"
    )
    as_of_version = F.expr(
        "get(filter(newest, v -> v.effective_date <= date AND coalesce(v.expiry_date > date, true)), 0).version"
    )

    hot_keys = scratch.save(
        valid_versions.groupBy("customer_id")
        .count()
        .where(F.col("count") > _SHORT_HISTORY_THRESHOLD)
    )
    if hot_keys.count:
        hot_key_sales = with_customer_id(
            sales, skew_join(customers, hot_keys.rows, "customer_id", "left_semi")
        )
        order_dates = (
            join_date_dimension(hot_key_sales, dates, "date")
            .select("customer_id", "date")
            .distinct()
        )
        versions = skew_join(valid_versions, hot_keys.rows, "customer_id", "left_semi")
        lookup = scratch.materialize_and_clean_up(
            sales.sparkSession, lambda: _get_versions_as_of(order_dates, versions)
        )
        sales_lines = skew_join(
            sales_lines, lookup.rows, ["customer_id", "date"], "left"
        )
        as_of_version = F.coalesce("version_of_day", as_of_version)
    return sales_lines.withColumn("valid", as_of_version).selectExpr(
        "sales_key",
        "date AS order_date",
        "customer_key AS loaded_key",
        "valid.customer_key AS valid_key",
        "valid.segment",
        "coalesce(valid.customer_key != customer_key, false) AS moved",
    )


def count_segments_by_month(
    customers: DataFrame, dates: DataFrame, as_of: date
) -> DataFrame:
    """Count the customers and new entrants in each segment at every month end up to ``as_of``.

    Customers with identical segment histories are aggregated before exploding by month, which
    avoids cross joining the full dimension with the months.
    """
    month_ends = dates.where(
        (F.col("date") == F.last_day("date")) & (F.col("date") <= as_of)
    )
    months = [row[0] for row in month_ends.select(month_number("date")).collect()]
    histories = _build_segment_histories(
        customers, min(months, default=0) - 1, max(months, default=0)
    )

    def get_segment_at(month: Column) -> Column:
        active_intervals = F.filter(
            "course",
            lambda interval: month.between(interval["first"], interval["last"]),
        )
        return F.get(active_intervals, 0)["standing"]

    month = F.col("month")
    return (
        histories.groupBy("course")
        .count()
        .withColumn("month", F.explode(F.lit(months).cast("array<int>")))
        .withColumns(
            {"now": get_segment_at(month), "before": get_segment_at(month - 1)}
        )
        .where("now IS NOT NULL")
        .groupBy(
            F.last_day(month_start(month)).alias("month_end"),
            F.col("now.segment").alias("segment"),
        )
        .agg(
            F.sum("count").alias("customers"),
            F.expr("sum(if(now <=> before, 0, count)) AS entered"),
        )
    )


def find_identity_clusters(
    customers: DataFrame, max_customers: int = MAX_CUSTOMERS_PER_CONTACT
) -> DataFrame:
    """Cluster customers linked directly or transitively by a shared email or phone.

    The cluster ID is the lowest customer ID in the cluster.
    """
    contact = F.posexplode(F.array(match_key("email"), match_key("phone"))).alias(
        "kind", "contact"
    )
    customer_contacts = (
        customers.select("customer_id", contact).where("contact != ''").distinct()
    )
    shared_contacts = (
        customer_contacts.groupBy("kind", "contact")
        .agg(F.count("*").alias("holders"), F.min("customer_id").alias("first_holder"))
        .where(F.col("holders").between(2, max_customers))
    )
    edges = skew_join(customer_contacts, shared_contacts, ["kind", "contact"])
    find_components = partial(
        connected_components, edges, "customer_id", "first_holder"
    )
    clusters = scratch.materialize_and_clean_up(
        customers.sparkSession, find_components
    ).rows.toDF("customer_id", "cluster_id")
    cluster_counts = clusters.groupBy("cluster_id").agg(F.count("*").alias("others"))
    all_customers = (
        customers.select("customer_id").distinct().join(clusters, "customer_id", "left")
    )
    all_customers = all_customers.withColumn(
        "cluster_id", F.coalesce("cluster_id", "customer_id")
    )
    return skew_join(all_customers, cluster_counts, "cluster_id", "left").select(
        "customer_id", "cluster_id", (zero_if_null("others") + 1).alias("cluster_size")
    )


def _get_versions_as_of(customer_dates: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the version in effect for each (customer, date) pair in ``customer_dates``.

    Each validity interval is split into aligned bins of 1, 2, 4, ... days, at most two per size, and each
    date falls in one bin per size. This turns the range join into an equi-join without exploding by day.
    """
    saved_dates = scratch.save(
        customer_dates,
        first=F.min(F.unix_date("date")),
        last=F.max(F.unix_date("date")),
    )
    min_day, max_day = (saved_dates.figures[name] or 0 for name in ("first", "last"))
    num_days = max_day - min_day + 1
    bin_size = F.explode(
        F.lit([1 << level for level in range(num_days.bit_length())])
    ).alias("size")
    intervals = versions.select("*", bin_size).selectExpr(
        "*",
        f"(greatest(unix_date(effective_date) - {min_day}, 0) + size - 1) div size AS low",
        f"least(unix_date(expiry_date) - {min_day}, {num_days}) div size AS high",
    )
    edge_bins = F.expr(
        "array_compact(array(if(low % 2 = 1, low, NULL), if(high % 2 = 1, high - 1, NULL)))"
    )
    version_bins = (
        intervals.where("low < high")
        .withColumn("block", F.explode(edge_bins))
        .groupBy("customer_id", "size", "block")
    )
    version_bins = version_bins.agg(
        F.max(F.struct("customer_key", "segment")).alias("version")
    )
    date_bins = saved_dates.rows.select("*", bin_size).withColumn(
        "block", F.expr(f"(unix_date(date) - {min_day}) div size")
    )
    matches = date_bins.join(version_bins, ["customer_id", "size", "block"])
    return matches.groupBy("customer_id", "date").agg(
        F.max("version").alias("version_of_day")
    )


def _build_segment_histories(
    customers: DataFrame, first_month: int, last_month: int
) -> DataFrame:
    """Collect the month-end intervals covered by each customer's versions, highest surrogate key first.

    Identical intervals are deduplicated before collecting, so the date range bounds the array size.
    """
    intervals = (
        customers.withColumn(
            "first", F.greatest(month_number("effective_date"), F.lit(first_month))
        )
        .withColumn("last", F.least(month_number("expiry_date") - 1, F.lit(last_month)))
        .where("first <= last")
    )
    intervals = top_per_key(
        intervals, ["customer_id", "first", "last"], [F.desc("customer_key")], 1
    )
    interval = F.struct("first", "last", F.struct("segment").alias("standing")).alias(
        "span"
    )
    sorted_history = F.sort_array(
        F.collect_list(F.struct("customer_key", interval)), asc=False
    )
    return intervals.groupBy("customer_id").agg(sorted_history["span"].alias("course"))
