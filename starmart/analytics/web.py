"""Session, funnel, page and campaign analytics. All functions expect deduplicated events.

A crawler session or kiosk account can cause heavy data skew, so the events of a session or
customer are never sorted or collected in a single task.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import utc_day
from starmart.functions.json import json_string, with_json_fields
from starmart.functions.measures import (
    active_seconds,
    first_non_null,
    last_non_null,
    total,
)
from starmart.functions.text import match_key, strip_query_and_fragment
from starmart.operators.dedupe import first_per_key
from starmart.operators.joins import prefilter_by_batch_keys, skew_join
from starmart.operators.ordered import with_running_aggregates
from starmart.operators.stack import union_by_name
from starmart.operators.star import (
    join_date_dimension,
    lookup_dimension,
    with_customer_match_key,
)
from starmart.sources import scratch

# Funnel event types, in step order.
PAGE_VIEW = "page_view"
ADD_TO_CART = "add_to_cart"
CHECKOUT = "checkout"
PURCHASE = "purchase"


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Return each session's time range, customer, entry and exit pages, active time and purchase flag."""
    return (
        _get_session_events(events)
        .groupBy("session_id")
        .agg(
            F.min("event_timestamp").alias("started_at"),
            F.max("event_timestamp").alias("ended_at"),
            F.count("*").alias("event_count"),
            F.count_if(_is_event_type(PAGE_VIEW)).alias("page_views"),
            last_non_null("customer_id", F.col("moment")).alias("customer_id"),
            first_non_null("page_url", F.col("moment")).alias("entry_url"),
            last_non_null("page_url", F.col("moment")).alias("exit_url"),
            active_seconds().alias("active_seconds"),
            F.bool_or(_is_event_type(PURCHASE)).alias("purchased"),
        )
    )


def compute_conversion_funnel(events: DataFrame) -> DataFrame:
    """Count the sessions per device type that reach page view, cart, checkout and purchase in that order.

    A session completes the funnel if its first add-to-cart after its first view precedes its last checkout
    before its last purchase. This lets two aggregations replace a sequential scan of each session.
    """
    steps = scratch.save(
        _get_session_events(events).select(
            "session_id", "moment", "event_type", "device_type"
        )
    ).rows
    sort_key = F.col("moment")
    session_bounds = scratch.save(
        steps.groupBy("session_id").agg(
            F.min_by("device_type", sort_key).alias("device_type"),
            F.min(F.when(_is_event_type(PAGE_VIEW), sort_key)).alias("first_view"),
            F.max(F.when(_is_event_type(PURCHASE), sort_key)).alias("last_purchase"),
        )
    ).rows
    mid_funnel_steps = steps.where(
        _is_event_type(ADD_TO_CART) | _is_event_type(CHECKOUT)
    ).drop("device_type")
    funnel_progress = (
        skew_join(mid_funnel_steps, session_bounds, "session_id")
        .groupBy("session_id", "device_type")
        .agg(
            F.min(
                F.when(
                    _is_event_type(ADD_TO_CART) & (sort_key > F.col("first_view")),
                    sort_key,
                )
            ).alias("first_cart"),
            F.max(F.when(_is_event_type(CHECKOUT), sort_key)).alias("last_checkout"),
            F.max(
                F.when(
                    _is_event_type(CHECKOUT) & (sort_key < F.col("last_purchase")),
                    sort_key,
                )
            ).alias("last_paid_checkout"),
        )
    )
    return (
        union_by_name([session_bounds, funnel_progress.drop("session_id")])
        .groupBy("device_type")
        .agg(
            F.count("session_id").alias("sessions"),
            F.count("first_view").alias("viewed"),
            F.count("first_cart").alias("carted"),
            F.count_if(F.col("first_cart") < F.col("last_checkout")).alias(
                "checked_out"
            ),
            F.count_if(F.col("first_cart") < F.col("last_paid_checkout")).alias(
                "purchased"
            ),
        )
        .withColumn("conversion", F.col("purchased") / F.col("sessions"))
    )


def compute_page_engagement(events: DataFrame) -> DataFrame:
    """Compute views, sessions, mean duration and mean scroll depth per page. Means ignore out-of-range values."""
    duration = F.col("duration_seconds")
    scroll_depth = F.col("scroll_depth_percent")
    return (
        events.where(_is_event_type(PAGE_VIEW) & F.isnotnull("page_url"))
        .groupBy(strip_query_and_fragment("page_url").alias("page"))
        .agg(
            F.count("*").alias("views"),
            F.count_distinct("session_id").alias("sessions"),
            F.avg(F.when(duration >= 0, duration)).alias("avg_seconds"),
            F.avg(F.when(scroll_depth.between(0, 100), scroll_depth)).alias(
                "avg_scroll"
            ),
        )
    )


def attribute_orders_to_campaigns(
    events: DataFrame, sales: DataFrame, lookback: timedelta
) -> DataFrame:
    """Aggregate web orders and their warehouse revenue by campaign, using last-touch attribution.

    Orders with no campaign touch in the ``lookback`` window are grouped under a null campaign.
    """
    parsed_events = with_json_fields(
        events, "event_metadata", "campaign", "order_number"
    ).select(
        "ingest_seq",
        F.unix_micros("event_timestamp").alias("micros"),
        match_key("customer_id").alias("customer_match"),
        json_string("campaign").alias("campaign"),
        F.when(_is_event_type(PURCHASE), json_string("order_number")).alias(
            "order_number"
        ),
    )
    saved_events = scratch.save(
        parsed_events.dropna(how="all", subset=["campaign", "order_number"]),
        orders=F.count("order_number"),
    )
    purchases = _with_order_join_key(saved_events.rows).drop("campaign")
    touches = saved_events.rows.dropna(subset=["campaign", "customer_match"])

    # On timestamp ties, touches sort before orders.
    timeline = with_running_aggregates(
        union_by_name(
            [touches, first_per_key(purchases, ["order_match"], "micros", "ingest_seq")]
        ),
        ["customer_match"],
        ["micros", F.isnotnull("order_match"), "ingest_seq"],
        latest={
            "touch": F.when(F.isnotnull("campaign"), F.struct("micros", "campaign"))
        },
        at_most=saved_events.count + saved_events.figures["orders"],
        reread_by="ingest_seq",
    )
    is_within_window = F.col("touch.micros") >= F.col("micros") - lookback // timedelta(
        microseconds=1
    )
    attributed_orders = timeline.where("order_match IS NOT NULL").select(
        "order_match",
        F.when(is_within_window, F.col("touch.campaign")).alias("campaign"),
    )
    revenue = (
        prefilter_by_batch_keys(
            _with_order_join_key(sales),
            purchases,
            "order_match",
            saved_events.figures["orders"],
        )
        .groupBy("order_match")
        .agg(F.sum("total_amount").alias("revenue"))
    )
    return (
        attributed_orders.join(revenue, "order_match", "left")
        .groupBy("campaign")
        .agg(
            F.count("*").alias("orders"),
            total("revenue").cast("decimal(22,2)").alias("revenue"),
        )
    )


def find_abandoned_carts(
    events: DataFrame,
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    dates: DataFrame,
    as_of: date,
    window_days: int,
) -> DataFrame:
    """Return known customers' add-to-cart events with no matching purchase in any channel within ``window_days``.

    Events whose window has not elapsed by ``as_of`` are excluded.
    """
    customers = with_customer_match_key(customers)
    cart_adds = with_json_fields(
        events.where(_is_event_type(ADD_TO_CART)), "event_metadata", "product_id"
    )
    cart_adds = cart_adds.withColumns(
        {"product_id": json_string("product_id"), "date": utc_day("event_timestamp")}
    )
    cart_adds = lookup_dimension(
        cart_adds.where(F.col("date") <= as_of - timedelta(window_days)),
        products,
        "product_id",
        "product_key",
    )
    latest_keys = customers.groupBy("customer_match").agg(
        F.max("customer_key").alias("customer_key")
    )
    join_keys = ["customer_match", "product_key"]
    cart_adds = skew_join(
        with_customer_match_key(cart_adds.where("product_key IS NOT NULL")),
        latest_keys,
        "customer_match",
    )
    cart_adds = scratch.save(
        cart_adds.select(
            *join_keys, "date", "ingest_seq", "customer_key", "event_timestamp"
        )
    )

    versions = customers.select("customer_key", "customer_match")
    purchases = skew_join(
        join_date_dimension(sales.where("quantity > 0"), dates, "date"),
        versions,
        "customer_key",
    )
    purchases = (
        prefilter_by_batch_keys(purchases, cart_adds.rows, join_keys, cart_adds.count)
        .select(*join_keys, "date")
        .distinct()
    )
    # Dates sort descending, so the last purchase seen before a cart add is the earliest on or after its date.
    is_cart_add = F.isnotnull("ingest_seq")
    timeline = with_running_aggregates(
        union_by_name([purchases, cart_adds.rows]),
        join_keys,
        [-F.unix_date("date"), is_cart_add],
        latest={"bought_later_on": F.when(~is_cart_add, F.col("date"))},
    )
    is_within_window = (
        F.datediff("bought_later_on", "date") <= window_days
    ).eqNullSafe(True)
    return timeline.where(is_cart_add & ~is_within_window).selectExpr(
        "ingest_seq",
        "customer_key",
        "product_key",
        "event_timestamp AS added_at",
        "bought_later_on",
    )


def _is_event_type(event_type: str) -> Column:
    return F.col("event_type") == event_type


def _get_session_events(events: DataFrame) -> DataFrame:
    """Filter to events with a session ID and add ``moment``, the sort key within a session."""
    return events.where("session_id IS NOT NULL").withColumn(
        "moment", F.struct("event_timestamp", "ingest_seq")
    )


def _with_order_join_key(df: DataFrame) -> DataFrame:
    return df.where("order_number IS NOT NULL").withColumn(
        "order_match", match_key("order_number")
    )
