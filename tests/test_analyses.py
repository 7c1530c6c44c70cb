"""Edge-case tests for the business rules in the analytics queries, with hand-computed expected results."""

import json
from datetime import date, timedelta

import pytest

from starmart.analytics import queries
from tests.building import (
    customer,
    make_web_event,
    collect_sorted,
    product,
    make_sale,
    make_inventory_snapshot,
)


@pytest.fixture
def analyse(spark, folder_of):
    return lambda query, **tables: query(spark, folder_of(**tables))


def test_campaign_attribution_window_is_exactly_fourteen_days(analyse):
    def make_touchpoint(seq, customer_id, timestamp, campaign):
        return make_web_event(
            seq,
            customer_id=customer_id,
            event_timestamp=timestamp,
            event_metadata=json.dumps({"campaign": campaign}),
        )

    def make_purchase(seq, customer_id):
        return make_web_event(
            seq,
            customer_id=customer_id,
            event_type="purchase",
            event_metadata=f'{{"order_number": "O{seq}"}}',
        )

    events = [
        *(
            make_purchase(seq, customer_id)
            for seq, customer_id in enumerate(["A", "B", "C", None], start=1)
        ),
        make_touchpoint(11, "a", "2025-05-06T10:00:00Z", "on the edge"),
        make_touchpoint(12, "A", "2025-05-20T10:00:00.000001Z", "too late"),
        make_touchpoint(13, "B", "2025-05-06T09:59:59.999999Z", "too early"),
        make_touchpoint(14, "C", "2025-05-20T10:00:00Z", "loses the tie"),
        make_touchpoint(15, "C", "2025-05-20T10:00:00Z", "wins the tie"),
        make_touchpoint(16, None, "2025-05-19T10:00:00Z", "anonymous"),
    ]
    sales = [
        make_sale(1, order_number="o1"),
        make_sale(2, order_number="O1 "),
        make_sale(3, order_number="O2", total_amount=7),
    ]
    attribution_df = analyse(
        queries.web_campaign_attribution, stg_web_events=events, fact_sales=sales
    )
    assert collect_sorted(attribution_df) == [
        (None, 2, 7),
        ("on the edge", 1, 20),
        ("wins the tie", 1, 0),
    ]


def test_funnel_counts_only_steps_completed_in_order(analyse):
    event_types = {
        "v": "page_view",
        "a": "add_to_cart",
        "c": "checkout",
        "p": "purchase",
    }
    steps = [
        (session, step)
        for session in ("vacp", "pcavacp", "vapc", "vcap", "avcp", "acp")
        for step in session
    ]
    events = [
        make_web_event(seq, session_id=session, event_type=event_types[step])
        for seq, (session, step) in enumerate(steps)
    ]
    assert collect_sorted(
        analyse(queries.web_conversion_funnel, stg_web_events=events)
    ) == [(None, 6, 5, 4, 3, 2, 1 / 3)]


def test_tied_customers_get_equal_rfm_scores(analyse):
    purchases = [
        (20250531, 10),
        (20250531, 10),
        (20250531, 10),
        (20250530, 20),
        (20250501, 30),
    ]
    sales = [
        make_sale(key, customer_key=key, date_key=date_key, total_amount=amount)
        for key, (date_key, amount) in enumerate(purchases)
    ]
    sales += [
        make_sale(8, customer_key=3, total_amount=0, order_number="O1"),
        make_sale(9, customer_key=0, date_key=20250601),
    ]
    scores_df = analyse(
        queries.customer_rfm_scores,
        fact_sales=sales,
        dim_customer=list(map(customer, range(6))),
    )
    assert collect_sorted(
        scores_df, "customer_id", "r_score", "f_score", "m_score"
    ) == [
        ("C0", 3, 1, 1),
        ("C1", 3, 1, 1),
        ("C2", 3, 1, 1),
        ("C3", 2, 5, 4),
        ("C4", 1, 1, 5),
    ]


def test_abc_class_changes_when_preceding_revenue_share_reaches_80_or_95_percent(
    analyse,
):
    sales = [
        make_sale(key, product_key=key, total_amount=revenue)
        for key, revenue in enumerate([40, 40, 15, 5, -3])
    ]
    assert collect_sorted(
        analyse(
            queries.product_abc_classes,
            fact_sales=sales,
            dim_product=list(map(product, range(6))),
        )
    ) == [
        ("P0", 40, 1, 0.4, "A"),
        ("P1", 40, 2, 0.8, "A"),
        ("P2", 15, 3, 0.95, "B"),
        ("P3", 5, 4, 1.0, "C"),
        ("P4", -3, None, None, "C"),
        ("P5", 0, None, None, "C"),
    ]


@pytest.mark.parametrize("later_versions", [0, 30])
def test_point_in_time_join_picks_highest_key_when_versions_overlap(
    analyse, later_versions
):
    validity_ranges = {
        1: ("2024-01-01", "2024-06-01"),
        2: ("2024-02-01", "2024-03-01"),
        3: ("2024-02-10", "2024-02-10"),
    }
    validity_ranges |= {
        10 + n: (date(2025, 1, 1) + timedelta(n), None) for n in range(later_versions)
    }
    versions = [
        customer(key, "C", effective_date=start, expiry_date=end)
        for key, (start, end) in validity_ranges.items()
    ]
    date_keys = [
        20231231,
        20240101,
        20240201,
        20240210,
        20240229,
        20240301,
        20240531,
        20240601,
    ]
    sales = [
        make_sale(key, date_key=date_key) for key, date_key in enumerate(date_keys)
    ]
    result_df = analyse(
        queries.sales_version_at_order_date, fact_sales=sales, dim_customer=versions
    )
    assert [key for _, key in collect_sorted(result_df, "sales_key", "valid_key")] == [
        None,
        1,
        2,
        2,
        2,
        1,
        1,
        None,
    ]


def test_json_metadata_allows_duplicate_keys_and_arbitrarily_large_numbers(analyse):
    json_strings = [
        '{"tier": "premium", "features": [{"k": 1, "k": 2}, 2], "tags": ["a", {"k": 1, "k": 2}]}',
        '{"tier": 1, "tier": [{"k": 1, "k": 2}, "premium"], "tags": [1e400, "b:", ":", "\\ud83d\\ude00\\/\\n"]}',
    ]
    products = [
        product(key, metadata=metadata) for key, metadata in enumerate(json_strings)
    ]
    assert collect_sorted(
        analyse(queries.product_json_contains, dim_product=products)
    ) == [
        (0, "P0", '["a",{"k":1,"k":2}]', 2),
        (1, "P1", '[1e400,"b:",":","😀/\\n"]', None),
    ]


def test_turnover_uses_last_snapshot_of_each_month(analyse):
    stock_levels = [(20240531, 999), (20240601, 20), (20250515, 999), (20250531, 40)]
    snapshots = [
        make_inventory_snapshot(
            key, snapshot_date_key=date_key, quantity_on_hand=qty, unit_cost=2
        )
        for key, (date_key, qty) in enumerate(stock_levels)
    ]
    sales = [
        make_sale(1, cost_amount=30, profit_amount=5),
        make_sale(2),
        make_sale(3, date_key=20250601, cost_amount=999),
    ]
    tables = {
        "fact_inventory": snapshots,
        "fact_sales": sales,
        "dim_product": [product(1), product(2)],
    }
    turnover_df = analyse(queries.inventory_turnover, **tables).drop("category")
    assert collect_sorted(turnover_df) == [
        ("P1", 30, 5, 2, 10.0, 3.0, 0.5),
        ("P2", 0, 0, 0, 0.0, None, None),
    ]


def test_cart_is_abandoned_after_seven_days_without_purchase(analyse):
    cart_fields = {
        "event_type": "add_to_cart",
        "customer_id": "c",
        "event_metadata": '{"product_id":0,"product_id":"p1"}',
    }
    days = ["04-07", "04-08", "04-15", "04-16", "05-24", "05-25"]
    abandoned_df = analyse(
        queries.web_abandoned_carts,
        stg_web_events=[
            make_web_event(seq, event_timestamp=f"2025-{day}T23:59:59Z", **cart_fields)
            for seq, day in enumerate(days)
        ],
        fact_sales=[
            make_sale(1, date_key=20250415),
            make_sale(2, date_key=20250417, quantity=0),
        ],
        dim_customer=[customer(1, "C", is_current=False), customer(2, "C")],
        dim_product=[product(1)],
    )
    expected = [(0, 2, date(2025, 4, 15)), (3, 2, None), (4, 2, None)]
    assert (
        collect_sorted(abandoned_df, "ingest_seq", "customer_key", "bought_later_on")
        == expected
    )
