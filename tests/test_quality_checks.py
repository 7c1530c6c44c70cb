"""Tests for the nine data quality checks, using hand-computed expected results."""

import pytest

from starmart.quality import queries
from tests.building import (
    make_customer_change,
    customer,
    make_web_event,
    collect_sorted,
    location,
    product,
    make_sale,
    make_inventory_snapshot,
    make_staged_sale,
    make_stock_count,
)

DIMENSIONS = {
    "dim_customer": [
        customer(1),
        customer(2, is_current=False),
        customer(3, is_current=None),
    ],
    "dim_product": [product(1, is_active=False)],
    "dim_location": [location(1)],
}


@pytest.fixture
def check(spark, folder_of):
    return lambda query, **tables: query(spark, folder_of(**tables))


def test_not_null_check_counts_every_null_and_ignores_blank_strings(check):
    staged_sales = [
        make_staged_sale(5, None),
        make_staged_sale(3, None, quantity=None),
        make_staged_sale(4, " "),
    ]
    result_df = check(
        queries.not_null_check,
        stg_sales_raw=staged_sales,
        stg_web_events=[make_web_event(7, event_type=None)] * 2,
    )
    assert collect_sorted(result_df, "count(*)", "count(first_seq)") == [(18, 3)]
    assert collect_sorted(result_df.where("null_count > 0")) == [
        ("stg_sales_raw", "quantity", 3, 1, 3),
        ("stg_sales_raw", "transaction_id", 3, 2, 3),
        ("stg_web_events", "event_type", 2, 2, 7),
    ]


def test_unique_key_check_matches_normalized_keys_but_not_nulls_or_leading_spaces(
    check,
):
    staged_sales = [
        make_staged_sale(seq, transaction_id)
        for seq, transaction_id in enumerate(["A", " A", "á ", None, None, "a"])
    ]
    stock_counts = [
        make_stock_count(1),
        make_stock_count(1),
        make_stock_count(2, location_id="L2"),
    ] + [make_stock_count(3, product_id=None)] * 2
    result_df = check(
        queries.unique_key_check,
        stg_sales_raw=staged_sales,
        stg_inventory_raw=stock_counts,
    )
    assert collect_sorted(result_df) == [
        ("stg_inventory_raw", 1, 1, 2),
        ("stg_sales_raw", 0, 5, 3),
    ]


def test_foreign_key_check_accepts_any_dimension_row_and_skips_nulls(check):
    sales = [
        make_sale(1, customer_key=2),
        make_sale(2, customer_key=9),
        make_sale(3, customer_key=9, date_key=0),
    ]
    events = [
        make_web_event(seq, customer_id=customer_id)
        for seq, customer_id in enumerate([None, "c2 ", "X", "x"])
    ]
    facts = {
        "fact_sales": sales,
        "fact_inventory": [make_inventory_snapshot(1, location_key=8)],
    }
    result_df = check(
        queries.foreign_key_check, stg_web_events=events, **facts, **DIMENSIONS
    )
    assert result_df.count() == 9
    assert collect_sorted(result_df.where("orphan_rows > 0")) == [
        ("fact_inventory", "location_key", 1, 1, 1),
        ("fact_sales", "customer_key", 3, 2, 1),
        ("fact_sales", "date_key", 3, 1, 1),
        ("stg_web_events", "customer_id", 3, 2, 1),
    ]


def test_column_domain_check_boundary_values(check):
    staged_sales = [
        make_staged_sale(
            1, "😀" * 100, unit_price="99999999.99", total_amount="-9999999999.99"
        ),
        make_staged_sale(
            2, "x" * 100 + " ", unit_price="-100000000", total_amount="10000000000"
        ),
    ]
    events = [make_web_event(3, event_metadata="")] * 2 + [
        make_web_event(4, event_metadata="null")
    ]
    feeds = {
        "stg_sales_raw": staged_sales,
        "stg_web_events": events,
        "stg_customer_changes": [make_customer_change(5, state="s" * 51)],
    }
    assert collect_sorted(check(queries.column_domain_check, **feeds)) == [
        ("stg_customer_changes", 5, "state", "TOO_LONG", 51),
        ("stg_sales_raw", 2, "total_amount", "OVERFLOW", None),
        ("stg_sales_raw", 2, "transaction_id", "TOO_LONG", 101),
        ("stg_sales_raw", 2, "unit_price", "OVERFLOW", None),
        ("stg_web_events", 3, "event_metadata", "INVALID_JSON", None),
    ]


def test_unmatched_lines_flag_failed_lookups(check):
    staged_sales = [
        make_staged_sale(1, "A", quantity=0, customer_id="ç1 "),
        make_staged_sale(2, "B", order_date=None, customer_id="C3"),
        make_staged_sale(3, "C", customer_id=None, product_id=" P1", location_id=""),
    ]
    assert collect_sorted(
        check(queries.sales_unmatched_lines, stg_sales_raw=staged_sales, **DIMENSIONS)
    ) == [
        (2, "B", 10, True, True, True, False, False),
        (3, "C", 10, False, True, False, True, True),
    ]


def test_customer_history_check_detects_each_scd2_violation(check):
    def make_history(customer_id, key, expiry_date, **second_version_overrides):
        first_version = customer(
            key, customer_id, expiry_date=expiry_date, is_current=expiry_date is None
        )
        return [
            first_version,
            customer(
                key + 1,
                customer_id,
                **{"effective_date": "2024-01-01", "version": 2}
                | second_version_overrides
            ),
        ]

    versions = [
        *make_history("sound", 10, "2024-01-01"),
        *make_history("zero-length", 20, "2023-01-01", effective_date="2023-01-01"),
        *make_history("gap", 30, "2023-12-31", version=3),
        *make_history("overlap", 40, "2024-01-02", is_current=None),
        *make_history("unclosed", 50, None),
    ]
    assert collect_sorted(
        check(queries.customer_history_check, dim_customer=versions)
    ) == [
        ("gap", "DATE_GAP", 2),
        ("gap", "VERSION_GAP", 2),
        ("overlap", "DATE_OVERLAP", 2),
        ("overlap", "NO_CURRENT", 2),
        ("unclosed", "DATE_OVERLAP", 2),
        ("unclosed", "MANY_CURRENT", 2),
    ]


def test_product_catalog_check_reports_each_issue(check):
    valid_attrs = {
        "unit_cost": 5,
        "unit_price": 5,
        "category": "Tools",
        "discontinue_date": "2025-06-01",
    }
    invalid_attrs = valid_attrs | {
        "unit_price": "4.99",
        "discontinue_date": "2025-05-31",
        "metadata": "{",
    }
    result_df = check(
        queries.product_catalog_check,
        dim_product=[
            product(1, **valid_attrs),
            product(2, **invalid_attrs),
            product(3),
        ],
    )
    assert collect_sorted(result_df, "product_key", "issue") == [
        (2, "ACTIVE_PAST_DISCONTINUE_DATE"),
        (2, "INVALID_METADATA"),
        (2, "PRICE_BELOW_COST"),
        (3, "NO_CATEGORY"),
        (3, "NO_COST"),
        (3, "NO_PRICE"),
    ]


def test_load_lag_counts_sales_as_late_from_start_of_next_month(check):
    load_timestamps = ["2025-04-30T23:59:59Z", "2025-05-01T00:00:00Z", None]
    sales = [
        make_sale(key, created_at=timestamp, total_amount=10**key)
        for key, timestamp in enumerate(load_timestamps)
    ]
    assert collect_sorted(check(queries.sales_load_lag, fact_sales=sales)) == [
        (2025, 4, 3, 1, 10, 15.5, 16)
    ]


def test_revenue_reconciliation_splits_by_customer_status(check):
    sales = [
        make_sale(key, customer_key=key, total_amount=10**key) for key in (1, 2, 3, 4)
    ]
    sales += [make_sale(5, product_key=9, date_key=0, total_amount=7)]
    assert collect_sorted(
        check(queries.revenue_reconciliation, fact_sales=sales, **DIMENSIONS)
    ) == [
        (None, None, 1, 7, 7, 0, 0, 7),
        (2025, 4, 4, 11110, 10, 1100, 10000, 0),
    ]
