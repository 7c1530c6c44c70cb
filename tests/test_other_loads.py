"""Tests for the product, inventory, web event and date dimension loads against hand-computed results."""

from datetime import date

import pytest

from starmart import schemas as t
from starmart.loads.date_dimension import build_date_dimension, extend_calendar
from starmart.loads.inventory import load_inventory
from starmart.loads.members import add_members
from starmart.loads.products import update_products
from starmart.loads.records import DuplicateIngestSeqError
from starmart.loads.web_events import archive_events, load_events
from tests.building import (
    RUN,
    make_calendar,
    contents,
    customer,
    make_web_event,
    make_df,
    collect_sorted,
    location,
    product,
    make_inventory_snapshot,
    make_stock_count,
)

PAST = "2020-01-01"
TODAY = "2025-05-31"
FUTURE = "2025-06-01"


def test_discontinue_rule_applies_after_each_update_and_never_reactivates(warehouse_of):
    cases = {
        1: (None, [{"discontinue_date": TODAY}], False),
        2: (None, [{"discontinue_date": FUTURE}], True),
        3: (PAST, [], True),
        4: (PAST, [{}], False),
        5: (PAST, [{"is_active": True}, {"discontinue_date": FUTURE}], False),
        6: (PAST, [{}, {"discontinue_date": FUTURE}, {"is_active": True}], True),
        7: (None, [{}], True),
    }
    updates = [
        {"product_id": f"p{key}"} | values
        for key, case in cases.items()
        for values in case[1]
    ]
    warehouse = warehouse_of(
        dim_product=[
            product(key, discontinue_date=case[0], metadata="{}")
            for key, case in cases.items()
        ],
        stg_product_updates=[
            {"ingest_seq": seq} | update for seq, update in enumerate(updates)
        ],
    )
    for counts in ((9, 5, 0), (0, 0, 9)):
        expected = dict(
            zip(("updates", "products_changed", "passed_over"), counts, strict=True)
        )
        assert (
            warehouse.run(update_products, warehouse.read(t.STG_PRODUCT_UPDATES), RUN)
            == expected
        )
        products = collect_sorted(
            warehouse.read(t.DIM_PRODUCT),
            "product_key",
            "is_active",
            "isnull(updated_at)",
            "metadata",
        )
        assert products == [
            (key, case[2], key in (3, 7), "{}") for key, case in cases.items()
        ]
    duplicate_seq_df = make_df(
        warehouse.spark, t.STG_PRODUCT_UPDATES, [{"ingest_seq": 0, "product_id": "P2"}]
    )
    with pytest.raises(DuplicateIngestSeqError):
        warehouse.run(update_products, duplicate_seq_df, RUN)


def test_add_members_assigns_keys_and_defaults_and_preserves_existing_rows(
    spark, warehouse_of
):
    warehouse = warehouse_of(dim_location=[location(7)])
    rows = [
        ("l7 ", "Renamed"),
        ("l9", None),
        ("L8", "Eighth"),
        ("L9", "Ninth"),
        ("l8", "Eighth"),
    ]
    staged_rows = [
        {"ingest_seq": seq, "location_id": row[0], "location_name": row[1]}
        for seq, row in enumerate(rows)
    ]
    staged_df = make_df(spark, t.STG_NEW_LOCATIONS, staged_rows)
    for expected in ({"added": 2, "declined": 3}, {"added": 0, "declined": 0}):
        assert warehouse.run(add_members, t.DIM_LOCATION, staged_df, RUN) == expected
    assert collect_sorted(
        warehouse.read(t.DIM_LOCATION),
        "location_key",
        "location_id",
        "location_name",
        "is_active",
    ) == [
        (7, "L7", "Store 7", None),
        (8, "L8", "Eighth", True),
        (9, "L9", "Ninth", True),
    ]
    rejected_rows = collect_sorted(
        warehouse.read(t.DECLINED_LOCATIONS), "ingest_seq", "reason"
    )
    assert rejected_rows == [
        (0, "Id is already known"),
        (1, "Required value is null"),
        (4, "Id is already known"),
    ]


def test_load_inventory_keeps_latest_valid_count_and_is_idempotent(warehouse_of):
    stock_counts = [
        make_stock_count(1, quantity_on_hand=9),
        make_stock_count(2, quantity_on_hand=-2, unit_cost="1.50"),
        make_stock_count(3, quantity_on_hand=None),
        make_stock_count(4, snapshot_date="2025-04-30", quantity_reserved=1),
        make_stock_count(5, snapshot_date="1999-01-01"),
        make_stock_count(6, product_id="P9"),
        make_stock_count(7, location_id=" L1"),
        make_stock_count(8, quantity_on_hand=-(2**31), quantity_reserved=1),
    ]
    warehouse = warehouse_of(
        dim_product=[product(1)],
        dim_location=[location(1)],
        fact_inventory=[make_inventory_snapshot(40, reorder_point=3)],
        stg_inventory_raw=stock_counts * 2,
    )
    for _ in range(2):
        warehouse.run(load_inventory, warehouse.read(t.STG_INVENTORY), RUN)
        columns = (
            "inventory_key",
            "quantity_on_hand",
            "quantity_available",
            "inventory_value",
            "reorder_point",
        )
        assert collect_sorted(warehouse.read(t.FACT_INVENTORY), *columns) == [
            (40, -2, None, -3, None),
            (41, 5, 4, None, None),
        ]
        assert collect_sorted(
            warehouse.read(t.QUARANTINED_INVENTORY), "ingest_seq", "reason"
        ) == [
            (3, "Required value is null"),
            (5, "Day is not in the calendar"),
            (6, "Unknown product"),
            (7, "Unknown location"),
            (8, "Value does not fit"),
        ]


def test_load_events_deduplicates_keeping_first_valid_record(warehouse_of):
    # Synthetic events, some deliberately malformed.
    events = [
        make_web_event(1, event_id="a", event_metadata='{"cut": '),
        make_web_event(2, event_id="A ", customer_id="c1"),
        make_web_event(3, event_id="a", event_timestamp="2024-01-01T00:00:00Z"),
        make_web_event(4, customer_id="C9", event_timestamp="2025-04-30T23:59:59Z"),
        make_web_event(5, event_type=None),
        make_web_event(6, event_timestamp="2099-01-01T00:00:00Z"),
        make_web_event(7, page_url="/" * 501),
    ]
    warehouse = warehouse_of(dim_customer=[customer(1)], stg_web_events=events * 2)
    for expected in (
        {"inserted": 2, "quarantined": 4},
        {"inserted": 0, "quarantined": 0},
    ):
        assert (
            warehouse.run(load_events, warehouse.read(t.STG_WEB_EVENTS), RUN)
            == expected
        )
    facts = collect_sorted(
        warehouse.read(t.FACT_WEB_EVENTS), "event_id", "date_key", "customer_key"
    )
    assert facts == [("A ", 20250520, 1), ("E4", 20250430, None)]
    assert collect_sorted(
        warehouse.read(t.QUARANTINED_WEB_EVENTS), "ingest_seq", "reason"
    ) == [
        (1, "Metadata is not valid JSON"),
        (5, "Required value is null"),
        (6, "Day is not in the calendar"),
        (7, "Value does not fit"),
    ]


def test_archive_stores_raw_events_partitioned_by_month(warehouse_of):
    # Synthetic events with deliberately malformed metadata and a far-future timestamp.
    warehouse = warehouse_of(
        stg_web_events=[
            make_web_event(1, event_metadata="{"),
            make_web_event(2, event_timestamp="2099-01-01T00:00:00Z"),
        ]
    )
    raw_df = warehouse.read(t.STG_WEB_EVENTS)
    assert [warehouse.run(archive_events, raw_df) for _ in range(2)] == [
        {"archived": 2},
        {"archived": 0},
    ]
    assert contents(warehouse.read(t.WEB_EVENT_ARCHIVE).drop("date_key")) == contents(
        raw_df
    )
    (file,) = (
        warehouse.tables()
        .read_period(t.WEB_EVENT_ARCHIVE, first=date(2026, 1, 1))
        .inputFiles()
    )
    assert "year_month=209901" in file


def test_date_dimension_matches_standard_library(spark):
    start_date = date(2019, 12, 20)
    end_date = date(2021, 2, 10)
    assert contents(build_date_dimension(spark, start_date, end_date, 2)) == contents(
        make_df(spark, t.DIM_DATE, make_calendar(start_date, end_date))
    )


@pytest.mark.parametrize(
    ("start_month", "expected"),
    [(1, [(2024, 3), (2024, 4)]), (10, [(2024, 4), (2025, 1)]), (12, [(2024, 4)] * 2)],
)
def test_fiscal_year_is_labelled_by_end_year(spark, start_month, expected):
    dates_df = build_date_dimension(
        spark, date(2024, 9, 30), date(2024, 10, 1), start_month
    )
    assert collect_sorted(dates_df, "fiscal_year", "fiscal_quarter") == expected


def test_extend_calendar_preserves_existing_dates(warehouse_of):
    warehouse = warehouse_of()
    holidays = [date(2025, 12, 25), date(2026, 1, 1)]
    assert warehouse.run(
        extend_calendar, date(2025, 12, 1), date(2026, 1, 2), 7, holidays
    ) == {"days_added": 2}
    assert contents(warehouse.read(t.DIM_DATE).where("year < 2026")) == contents(
        make_df(warehouse.spark, t.DIM_DATE, make_calendar())
    )
    assert collect_sorted(
        warehouse.read(t.DIM_DATE).where("is_holiday"), "date_key"
    ) == [(20260101,)]
