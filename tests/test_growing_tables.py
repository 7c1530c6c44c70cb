"""Tests that load cost scales with batch size rather than target table size."""

import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from starmart import schemas as t
from starmart.loads.customer_history import apply_customer_changes
from starmart.loads.install import compact
from starmart.loads.inventory import update_stock_status
from starmart.loads.products import update_products
from starmart.loads.sales import load_sales
from starmart.loads.web_events import count_traffic, load_events
from starmart.settings import RANGE_KEYS
from tests.building import (
    RUN,
    make_customer_change,
    customer,
    make_web_event,
    make_df,
    collect_sorted,
    location,
    product,
    make_sale,
    make_staged_sale,
    make_stock_count,
)

DIMENSIONS = {
    "dim_customer": [customer(1)],
    "dim_product": [product(1)],
    "dim_location": [location(1)],
}


def count_rewritten_rows(warehouse, table, job, staging_table, rows, *job_args):
    files_before = set(warehouse.read(table).inputFiles())
    warehouse.run(job, make_df(warehouse.spark, staging_table, rows), *job_args)
    replaced_files = files_before - set(warehouse.read(table).inputFiles())
    return sum(
        pq.read_metadata(file.removeprefix("file://")).num_rows
        for file in replaced_files
    )


def assert_stored_ids_not_shuffled(plans):
    (plan,) = [plan for plan in plans if "starmart_work.ids_" in plan]
    plan_above_scan = plan[: plan.index("starmart_work.ids_")]
    assert (
        "Bucketed: true" in plan
        and "Join" in plan_above_scan
        and not re.search("Exchange|Sort ", plan_above_scan)
    )


@pytest.mark.parametrize(("stored", "spacing"), [(50, 1), (500, 1), (50, 10**16)])
def test_sales_upsert_rewrites_same_row_count_regardless_of_table_size(
    warehouse_of, configure, stored, spacing
):
    configure({RANGE_KEYS.name: 10})
    facts = [
        make_sale((n - 20) * spacing, transaction_id=f"T{n}") for n in range(stored)
    ]
    warehouse = warehouse_of(fact_sales=facts, **DIMENSIONS)
    warehouse.run(compact, [t.FACT_SALES])
    staged_sales = [
        make_staged_sale(1, "T5", quantity=9),
        make_staged_sale(2, "T35", quantity=9),
        make_staged_sale(3, "New"),
    ]
    assert (
        count_rewritten_rows(
            warehouse, t.FACT_SALES, load_sales, t.STG_SALES, staged_sales, RUN
        )
        == 20
    )
    assert collect_sorted(
        warehouse.read(t.FACT_SALES), "count(*)", "count_if(quantity = 9)"
    ) == [(stored + 1, 2)]
    assert len(warehouse.unused_folders()) == 2


def test_matches_redelivered_sales_of_any_age_without_shuffling_ids(
    spark, warehouse_of, as_if_huge, written_plans
):
    warehouse = warehouse_of(fact_sales=[make_sale(1, date_key=20230101)], **DIMENSIONS)
    for seq, transaction_id in enumerate("AB"):
        warehouse.run(
            load_sales,
            make_df(spark, t.STG_SALES, [make_staged_sale(seq, transaction_id)]),
            RUN,
        )
    assert warehouse.run(compact, [t.SALES_IDS]) == {"sales_ids": 2}
    written_plans.clear()
    redelivered = [
        make_staged_sale(10 + seq, transaction_id, quantity=2)
        for seq, transaction_id in enumerate(["t1", "á", "B ", "C"])
    ]
    counts = warehouse.run(load_sales, make_df(spark, t.STG_SALES, redelivered), RUN)
    assert (counts["inserted"], counts["updated"]) == (1, 3)
    assert_stored_ids_not_shuffled(written_plans)


@pytest.mark.parametrize(
    ("job", "arguments", "new"),
    [(load_events, [RUN], "inserted"), (count_traffic, [], "events")],
)
def test_deduplicates_redelivered_events_without_shuffling_ids(
    warehouse_of, as_if_huge, written_plans, job, arguments, new
):
    warehouse = warehouse_of()
    for batch in (
        [make_web_event(1)],
        [make_web_event(2)],
        [
            make_web_event(3),
            make_web_event(4, event_id="e1 "),
            make_web_event(5, event_id="É2"),
        ],
    ):
        written_plans.clear()
        assert (
            warehouse.run(
                job, make_df(warehouse.spark, t.STG_WEB_EVENTS, batch), *arguments
            )[new]
            == 1
        )
    assert_stored_ids_not_shuffled(written_plans)


def test_single_customer_change_rewrites_one_key_range(warehouse_of, configure):
    configure({RANGE_KEYS.name: 10})
    warehouse = warehouse_of(dim_customer=[customer(key) for key in range(100)])
    warehouse.run(compact, [t.DIM_CUSTOMER])
    changes = [make_customer_change(1, "C42")]
    assert (
        count_rewritten_rows(
            warehouse,
            t.DIM_CUSTOMER,
            apply_customer_changes,
            t.STG_CUSTOMER_CHANGES,
            changes,
            RUN,
        )
        == 10
    )
    assert collect_sorted(
        warehouse.read(t.DIM_CUSTOMER), "count(*)", "count_if(is_current)"
    ) == [(101, 100)]


@pytest.mark.parametrize("stored", [50, 500])
def test_single_product_update_rewrites_one_key_range(warehouse_of, configure, stored):
    configure({RANGE_KEYS.name: 10})
    warehouse = warehouse_of(dim_product=list(map(product, range(stored))))
    warehouse.run(compact, [t.DIM_PRODUCT])
    updates = [{"ingest_seq": 1, "product_id": "P42", "discontinue_date": RUN.today}]
    assert (
        count_rewritten_rows(
            warehouse,
            t.DIM_PRODUCT,
            update_products,
            t.STG_PRODUCT_UPDATES,
            updates,
            RUN,
        )
        == 10
    )
    assert warehouse.read(t.DIM_PRODUCT).count() == stored
    assert collect_sorted(
        warehouse.read(t.DIM_PRODUCT).where("NOT is_active"), "product_key"
    ) == [(42,)]


def test_applies_updates_to_table_stored_without_range_partitioning(
    spark, warehouse_of, configure
):
    configure({RANGE_KEYS.name: 10})
    warehouse = warehouse_of(dim_product=list(map(product, range(50))))
    warehouse.run(compact, [replace(t.DIM_PRODUCT, ranged_by=None)])
    updates = [{"ingest_seq": 1, "product_id": "P3", "discontinue_date": RUN.today}]
    assert (
        warehouse.run(
            update_products, make_df(spark, t.STG_PRODUCT_UPDATES, updates), RUN
        )["products_changed"]
        == 1
    )
    assert collect_sorted(
        warehouse.read(t.DIM_PRODUCT), "count(*)", "count_if(NOT is_active)"
    ) == [(50, 1)]


def test_single_stock_count_rewrites_one_product_range_at_one_location(
    spark, warehouse_of, configure
):
    configure({RANGE_KEYS.name: 10})
    warehouse = warehouse_of(
        dim_product=list(map(product, range(30))),
        dim_location=list(map(location, range(20))),
    )
    initial_counts = [
        make_stock_count(n, product_id=f"P{n % 30}", location_id=f"L{n // 30}")
        for n in range(600)
    ]
    warehouse.run(update_stock_status, make_df(spark, t.STG_INVENTORY, initial_counts))
    recount = [make_stock_count(999, quantity_on_hand=0)]
    assert (
        count_rewritten_rows(
            warehouse, t.CURRENT_STOCK, update_stock_status, t.STG_INVENTORY, recount
        )
        == 10
    )
    assert collect_sorted(
        warehouse.read(t.CURRENT_STOCK), "count(*)", "count_if(quantity_on_hand = 0)"
    ) == [(600, 1)]
