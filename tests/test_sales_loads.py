"""Tests for loading, correcting and aggregating sales, using hand-computed expected results."""

from datetime import date

import pytest

from starmart import schemas as t
from starmart.loads import aggregates, sales
from starmart.loads.date_dimension import extend_calendar
from starmart.loads.install import compact
from starmart.loads.sales import (
    LoadRejectedError,
    load_sales,
    restate_profit,
    screen_sales,
)
from tests.building import (
    RUN,
    contents,
    customer,
    make_df,
    collect_sorted,
    location,
    product,
    make_sale,
    make_staged_sale,
)


@pytest.fixture
def shop(warehouse_of):
    return warehouse_of(
        dim_customer=[
            customer(1, "C1", is_current=False),
            customer(2, "C1", version=2),
        ],
        dim_product=[product(1, unit_cost=6), product(2, is_active=False)],
        dim_location=[location(1)],
        fact_sales=[
            make_sale(
                7,
                date_key=20250414,
                quantity=10,
                total_amount=100,
                cost_amount=60,
                profit_amount=40,
            ),
            make_sale(3, date_key=20250210, cost_amount=6, profit_amount=4),
        ],
    )


def load(warehouse, *rows, **options):
    return warehouse.run(
        load_sales, make_df(warehouse.spark, t.STG_SALES, rows), RUN, **options
    )


def test_new_rows_get_keys_cost_and_profit_in_ingest_order(shop):
    load(
        shop,
        make_staged_sale(9, "A", quantity=2, customer_id="ç1  "),
        make_staged_sale(4, "B", product_id="p2"),
    )
    inserted_df = shop.read(t.FACT_SALES).where("sales_key > 7")
    columns = (
        "sales_key",
        "transaction_id",
        "customer_key",
        "cost_amount",
        "profit_amount",
        "tax_amount",
    )
    assert collect_sorted(inserted_df, *columns) == [
        (8, "B", 2, None, None, None),
        (9, "A", 2, 12, -2, None),
    ]
    assert (
        collect_sorted(inserted_df, "unix_seconds(created_at)")
        == [(RUN.now.timestamp(),)] * 2
    )


def test_correction_updates_only_quantity_and_total(shop):
    counts = load(
        shop, make_staged_sale(1, "t7 ", quantity=12, unit_price=99, total_amount=120)
    )
    columns = (
        "transaction_id",
        "date_key",
        "customer_key",
        "quantity",
        "unit_price",
        "total_amount",
        "profit_amount",
    )
    assert collect_sorted(shop.read(t.FACT_SALES).where("sales_key = 7"), *columns) == [
        ("T7", 20250414, 1, 12, 10, 120, 40)
    ]
    assert (counts["inserted"], counts["updated"], counts["rows_loaded"]) == (0, 1, 2)


def test_correction_optionally_recomputes_cost_and_profit(shop):
    load(
        shop,
        make_staged_sale(1, "T7"),
        make_staged_sale(2, "T7", quantity=12, total_amount=120),
        recompute_profit=True,
    )
    assert collect_sorted(
        shop.read(t.FACT_SALES), "sales_key", "cost_amount", "profit_amount"
    ) == [(3, 6, 4), (7, 72, 48)]


def test_load_counts_match_row_by_row_upsert(shop):
    new_sale_rows = [
        make_staged_sale(seq, "A", quantity=quantity)
        for seq, quantity in enumerate([1, 1, 2, 1])
    ]
    update_and_revert_rows = [
        make_staged_sale(8, "T3", quantity=5),
        make_staged_sale(9, "T3"),
    ]
    counts = load(shop, *new_sale_rows, *update_and_revert_rows)
    assert counts == {
        "inserted": 1,
        "updated": 0,
        "unchanged": 1,
        "rows_loaded": 5 + 4,
        "invalid": 0,
    }
    log_rows = collect_sorted(
        shop.read(t.ETL_LOG),
        "process_name",
        "rows_processed",
        "status",
        "end_time > start_time",
    )
    assert log_rows == [("load_sales", 9, "SUCCESS", True)]


def test_quarantines_invalid_rows_once_and_skips_unmatched_rows(shop):
    staged_rows = [
        make_staged_sale(1, "A", quantity=0, unit_price=-1),
        make_staged_sale(2, "B", unit_price=-1),
        make_staged_sale(3, None),
        make_staged_sale(4, "C", quantity=2**31 - 1),
        make_staged_sale(5, "D", unit_price=0),
        make_staged_sale(6, "E", quantity=0, product_id=" P1"),
    ]
    load(shop, *staged_rows)
    facts = contents(shop.read(t.FACT_SALES))
    load(shop, *staged_rows)
    assert contents(shop.read(t.FACT_SALES)) == facts and len(facts) == 3
    assert collect_sorted(shop.read(t.QUARANTINED_SALES), "ingest_seq", "reason") == [
        (1, "Quantity must be greater than 0"),
        (2, "Unit price cannot be negative"),
        (3, "Required value is null"),
        (4, "Value does not fit"),
    ]
    load(shop, make_staged_sale(1, "Other", quantity=0))
    assert collect_sorted(
        shop.read(t.QUARANTINED_SALES).where("ingest_seq = 1"), "transaction_id"
    ) == [("A",), ("Other",)]


def test_strict_load_reports_violated_rule_and_commits_nothing(shop):
    initial_version = shop.version
    staged_rows = [
        make_staged_sale(1, "A"),
        make_staged_sale(3, "C", quantity=0),
        make_staged_sale(2, "B", unit_price=-1),
    ]
    with pytest.raises(
        LoadRejectedError, match="Unit price cannot be negative"
    ) as exc_info:
        load(shop, *staged_rows, strict=True)
    assert (exc_info.value.ingest_seq, exc_info.value.invalid_lines, shop.version) == (
        2,
        2,
        initial_version,
    )


def test_load_rolls_back_when_etl_log_write_fails(shop, monkeypatch):
    def raise_interrupted(*args):
        raise InterruptedError

    facts_before = contents(shop.read(t.FACT_SALES))
    monkeypatch.setattr(sales, "log_run", raise_interrupted)
    with pytest.raises(InterruptedError):
        load(shop, make_staged_sale(1, "A"), make_staged_sale(2, "B", quantity=0))
    assert contents(shop.read(t.FACT_SALES)) == facts_before
    assert shop.read(t.QUARANTINED_SALES).isEmpty()


def test_rewrites_only_partitions_with_corrected_rows(shop):
    shop.run(compact, [t.FACT_SALES])
    files_before = set(shop.read(t.FACT_SALES).inputFiles())
    load(
        shop,
        make_staged_sale(1, "T7"),
        make_staged_sale(2, "A", order_date="2025-02-11"),
    )
    (rewritten_file,) = files_before - set(shop.read(t.FACT_SALES).inputFiles())
    assert "year_month=202504" in rewritten_file


def test_small_correction_batch_does_not_shuffle_existing_rows(shop, written_plans):
    load(shop, make_staged_sale(1, "T7"))
    shop.run(restate_profit)
    assert "Exchange hashpartitioning" not in written_plans[-1]


def test_screen_sales_preserves_staged_columns_of_rejected_rows(shop):
    staged_df = make_df(
        shop.spark,
        t.STG_SALES,
        [
            make_staged_sale(1, "A", customer_id=None),
            make_staged_sale(2, "B", quantity=0),
        ],
    )
    assert shop.run(screen_sales, staged_df) == {"valid": 1, "invalid": 1}
    assert collect_sorted(shop.read(t.VALID_SALES), "ingest_seq", "profit_amount") == [
        (1, 4)
    ]
    assert contents(shop.read(t.INVALID_SALES).drop("reason")) == contents(
        staged_df.where("ingest_seq = 2")
    )


def test_restate_profit_recomputes_stale_amounts_after_correction(shop):
    load(
        shop,
        make_staged_sale(1, "T7", quantity=12, total_amount=120),
        make_staged_sale(2, "A", product_id="P2"),
    )
    other_values_before = contents(
        shop.read(t.FACT_SALES).drop("cost_amount", "profit_amount")
    )
    assert shop.run(restate_profit) == {"stale": 2, "restated": 1}
    facts_df = shop.read(t.FACT_SALES)
    assert collect_sorted(facts_df, "sales_key", "cost_amount", "profit_amount") == [
        (3, 6, 4),
        (7, 72, 48),
        (8, None, None),
    ]
    assert (
        contents(facts_df.drop("cost_amount", "profit_amount")) == other_values_before
    )
    assert shop.run(restate_profit) == {"stale": 1, "restated": 0}


def collect_daily_revenue(warehouse):
    return collect_sorted(
        warehouse.read(t.AGG_DAILY_SALES), "date_key", "total_revenue"
    )


def test_refresh_day_overwrites_only_its_partition_and_clears_it_without_sales(shop):
    for _ in range(2):
        assert shop.run(aggregates.backfill) == {"aggregates_created": 2}
    february_files = [
        file
        for file in shop.read(t.AGG_DAILY_SALES).inputFiles()
        if "day=20250210" in file
    ]
    for _ in range(2):
        assert shop.run(aggregates.refresh_day, date(2025, 4, 14)) == {
            "aggregates_created": 1
        }
    assert shop.run(aggregates.refresh_day, date(1900, 1, 1)) == {
        "aggregates_created": 0
    }
    assert collect_daily_revenue(shop) == [(20250210, 10), (20250414, 100)]

    shop.run(
        lambda tx: tx.replace(
            t.FACT_SALES, tx.read(t.FACT_SALES).where("sales_key != 7")
        )
    )
    assert shop.run(aggregates.refresh_day, date(2025, 4, 14)) == {
        "aggregates_created": 0
    }
    assert shop.read(t.AGG_DAILY_SALES).inputFiles() == february_files


def test_correction_invalidates_aggregate_for_stored_date_not_staged_date(shop):
    assert shop.run(aggregates.refresh_stale_days) == {"aggregates_created": 2}
    load(shop, make_staged_sale(1, "T7", order_date="2025-02-10", total_amount=55))
    assert shop.run(aggregates.refresh_stale_days) == {"aggregates_created": 1}
    assert shop.run(aggregates.refresh_stale_days) == {"aggregates_created": 0}
    assert collect_daily_revenue(shop) == [(20250210, 10), (20250414, 55)]


def test_sales_are_aggregated_once_date_dimension_covers_their_date(warehouse_of):
    warehouse = warehouse_of(fact_sales=[make_sale(1, date_key=20260102)])
    warehouse.run(aggregates.backfill)
    assert warehouse.run(extend_calendar, date(2025, 12, 1), date(2026, 1, 31)) == {
        "days_added": 31
    }
    warehouse.run(aggregates.refresh_stale_days)
    assert collect_daily_revenue(warehouse) == [(20260102, 10)]
