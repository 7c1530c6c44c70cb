"""Tests for nightly close and full refresh outputs, idempotency and failure recovery."""

import pytest
from pyspark.sql import functions as F

from starmart import Warehouse
from starmart import schemas as t
from starmart.crosscheck import cross_check_sql
from starmart.loads import queries as loads
from starmart.plans import runs
from starmart.plans.queries import sql_names_follow_loads
from starmart.plans.runs import close_day, refresh_all
from starmart.reports import queries as reports
from starmart.sources.warehouse import open_tables, create_sandbox
from tests.building import (
    RUN,
    contents,
    customer,
    collect_sorted,
    location,
    product,
    make_sale,
    make_staged_sale,
)
from tests.comparing import NONDETERMINISTIC_KEYS, assert_matches_sql


def collect_all_tables(warehouse):
    tables = warehouse.tables()
    return {
        name: contents(
            tables.read_by_name(name).drop("end_time", *NONDETERMINISTIC_KEYS)
        )
        for name in tables.storage
    }


def run_with_failure_before_each_commit(monkeypatch, start):
    """Fail each stage once between its writes and its commit, retrying until the run completes."""
    original_publish = Warehouse._publish
    failed_versions = set()

    def fail_first_publish(warehouse, version, transaction):
        if version not in failed_versions:
            failed_versions.add(version)
            raise InterruptedError
        original_publish(warehouse, version, transaction)

    monkeypatch.setattr(Warehouse, "_publish", fail_first_publish)
    for _ in range(10):
        try:
            return start(), len(failed_versions)
        except InterruptedError:
            continue
    pytest.fail("The run repeats finished stages")


def mark_earlier_stages_skipped(counts):
    return counts | {
        stage: counts[stage] | {"skipped": True} for stage in list(counts)[:-1]
    }


@pytest.fixture
def deliveries(spark, folder_of):
    """Return a warehouse and two different input batches for the same day."""
    dimensions = {
        "dim_customer": [customer(1)],
        "dim_product": [product(1)],
        "dim_location": [location(1)],
    }
    first_dir = folder_of(stg_sales_raw=[make_staged_sale(1, "N1")], **dimensions)
    second_dir = folder_of(
        stg_sales_raw=[make_staged_sale(2, "N2"), make_staged_sale(3, "N3")]
    )
    return (
        create_sandbox(spark, first_dir),
        open_tables(spark, first_dir),
        open_tables(spark, second_dir),
    )


@pytest.fixture(scope="module")
def refreshed(spark, odd_folder):
    warehouse = create_sandbox(spark, odd_folder)
    return warehouse, refresh_all(warehouse, open_tables(spark, odd_folder), RUN)


def test_close_day_recovers_from_failure_at_every_stage(spark, odd_folder, monkeypatch):
    baseline_warehouse = create_sandbox(spark, odd_folder)
    retried_warehouse = create_sandbox(spark, odd_folder)
    staged_df = baseline_warehouse.read(t.STG_SALES)
    counts = close_day(baseline_warehouse, staged_df, RUN)
    result = run_with_failure_before_each_commit(
        monkeypatch, lambda: close_day(retried_warehouse, staged_df, RUN)
    )
    assert result == (mark_earlier_stages_skipped(counts), 3)
    assert collect_all_tables(retried_warehouse) == collect_all_tables(
        baseline_warehouse
    )
    assert retried_warehouse.read(t.ETL_LOG).count() == 1


def test_refresh_recovers_from_failure_at_every_stage(
    spark, odd_folder, refreshed, monkeypatch
):
    baseline_warehouse, counts = refreshed
    retried_warehouse = create_sandbox(spark, odd_folder)
    feeds = open_tables(spark, odd_folder)
    result = run_with_failure_before_each_commit(
        monkeypatch, lambda: refresh_all(retried_warehouse, feeds, RUN)
    )
    assert result == (mark_earlier_stages_skipped(counts), 4)
    assert collect_all_tables(retried_warehouse) == collect_all_tables(
        baseline_warehouse
    )


def test_refresh_is_idempotent_for_dimensions_and_facts(spark, odd_folder, refreshed):
    baseline_warehouse = refreshed[0]
    rerun_warehouse = create_sandbox(spark, refreshed[0].root)
    refresh_all(rerun_warehouse, open_tables(spark, odd_folder), RUN)
    for table in (
        *t.STORED_TABLES,
        t.FACT_WEB_EVENTS,
        t.AGG_DAILY_SALES,
        t.QUARANTINED_SALES,
    ):
        assert contents(rerun_warehouse.read(table)) == contents(
            baseline_warehouse.read(table)
        ), table.name


def test_empty_feeds_leave_populated_tables_unchanged(spark, empty_folder, refreshed):
    baseline_warehouse = refreshed[0]
    rerun_warehouse = create_sandbox(spark, refreshed[0].root)
    refresh_all(rerun_warehouse, open_tables(spark, empty_folder), RUN)
    for table in (*t.STORED_TABLES, t.FACT_WEB_EVENTS, t.AGG_DAILY_SALES):
        assert contents(rerun_warehouse.read(table)) == contents(
            baseline_warehouse.read(table)
        ), table.name


def test_refresh_loads_both_same_day_batches(deliveries):
    warehouse, *batches = deliveries
    assert [
        refresh_all(warehouse, batch, RUN)["facts"]["sales"]["inserted"]
        for batch in batches
    ] == [1, 2]
    assert collect_sorted(warehouse.read(t.DIM_CUSTOMER), "lifetime_value") == [(30,)]


@pytest.mark.parametrize("run_id", [None, "evening"])
def test_close_day_loads_both_same_day_batches(deliveries, run_id):
    warehouse, first_batch, second_batch = deliveries
    staged_dfs = [
        batch.read(t.STG_SALES) for batch in (first_batch, second_batch, second_batch)
    ]
    sales_counts = [
        close_day(warehouse, staged_df, RUN, run_id=run_id)["sales"]
        for staged_df in staged_dfs
    ]
    expected_rerun = (2, True) if run_id else (0, None)
    assert [(counts["inserted"], counts.get("skipped")) for counts in sales_counts] == [
        (1, None),
        (2, None),
        expected_rerun,
    ]
    assert collect_sorted(warehouse.read(t.AGG_DAILY_SALES), "total_revenue") == [(30,)]


def test_failed_close_day_is_not_resumed_with_different_batch(deliveries, monkeypatch):
    warehouse, first_batch, second_batch = deliveries
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(runs, "refresh_stale_days", lambda tx: 1 / 0)
        close_day(warehouse, first_batch.read(t.STG_SALES), RUN)
    close_day(warehouse, second_batch.read(t.STG_SALES), RUN)
    assert collect_sorted(warehouse.read(t.DIM_CUSTOMER), "lifetime_value") == [(30,)]


def test_each_intraday_load_is_visible_in_sql(spark, folder_of):
    data_dir = folder_of(
        dim_customer=[customer(1)],
        dim_product=[product(1)],
        dim_location=[location(1)],
        fact_sales=[make_sale(1, date_key=20250115), make_sale(2, date_key=0)],
        stg_sales_raw=[
            make_staged_sale(1, "B", order_date="2025-05-01"),
            make_staged_sale(2, "A", order_date="2025-04-30"),
        ],
    )
    assert collect_sorted(sql_names_follow_loads(spark, data_dir)) == [
        (0, 2, 10, 0),
        (1, 3, 20, 0),
        (2, 4, 30, 1),
    ]


def test_new_sales_reference_customer_versions_created_by_same_refresh(refreshed):
    warehouse, counts = refreshed
    new_sales_df = warehouse.read(t.FACT_SALES).where(F.col("created_at") == RUN.now)
    current_customers_df = warehouse.read(t.DIM_CUSTOMER).where("is_current")
    assert (
        new_sales_df.count()
        == new_sales_df.join(current_customers_df, "customer_key").count()
        == counts["facts"]["sales"]["inserted"]
        > 0
    )


def test_derived_tables_are_consistent_with_refreshed_facts(refreshed, tmp_path):
    tables = refreshed[0].tables()
    for table in t.INPUT_TABLES:
        tables.read(table).write.parquet(str(tmp_path / f"{table.name}.parquet"))

    queries_by_table = {
        "agg_daily_sales": loads.daily_sales_aggregate,
        "report_customer_sales_summary": reports.customer_sales_summary,
        "report_customer_segmentation": reports.customer_segmentation,
        "report_inventory_status": reports.inventory_status,
        "report_monthly_sales_trend": reports.monthly_sales_trend,
        "report_product_performance": reports.product_performance,
    }
    for name, query in queries_by_table.items():
        assert_matches_sql(tables.read_by_name(name), cross_check_sql(query), tmp_path)
    segments_df = tables.read_by_name("report_customer_segmentation")
    assert segments_df.where(
        "NOT lifetime_value <=> coalesce(total_spent, 0)"
    ).isEmpty()
