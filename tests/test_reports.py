"""Tests for the standard reports, using six sales with hand-computed expected results."""

from datetime import date

import pytest

from starmart.analytics.queries import product_json_contains
from starmart.loads.customers import refresh_lifetime_values
from starmart.loads.install import compact
from starmart.reports import queries, views
from starmart.schemas import FACT_INVENTORY
from starmart.sources.warehouse import open_tables, create_sandbox
from tests.building import (
    RUN,
    contents,
    customer,
    collect_sorted,
    location,
    get_physical_plan,
    product,
    make_sale,
    make_inventory_snapshot,
    write_tables,
)

AS_OF = date(2024, 7, 15)

_COLUMNS = "date_key customer_key product_key quantity unit_price total_amount profit_amount order_number".split()
_SALES = [
    (20240210, 1, 1, 2, 10, 20, 8, "O1"),
    (20240414, 2, 1, 10, 10, 100, 40, "O2"),
    (20240415, 2, 1, 6, 10, 60, 24, "O3"),
    (20240415, 2, 2, 1, 50, 50, None, "o3 "),
    (20240210, 3, 2, 100, 50, 5000, None, "O4"),
    (20240801, 3, 3, 1, 0, 0, -1, None),
]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("six_sales"),
        dim_customer=[
            customer(1, "C1", is_current=False),
            customer(2, "C1"),
            customer(3, "C2"),
            customer(4, "C3"),
        ],
        dim_product=[product(key) for key in (1, 2, 3, 4)],
        dim_location=[location(1)],
        fact_sales=[
            make_sale(key, **dict(zip(_COLUMNS, row, strict=True)))
            for key, row in enumerate(_SALES)
        ],
        fact_inventory=[
            make_inventory_snapshot(
                1, snapshot_date_key=20240715, reorder_point=5, unit_cost=2
            ),
            make_inventory_snapshot(2, snapshot_date_key=20240714, product_key=2),
            make_inventory_snapshot(3, snapshot_date_key=20240630, product_key=3),
        ],
    )
    warehouse = create_sandbox(spark, data_dir)
    warehouse.run(refresh_lifetime_values, RUN)
    warehouse.run(compact, [FACT_INVENTORY])
    return warehouse.root


def test_segmentation_lists_every_current_customer_with_current_version_sales_only(
    spark, shop
):
    assert collect_sorted(
        queries.customer_segmentation(spark, shop, AS_OF).drop(
            "customer_key", "name", "segment"
        )
    ) == [
        ("C1", 210, "BRONZE", "STABLE", 2, 70, 91, 210),
        ("C2", 5000, "SILVER", "DECLINING", 1, 2500, -17, 5000),
        ("C3", 0, "BRONZE", "NEW", 0, None, None, None),
    ]


def test_sales_summary_lists_only_customers_with_sales(spark, shop):
    columns = (
        "customer_id",
        "total_orders",
        "total_items",
        "avg_order_value",
        "days_since_last_order",
    )
    summary_df = queries.customer_sales_summary(spark, shop, AS_OF)
    assert collect_sorted(summary_df, *columns) == [
        ("C1", 2, 17, 70, 91),
        ("C2", 1, 101, 2500, -17),
    ]


def test_product_performance(spark, shop):
    assert collect_sorted(
        queries.product_performance(spark, shop).drop(
            "product_name", "category", "brand"
        )
    ) == [
        ("P1", 18, 180, 72, 10, 2, 40),
        ("P2", 101, 5050, None, 50, 2, None),
        ("P3", 1, 0, -1, 0, 1, None),
    ]


def test_monthly_sales_trend_is_sorted_by_month(spark, shop):
    assert [
        tuple(row) for row in queries.monthly_sales_trend(spark, shop).collect()
    ] == [
        (2024, 2, "February", 2, 102, 5020, 8, 2, 2510),
        (2024, 4, "April", 3, 17, 210, 64, 1, 70),
        (2024, 8, "August", 1, 1, 0, -1, 1, 0),
    ]


def test_inventory_status_filters_by_date_and_prunes_partitions(spark, shop):
    status_df = queries.inventory_status(spark, shop, AS_OF)
    assert collect_sorted(
        status_df, "product_id", "stock_status", "inventory_value"
    ) == [("P1", "LOW_STOCK", 10)]
    assert not any("year_month=202406" in file for file in status_df.inputFiles())


def test_report_prunes_unused_columns(spark, shop):
    plan = get_physical_plan(queries.monthly_sales_trend(spark, shop))
    assert "transaction_id" not in plan and "order_number" not in plan


def test_views_match_reports_and_are_replaced_on_reregistration(spark, shop):
    for as_of in (date(2024, 1, 1), AS_OF):
        views.register_views(open_tables(spark, shop), as_of)
        report_df = queries.customer_segmentation(spark, shop, as_of)
        assert spark.table("vw_customer_segmentation").columns == report_df.columns
        assert contents(spark.table("vw_customer_segmentation")) == contents(report_df)


@pytest.mark.parametrize("as_of", [date(2025, 5, 31), date(2025, 3, 2)])
def test_sql_trend_function_matches_report_for_each_period(spark, odd_folder, as_of):
    views.register_functions(open_tables(spark, odd_folder), as_of)
    report_df = queries.sales_trend(spark, odd_folder, as_of, periods=(1, 2, 3, 6, 12))
    trend_pairs_df = report_df.selectExpr(
        "trend", "fn_sales_trend(customer_key, months)"
    ).distinct()
    assert collect_sorted(trend_pairs_df, "*") == [
        (label, label) for label in ("DECLINING", "GROWING", "NEW", "STABLE")
    ]


def test_sql_json_functions_match_named_query(spark, odd_folder):
    views.register_all(open_tables(spark, odd_folder), AS_OF)
    sql = """
        SELECT product_key, product_id, json_extract(metadata, '$.tags'), json_length(metadata, '$.features')
        FROM dim_product WHERE json_contains(metadata, '"premium"', '$.tier')"""
    assert contents(spark.sql(sql)) == contents(
        product_json_contains(spark, odd_folder)
    )


def test_sql_functions_accept_literals(spark, shop):
    views.register_functions(open_tables(spark, shop), AS_OF)
    calls = "fn_get_discount_tier(20000), fn_get_discount_tier(NULL), fn_sales_trend(3, 3), fn_sales_trend(99, 3)"
    assert tuple(spark.sql(f"SELECT {calls}").first()) == (
        "GOLD",
        "BRONZE",
        "DECLINING",
        "NEW",
    )
