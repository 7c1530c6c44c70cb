"""End-to-end CLI tests, from installing a warehouse to querying reports."""

import json

import pytest

from starmart import Warehouse
from starmart import schemas as t
from starmart.cli import main
from starmart.named import named_queries
from tests.building import (
    make_customer_change,
    customer,
    make_web_event,
    collect_sorted,
    location,
    product,
    make_sale,
    make_staged_sale,
    make_stock_count,
)

NOW = "2025-05-31T23:00:00"


@pytest.fixture
def starmart(spark, capsys):
    def run_cli(*args, status=0):
        assert main([*map(str, args), "--now", NOW]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_cli


@pytest.fixture
def feeds(folder_of):
    return folder_of(
        dim_customer=[customer(1)],
        dim_product=[product(1, unit_cost=6)],
        dim_location=[location(1)],
        fact_sales=[make_sale(1)],
        stg_sales_raw=[
            make_staged_sale(1, "A", total_amount=5000),
            make_staged_sale(2, "B", quantity=0),
        ],
        stg_inventory_raw=[make_stock_count(1)],
        stg_web_events=[make_web_event(1)],
        stg_customer_changes=[
            make_customer_change(1, name="Renamed"),
            make_customer_change(2, "C2"),
        ],
        stg_product_updates=[{"ingest_seq": 1, "product_id": "P1", "unit_price": 11}],
    )


@pytest.fixture
def root(starmart, feeds, tmp_path):
    starmart(
        "install",
        tmp_path / "warehouse",
        "--source",
        feeds,
        "--namespace",
        "from_command_line",
    )
    return tmp_path / "warehouse"


def test_daily_close_and_reporting_end_to_end(spark, starmart, feeds, root, tmp_path):
    counts = json.loads(
        starmart(
            "close-day", root, f"{feeds}/stg_sales_raw.parquet", "--user", "night shift"
        )
    )
    assert (
        counts["sales"]["inserted"],
        counts["aggregates"]["aggregates_created"],
    ) == (1, 2)
    assert collect_sorted(
        Warehouse(spark, str(root)).read(t.AUDIT_LOG), "user_name"
    ) == [("night shift",)]

    assert "SILVER" in starmart(
        "sql", root, "SELECT fn_get_discount_tier(lifetime_value) FROM dim_customer"
    )
    assert "April" in starmart("sql", root, "SELECT * FROM vw_monthly_sales_trend")
    assert "Product 1" in starmart(
        "search", root, "--any-of", "próduct", "other", "--none-of", "used"
    )
    starmart("query", "customer_sales_summary", root, "--output", tmp_path / "summary")
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "summary")), "total_revenue"
    ) == [(5010,)]


def test_each_job_prints_its_counts(starmart, feeds, root):
    changes_path = f"{feeds}/stg_customer_changes.parquet"
    cases = [
        (
            ["load-sales", f"{feeds}/stg_sales_raw.parquet", "--end", "2025-05-19"],
            "inserted",
            0,
        ),
        (["load-inventory", f"{feeds}/stg_inventory_raw.parquet"], "inserted", 1),
        (["load-events", f"{feeds}/stg_web_events.parquet"], "inserted", 1),
        (
            ["update-products", f"{feeds}/stg_product_updates.parquet"],
            "products_changed",
            1,
        ),
        (["change-customers", changes_path, "--carry-forward"], "updated", 1),
        (["register-customers", changes_path], "registered", 1),
        (["correct-customers", changes_path], "audit_records", 2),
        (["refresh-lifetime-values"], "audit_records", 2),
        (["backfill-aggregates"], "aggregates_created", 1),
        (["restate-profit"], "restated", 1),
        (["refresh-aggregates"], "aggregates_created", 1),
        (["refresh-aggregates", "--day", "2025-01-01"], "aggregates_created", 0),
        (
            ["extend-calendar", "2026-01-01", "2026-01-03", "--holiday", "2026-01-01"],
            "days_added",
            3,
        ),
        (["compact", "--table", "audit_log"], "audit_log", 8),
        (["compact", "--table", "audit_log"], "audit_log", 0),
    ]
    for (command, *args), metric, expected in cases:
        assert json.loads(starmart(command, root, *args))[metric] == expected, command


def test_stream_ingests_json_files_only_once(starmart, root, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "first.json").write_text(json.dumps(make_web_event(1)))
    args = (
        "stream",
        "web-events",
        root,
        tmp_path / "inbox",
        tmp_path / "progress",
        "--format",
        "json",
    )
    assert [json.loads(starmart(*args)) for _ in range(2)] == [
        {"batches": 1},
        {"batches": 0},
    ]


def test_failures_print_error_and_return_nonzero_exit_code(
    starmart, feeds, root, tmp_path
):
    sales_path = f"{feeds}/stg_sales_raw.parquet"
    assert "Quantity must be greater than 0" in starmart(
        "load-sales", root, sales_path, "--strict", status=1
    )
    assert "no warehouse" in starmart(
        "load-sales", tmp_path / "mistyped", sales_path, status=1
    )
    assert "not a single word" in starmart("search", root, "--any-of", "a+b", status=1)
    assert "no query named" in starmart("query", "mistyped", root, status=1)


def test_list_prints_every_named_query_with_description(starmart):
    lines = [line.split(maxsplit=1) for line in starmart("list").splitlines()]
    assert [name for name, _ in lines] == list(named_queries())
