"""Tests that loads minimize shuffles and avoid partition skew."""

import re
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starmart import schemas as t
from starmart.loads import aggregates
from starmart.loads.sales import load_sales
from starmart.loads.web_events import load_events
from starmart.operators.dedupe import split_duplicate_candidates
from starmart.operators.star import with_customer_key
from starmart.operators.summary import summarize_by_range
from starmart.settings import BROADCAST_BYTES, CHUNK_ROWS, RANGE_KEYS
from starmart.sources.tables import TableStorage, Tables
from starmart.sources.warehouse import attach
from tests.building import (
    RUN,
    to_arrow,
    contents,
    customer,
    make_web_event,
    make_df,
    collect_sorted,
    location,
    get_physical_plan,
    product,
    make_sale,
    make_staged_sale,
)


def shuffles(plan):
    return re.findall(r"Exchange (\w+)partitioning", plan)


@pytest.mark.parametrize(
    "call", [[aggregates.backfill], [aggregates.refresh_day, date(2025, 4, 15)]]
)
def test_daily_aggregate_is_computed_and_written_with_one_shuffle(
    warehouse_of, written_plans, call
):
    sales = [
        make_sale(key, order_number=order_number)
        for key, order_number in enumerate(["A", "á ", "B", None])
    ]
    warehouse = warehouse_of(
        fact_sales=[*sales, make_sale(9, product_key=2, cost_amount=4, profit_amount=6)]
    )
    warehouse.run(*call)
    assert list(map(shuffles, written_plans)) == [["range"]]
    assert collect_sorted(warehouse.read(t.AGG_DAILY_SALES)) == [
        (20250415, 1, 1, 4, 40, None, None, 2, Decimal(10)),
        (20250415, 1, 2, 1, 10, 4, 6, 0, Decimal(10)),
    ]


def test_range_partitions_scale_with_row_count_and_exclude_hot_key(spark, configure):
    configure({CHUNK_ROWS.name: 20})
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(180 * cores).selectExpr(
        "if(id % 3 = 0, NULL, id div 4) AS key", "id % 50 AS value"
    )
    measures = {"total": F.sum("value"), "values": F.count_distinct("value")}
    result_df = summarize_by_range(df, ["key"], measures)
    assert shuffles(get_physical_plan(result_df)) == ["range", "hash", "hash"]
    assert result_df.rdd.getNumPartitions() > 2 * cores
    assert contents(result_df) == contents(df.groupBy("key").agg(*measures.values()))


@pytest.mark.parametrize("in_key_order", [True, False])
def test_large_source_is_shuffled_only_if_not_clustered_by_key(
    spark, warehouse_of, configure, written_plans, tmp_path, in_key_order
):
    configure({RANGE_KEYS.name: 12, "spark.sql.files.maxPartitionBytes": "1MB"})
    facts = [make_sale(key) for key in range(144)]
    for file_index in range(12):
        rows = (
            facts[12 * file_index : 12 * file_index + 12]
            if in_key_order
            else facts[file_index::12]
        )
        pq.write_table(to_arrow(t.FACT_SALES, rows), tmp_path / f"{file_index}.parquet")
    warehouse = warehouse_of(
        dim_customer=[customer(1)], dim_product=[product(1)], dim_location=[location(1)]
    )
    warehouse.run(
        attach,
        Tables(
            spark,
            warehouse.tables().storage
            | {t.FACT_SALES.name: TableStorage(str(tmp_path))},
        ),
    )
    warehouse.run(
        load_sales,
        make_df(spark, t.STG_SALES, [make_staged_sale(1, "T5", quantity=9)]),
        RUN,
    )
    post_join_plan = written_plans[-2][: written_plans[-2].index("BroadcastHashJoin")]
    assert shuffles(post_join_plan) == ([] if in_key_order else ["hash"])
    stored_df = warehouse.read(t.FACT_SALES)
    assert collect_sorted(stored_df, "sales_key", "quantity") == [
        (key, 9 if key == 5 else 1) for key in range(144)
    ]
    footers = [
        pq.read_metadata(uri.removeprefix("file://")) for uri in stored_df.inputFiles()
    ]
    assert [footer.row_group(0).column(0).compression for footer in footers] == [
        "ZSTD"
    ] * 12


@pytest.mark.parametrize(("limit", "alone"), [(32, ["b", "c"]), (31, [])])
def test_unique_keys_skip_shuffle_when_duplicate_keys_fit_broadcast_limit(
    spark, configure, limit, alone
):
    configure({BROADCAST_BYTES.name: limit})
    df = spark.createDataFrame(
        [(key,) for key in ["a", "b", "a", None, "c", None]], "key string"
    )
    unique_df, candidates_df = split_duplicate_candidates(df, ["key"])
    assert not shuffles(get_physical_plan(unique_df))
    assert collect_sorted(unique_df) == [(key,) for key in alone]
    assert contents(unique_df) + contents(candidates_df) == contents(df)


def test_deduplication_keeps_first_valid_event_without_shuffling_unique_events(
    spark, warehouse_of, written_plans
):
    # The malformed metadata is synthetic test data.
    duplicates = [
        make_web_event(2, event_metadata="{"),
        *[make_web_event(3, event_id="é2 ")] * 2,
        make_web_event(4, event_id="E2"),
    ]
    warehouse = warehouse_of(stg_web_events=[make_web_event(1), *duplicates])
    assert warehouse.run(load_events, warehouse.read(t.STG_WEB_EVENTS), RUN) == {
        "inserted": 2,
        "quarantined": 1,
    }
    assert collect_sorted(warehouse.read(t.FACT_WEB_EVENTS), "event_id") == [
        ("E1",),
        ("é2 ",),
    ]
    (plan,) = [plan for plan in written_plans if "Window" in plan]
    assert re.search("LeftAnti.*Exchange hashpartitioning.*LeftSemi", plan, re.DOTALL)


def test_customer_key_lookup_avoids_skew_from_null_and_hot_keys(spark, configure):
    configure({CHUNK_ROWS.name: 500, "spark.sql.autoBroadcastJoinThreshold": -1})
    customer_id_expr = "CASE WHEN id % 10 < 5 THEN NULL WHEN id % 10 < 9 THEN 'ć1 ' ELSE concat('C', id) END"
    skewed_df = spark.range(0, 8000, 1, 8).selectExpr(
        f"{customer_id_expr} AS customer_id"
    )
    versions = [
        customer(1),
        customer(2, "C1"),
        customer(9),
        customer(19, is_current=False),
    ]
    joined_df = with_customer_key(skewed_df, make_df(spark, t.DIM_CUSTOMER, versions))
    assert (
        max(contents(joined_df.select(F.spark_partition_id(), "customer_key")).values())
        <= 1000
    )
    expected = {(2, True): 3200, (9, True): 1, (None, True): 1, (None, None): 4798}
    assert contents(joined_df.select("customer_key", "customer_known")) == expected


def test_large_event_load_uses_more_write_tasks_than_shuffle_partitions(
    spark, warehouse_of, configure
):
    cores = spark.sparkContext.defaultParallelism
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    configure(
        {
            CHUNK_ROWS.name: 100,
            "spark.sql.shuffle.partitions": 2,
            advisory_size_key: "1k",
        }
    )
    configure({"spark.sql.files.maxPartitionBytes": "1MB"})
    warehouse = warehouse_of()
    ids_df = spark.range(0, 900 * cores, 1, 3 * cores).selectExpr(
        "id AS ingest_seq", "string(id) AS event_id"
    )
    template_df = make_df(spark, t.STG_WEB_EVENTS, [make_web_event(1)]).drop(
        *ids_df.columns
    )
    warehouse.run(load_events, ids_df.crossJoin(F.broadcast(template_df)), RUN)
    stored_df = warehouse.read(t.FACT_WEB_EVENTS)
    assert len(stored_df.inputFiles()) > 2 * cores
    assert collect_sorted(stored_df, "count(*)", "count(DISTINCT event_key)") == [
        (900 * cores, 900 * cores)
    ]
