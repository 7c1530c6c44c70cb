"""Tests for atomic commits, partition layout, scratch storage and the catalog."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from starmart import Step, Warehouse, open_tables
from starmart.loads.install import compact, install, install_trial
from starmart.reports import views
from starmart.schemas import AUDIT_LOG, DIM_CUSTOMER, FACT_SALES
from starmart.session import run_concurrently
from starmart.sources import catalog, scratch
from starmart.sources.warehouse import ConcurrentWriteError
from tests.building import (
    RUN,
    contents,
    customer,
    make_df,
    collect_sorted,
    make_sale,
    make_inventory_snapshot,
)


def add_sale(tx, key, **values):
    return tx.append(
        FACT_SALES, make_df(tx.spark, FACT_SALES, [make_sale(key, **values)])
    )


def to_local_path(path):
    return Path(path.removeprefix("file:"))


def test_failed_job_leaves_tables_unchanged(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.run(add_sale, 1)

    def write_then_fail(tx):
        add_sale(tx, 2)
        tx.replace(DIM_CUSTOMER, make_df(spark, DIM_CUSTOMER, [customer(1)]))
        assert tx.read(FACT_SALES).count() == 2
        raise InterruptedError

    with pytest.raises(InterruptedError):
        warehouse.run(write_then_fail)
    reopened = Warehouse(spark, str(tmp_path))
    assert collect_sorted(reopened.read(FACT_SALES), "sales_key") == [(1,)]
    assert reopened.read(DIM_CUSTOMER).isEmpty()
    assert len(reopened.unused_folders()) == 2


def test_readers_have_snapshot_isolation(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.run(add_sale, 1)
    snapshot = warehouse.tables()
    warehouse.run(add_sale, 2)
    assert [
        tables.read(FACT_SALES).count() for tables in (snapshot, warehouse.tables())
    ] == [1, 2]


def test_step_runs_once_per_execution(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    for key, execution_id in enumerate(["monday", "monday", "tuesday"]):
        counts = warehouse.run(add_sale, key, step=Step("daily", execution_id))
        assert counts == ({"rows": 1, "skipped": True} if key == 1 else {"rows": 1})
    assert collect_sorted(warehouse.read(FACT_SALES), "sales_key") == [(0,), (2,)]


def test_write_conflict_rejects_second_commit(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))

    def write_after_concurrent_commit(tx):
        Warehouse(spark, str(tmp_path)).run(add_sale, 1)
        return add_sale(tx, 2)

    with pytest.raises(ConcurrentWriteError):
        warehouse.run(write_after_concurrent_commit)
    assert collect_sorted(warehouse.read(FACT_SALES), "sales_key") == [(1,)]


def test_read_period_prunes_month_partitions(warehouse_of):
    date_keys = [-1, 20231231, 20240101, 20240331, 20240401, 99999999999]
    warehouse = warehouse_of(
        fact_sales=[
            make_sale(key, date_key=date_key) for key, date_key in enumerate(date_keys)
        ]
    )
    facts_before = contents(warehouse.read(FACT_SALES))
    for _ in range(2):
        warehouse.run(compact, [FACT_SALES])
        assert contents(warehouse.read(FACT_SALES)) == facts_before

    quarter_df = warehouse.tables().read_period(
        FACT_SALES, date(2024, 1, 1), date(2024, 3, 31)
    )
    assert collect_sorted(quarter_df, "date_key") == [(20240101,), (20240331,)]
    assert {Path(file).parent.name for file in quarter_df.inputFiles()} == {
        "year_month=202401",
        "year_month=202403",
    }


def test_skewed_partition_is_split_into_files_sorted_by_date(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k"})
    sales_df = make_df(
        spark,
        FACT_SALES,
        [make_sale(key, date_key=20250401 + key * 7 % 30) for key in range(3000)],
    )
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.run(
        lambda tx: tx.replace(FACT_SALES, scratch.save(sales_df.repartition(8)).rows)
    )
    date_keys_per_file = [
        pq.ParquetFile(to_local_path(file)).read()["date_key"]
        for file in warehouse.read(FACT_SALES).inputFiles()
    ]
    assert len(date_keys_per_file) > 1 and all(
        date_keys == date_keys.sort() for date_keys in date_keys_per_file
    )


def test_compaction_merges_files_without_deleting_originals(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    for key in range(3):
        warehouse.run(add_sale, key)
    warehouse.run(compact, [FACT_SALES])
    assert len(warehouse.read(FACT_SALES).inputFiles()) == 1
    assert [
        to_local_path(unused_dir).is_dir() for unused_dir in warehouse.unused_folders()
    ] == [True] * 3


def test_surrogate_keys_are_unique_with_bounded_gaps(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    audit_df = make_df(
        spark, AUDIT_LOG, [{"table_name": "t", "operation": "INSERT"}] * 20
    ).repartition(4)
    for _ in range(2):
        warehouse.run(lambda tx: tx.append_with_new_keys(AUDIT_LOG, audit_df))
    assert (
        warehouse.read(AUDIT_LOG).select("audit_id").dropna().distinct().count() == 40
    )
    assert warehouse.tables().last_key(AUDIT_LOG) <= 40 * max(
        8, spark.sparkContext.defaultParallelism
    )


def test_scratch_files_use_checkpoint_dir_and_are_deleted_after_job(spark):
    with scratch.job_scope(spark):
        (materialized,) = run_concurrently(spark, lambda: scratch.save(spark.range(3)))
        file = to_local_path(materialized.rows.inputFiles()[0])
        assert materialized.count == 3 and file.is_relative_to(
            to_local_path(scratch.get_checkpoint_dir(spark))
        )
    assert not file.exists()


def test_materialize_keeps_result_and_deletes_intermediate_files(spark):
    intermediate_files = []

    def build_result():
        intermediate_df = scratch.save(spark.range(3)).rows
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.where("id > 0")

    assert scratch.materialize_and_clean_up(spark, build_result).rows.count() == 2
    assert intermediate_files and not any(
        to_local_path(file).exists() for file in intermediate_files
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_installed_tables_are_queryable_and_replaced_on_reinstall(
    spark, folder_of, tmp_path
):
    inventory = [
        make_inventory_snapshot(
            1, quantity_on_hand=7, quantity_reserved=2, unit_cost="1.50"
        )
    ]
    source = open_tables(
        spark, folder_of(fact_sales=[make_sale(1)], fact_inventory=inventory)
    )
    warehouse = install(spark, str(tmp_path), source, "shop")
    assert {"shop", *catalog.TEAM_NAMESPACES} <= {
        namespace.name for namespace in spark.catalog.listDatabases()
    }
    assert collect_sorted(
        spark.table("shop.fact_inventory"), "quantity_available", "inventory_value"
    ) == [(5, 10.5)]

    warehouse.run(add_sale, 2, date_key=20250501)
    assert collect_sorted(
        spark.sql("SELECT sales_key FROM shop.fact_sales WHERE year_month = 202505")
    ) == [(2,)]

    install(spark, str(tmp_path), source, "shop")
    assert collect_sorted(spark.table("shop.fact_sales"), "sales_key") == [(1,)]
    install(spark, str(tmp_path), namespace="shop")
    assert spark.table("shop.fact_sales").isEmpty()


def test_tables_views_and_trend_function_reflect_each_commit(
    spark, folder_of, tmp_path
):
    source = open_tables(spark, folder_of(fact_sales=[make_sale(1, date_key=20250115)]))
    warehouse = install(spark, str(tmp_path), source, "live")
    views.register_all(warehouse.tables(), RUN.today)
    count_subqueries = (
        f"(SELECT count(*) FROM {name})"
        for name in ("live.fact_sales", "fact_sales", "vw_monthly_sales_trend")
    )
    sql = f"SELECT {', '.join(count_subqueries)}, fn_sales_trend(1, 3)"
    assert tuple(spark.sql(sql).first()) == (1, 1, 1, "DECLINING")
    for key, trend in ((2, "STABLE"), (3, "GROWING"), (4, "GROWING")):
        Warehouse(spark.newSession(), warehouse.root).run(add_sale, key)
        assert tuple(spark.sql(sql).first()) == (key, key, 2, trend)
    assert spark.sql("SHOW TABLES IN live_files LIKE 'fact_sales__*'").count() == 2

    install(spark, str(tmp_path / "other"), namespace="live")
    warehouse.run(add_sale, 5)
    assert spark.table("live.fact_sales").isEmpty()


def test_trial_install_replaces_previous_trial(spark, empty_folder):
    roots = [
        install_trial(spark, open_tables(spark, empty_folder)).root for _ in range(2)
    ]
    assert [to_local_path(root).exists() for root in roots] == [False, True]


def test_install_does_not_drop_managed_table_with_same_name(spark, tmp_path):
    spark.sql(f"CREATE NAMESPACE occupied LOCATION '{tmp_path}/occupied'")
    spark.range(3).write.saveAsTable("occupied.dim_date")
    with pytest.raises(ValueError, match="no view"):
        install(spark, str(tmp_path / "warehouse"), namespace="occupied")
    assert spark.table("occupied.dim_date").count() == 3
