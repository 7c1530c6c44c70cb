"""Tests that streaming output matches a single batch load, even after restarts and micro-batch replays."""

import os

import pyarrow.parquet as pq
import pytest

from starmart import schemas as t
from starmart.session import run_concurrently
from starmart.sources.warehouse import create_sandbox
from starmart.streaming import ingest
from tests.building import (
    RUN,
    to_arrow,
    contents,
    make_web_event,
    collect_sorted,
    location,
    product,
    make_sale,
    make_stock_count,
)
from tests.comparing import NONDETERMINISTIC_KEYS

OUTPUT_TABLES = {
    "sales": [t.FACT_SALES, t.QUARANTINED_SALES],
    "daily-aggregates": [t.FACT_SALES, t.AGG_DAILY_SALES],
    "customer-changes": [t.DIM_CUSTOMER, t.AUDIT_LOG, t.CUSTOMER_CHANGE_LOG],
    "web-events": [t.FACT_WEB_EVENTS, t.QUARANTINED_WEB_EVENTS],
    "web-traffic": [t.AGG_HOURLY_TRAFFIC],
    "stock-status": [t.CURRENT_STOCK],
}


class FileStreamHarness:
    """Writes files to a source directory in order and runs a stream that reads them."""

    def __init__(self, stream, warehouse, base_dir):
        self.stream, self.warehouse = stream, warehouse
        self.inbox = base_dir / "inbox"
        self.progress = base_dir / "progress"
        self.inbox.mkdir(parents=True)

    def deliver(self, arrow_table):
        file_index = len(list(self.inbox.iterdir()))
        path = self.inbox / f"{file_index}.parquet"
        pq.write_table(arrow_table, path)
        os.utime(path, (RUN.now.timestamp() + file_index,) * 2)

    def take_in(self):
        stream_dirs = str(self.inbox), str(self.progress)
        self.stream.watch(
            self.warehouse, *stream_dirs, files_per_batch=1, clock=lambda: RUN
        ).awaitTermination()

    def forget_batch(self, batch_id):
        """Delete the batch's checkpoint commit to simulate a crash after the job ends but before Spark records it."""
        for commit_file in list((self.progress / "commits").glob(f"*{batch_id}*")):
            commit_file.unlink()


@pytest.mark.parametrize("name", ingest.STREAMS)
def test_stream_matches_batch_load_after_restart_and_replay(
    spark, odd_folder, tmp_path, name
):
    stream = ingest.STREAMS[name]
    batch_warehouse = create_sandbox(spark, odd_folder)
    batch_warehouse.run(stream.job, batch_warehouse.read(stream.feed), RUN)

    feed = pq.read_table(f"{odd_folder}/{stream.feed.name}.parquet").sort_by(
        "ingest_seq"
    )
    harness = FileStreamHarness(stream, create_sandbox(spark, odd_folder), tmp_path)
    batch_size = len(feed) // 3
    harness.deliver(feed[:batch_size])
    harness.deliver(feed[batch_size : 2 * batch_size])
    harness.take_in()
    harness.forget_batch(1)
    harness.deliver(feed[2 * batch_size :])
    harness.take_in()

    assert (harness.progress / "commits" / "1").exists()
    assert harness.warehouse.version == 1 + 3 + (stream is ingest.DAILY_AGGREGATES)
    assert harness.warehouse.read(t.ETL_LOG).count() == (
        3 if stream.feed is t.STG_SALES else 0
    )
    for table in OUTPUT_TABLES[name]:
        expected = contents(batch_warehouse.read(table).drop(*NONDETERMINISTIC_KEYS))
        assert (
            expected
            and contents(harness.warehouse.read(table).drop(*NONDETERMINISTIC_KEYS))
            == expected
        ), table.name


def test_stream_aggregates_existing_sales_without_new_input(warehouse_of, tmp_path):
    harness = FileStreamHarness(
        ingest.DAILY_AGGREGATES,
        warehouse_of(fact_sales=[make_sale(1), make_sale(2, product_key=2)]),
        tmp_path,
    )
    harness.take_in()
    assert harness.warehouse.read(t.AGG_DAILY_SALES).count() == 2


@pytest.mark.parametrize("name", ingest.STREAMS)
def test_empty_batch_leaves_populated_tables_unchanged(
    spark, odd_folder, tmp_path, name
):
    harness = FileStreamHarness(
        ingest.STREAMS[name], create_sandbox(spark, odd_folder), tmp_path
    )
    contents_before = list(
        map(contents, harness.warehouse.tables().read_all(*t.STORED_TABLES))
    )
    harness.deliver(to_arrow(harness.stream.feed, []))
    harness.take_in()
    assert (
        list(map(contents, harness.warehouse.tables().read_all(*t.STORED_TABLES)))
        == contents_before
    )


def test_concurrent_streams_in_one_application_share_warehouse(
    spark, odd_folder, tmp_path
):
    warehouse = create_sandbox(spark, odd_folder)
    harnesses = []
    for name in ("web-traffic", "stock-status"):
        harness = FileStreamHarness(ingest.STREAMS[name], warehouse, tmp_path / name)
        harness.deliver(
            pq.read_table(f"{odd_folder}/{harness.stream.feed.name}.parquet")
        )
        harnesses.append(harness)
    run_concurrently(spark, *(harness.take_in for harness in harnesses))
    assert not any(
        df.isEmpty()
        for df in warehouse.tables().read_all(t.AGG_HOURLY_TRAFFIC, t.CURRENT_STOCK)
    )


def test_late_arriving_older_snapshot_does_not_overwrite_current_stock(
    warehouse_of, tmp_path
):
    harness = FileStreamHarness(
        ingest.STOCK_STATUS,
        warehouse_of(dim_product=[product(1)], dim_location=[location(1)]),
        tmp_path,
    )
    cases = [
        (make_stock_count(5, quantity_on_hand=1), 1),
        (make_stock_count(6, quantity_on_hand=2, snapshot_date="2025-05-30"), 1),
        (make_stock_count(4, quantity_on_hand=3), 1),
        (make_stock_count(7, quantity_on_hand=4), 4),
    ]
    for stock_count, expected in cases:
        harness.deliver(to_arrow(t.STG_INVENTORY, [stock_count]))
        harness.take_in()
        assert collect_sorted(
            harness.warehouse.read(t.CURRENT_STOCK), "quantity_on_hand"
        ) == [(expected,)]


def test_future_timestamp_does_not_cause_late_events_to_be_dropped(
    warehouse_of, tmp_path
):
    harness = FileStreamHarness(ingest.WEB_TRAFFIC, warehouse_of(), tmp_path)
    harness.deliver(
        to_arrow(
            t.STG_WEB_EVENTS,
            [
                make_web_event(1),
                make_web_event(2, event_timestamp="2099-01-01T00:00:00Z"),
            ],
        )
    )
    harness.deliver(to_arrow(t.STG_WEB_EVENTS, []))
    duplicate_event = make_web_event(
        4, event_id="e1", event_timestamp="2025-07-01T00:00:00Z"
    )
    harness.deliver(to_arrow(t.STG_WEB_EVENTS, [make_web_event(3), duplicate_event]))
    harness.take_in()
    hourly_traffic_df = harness.warehouse.read(t.AGG_HOURLY_TRAFFIC)
    assert collect_sorted(hourly_traffic_df, "date_key", "event_count") == [
        (20250520, 2),
        (20990101, 1),
    ]
