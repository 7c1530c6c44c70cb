"""Streaming wrappers for the batch loads.

Each micro-batch runs a batch job, and all its tables are committed atomically with the batch id.
A batch that Spark replays after a restart is detected by that id and skipped. Job state is stored
in warehouse tables, so there is no watermark and late data is never dropped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmart.loads.aggregates import catch_up, refresh_stale_days
from starmart.loads.customer_history import apply_customer_changes
from starmart.loads.inventory import update_stock_status
from starmart.loads.sales import load_sales
from starmart.loads.web_events import count_traffic, load_events
from starmart.run import Run
from starmart.schemas import (
    STG_CUSTOMER_CHANGES,
    STG_INVENTORY,
    STG_SALES,
    STG_WEB_EVENTS,
)
from starmart.sources.feeds import stream_feed
from starmart.sources.transaction import Counts, Transaction
from starmart.sources.warehouse import Step, Warehouse
from starmart.table import Table

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"

# Spark stores this id in the checkpoint, so it is stable across restarts.
_QUERY_ID_KEY = "sql.streaming.queryId"


@dataclass(frozen=True)
class StreamSpec:
    """A feed, the job that processes each micro-batch, and a setup hook that runs even if no batch arrives."""

    feed: Table
    job: Callable[[Transaction, DataFrame, Run], Counts]
    prepare: Callable[[Warehouse], None] = lambda warehouse: None

    def watch(
        self,
        warehouse: Warehouse,
        input_dir: str,
        checkpoint: str,
        *,
        file_format: str = "parquet",
        files_per_batch: int | None = None,
        every: str | None = None,
        clock: Callable[[], Run] = Run.starting_now,
    ) -> StreamingQuery:
        """Start a streaming query on the files that arrive in ``input_dir``. See `follow`."""
        stream_df = stream_feed(
            warehouse.spark, self.feed, input_dir, file_format, files_per_batch
        )
        return self.follow(warehouse, stream_df, checkpoint, every=every, clock=clock)

    def follow(
        self,
        warehouse: Warehouse,
        stream_df: DataFrame,
        checkpoint: str,
        *,
        every: str | None = None,
        clock: Callable[[], Run] = Run.starting_now,
    ) -> StreamingQuery:
        """Start a query on any streaming DataFrame of the feed's rows, resuming from ``checkpoint``.

        The query processes the available data and stops, unless ``every`` sets a trigger interval
        such as ``"1 minute"``. ``clock`` supplies the run timestamp and user for each batch.
        """
        self.prepare(warehouse)
        aqe_enabled = warehouse.spark.conf.get(_AQE_ENABLED_KEY)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            spark = batch_df.sparkSession
            # AQE may be disabled in the stream's session, but the job's joins need it to handle skewed keys.
            spark.conf.set(_AQE_ENABLED_KEY, aqe_enabled)
            execution_id = (
                f"{spark.sparkContext.getLocalProperty(_QUERY_ID_KEY)} {batch_id}"
            )
            Warehouse(spark, warehouse.root).run(
                self.job, batch_df, clock(), step=Step(checkpoint, execution_id)
            )

        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            stream_df.writeStream.foreachBatch(process_batch)
            .trigger(**trigger)
            .start(checkpointLocation=checkpoint)
        )


def _load_and_aggregate(tx: Transaction, staged: DataFrame, run: Run) -> Counts:
    return load_sales(tx, staged, run) | refresh_stale_days(tx)


SALES = StreamSpec(STG_SALES, load_sales)
DAILY_AGGREGATES = StreamSpec(STG_SALES, _load_and_aggregate, prepare=catch_up)
CUSTOMER_CHANGES = StreamSpec(STG_CUSTOMER_CHANGES, apply_customer_changes)
WEB_EVENTS = StreamSpec(STG_WEB_EVENTS, load_events)
WEB_TRAFFIC = StreamSpec(
    STG_WEB_EVENTS, lambda tx, events_df, run: count_traffic(tx, events_df)
)
STOCK_STATUS = StreamSpec(
    STG_INVENTORY,
    lambda tx, stock_counts_df, run: update_stock_status(tx, stock_counts_df),
)

STREAMS = {
    "sales": SALES,
    "daily-aggregates": DAILY_AGGREGATES,
    "customer-changes": CUSTOMER_CHANGES,
    "web-events": WEB_EVENTS,
    "web-traffic": WEB_TRAFFIC,
    "stock-status": STOCK_STATUS,
}
