"""Command-line interface. Each job prints its counts as one line of JSON."""

from __future__ import annotations

import inspect
import json
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starmart import schemas as t
from starmart.analytics.queries import product_boolean_search
from starmart.loads import (
    aggregates,
    customers,
    inventory,
    members,
    products,
    sales,
    web_events,
)
from starmart.loads.customer_history import Scd2Rules, apply_customer_changes
from starmart.loads.date_dimension import extend_calendar
from starmart.loads.install import compact, install
from starmart.loads.records import DuplicateIngestSeqError
from starmart.named import named_queries
from starmart.operators.search import SearchQuery
from starmart.plans import runs
from starmart.reports import views
from starmart.run import Run
from starmart.session import build_session
from starmart.sources import catalog
from starmart.sources.feeds import FORMAT_OPTIONS, read_feed
from starmart.sources.transaction import Counts
from starmart.sources.warehouse import (
    ConcurrentWriteError,
    Step,
    Warehouse,
    open_tables,
)
from starmart.streaming.ingest import STREAMS
from starmart.table import Table


class UsageError(Exception):
    """Raised when a command cannot run with the given arguments."""


@dataclass
class CommandContext:
    """A command's parsed arguments and its lazily created Spark session, run context and warehouse."""

    args: Namespace

    @cached_property
    def spark(self) -> SparkSession:
        return build_session(self.args.master)

    @cached_property
    def run(self) -> Run:
        now = self.args.now or datetime.now(UTC)
        return Run(now if now.tzinfo else now.replace(tzinfo=UTC), self.args.user)

    @cached_property
    def warehouse(self) -> Warehouse:
        warehouse = Warehouse(self.spark, self.args.warehouse)
        if not warehouse.version:
            raise UsageError(
                f"There is no warehouse at {self.args.warehouse}; run 'install' first"
            )
        return warehouse

    def delivery(self, feed: Table) -> DataFrame:
        return read_feed(self.spark, feed, self.args.path, self.args.format)

    def job(self, job: Callable[..., Counts], *args: Any, **kwargs: Any) -> Counts:
        step = Step(self.args.command, self.args.run_id) if self.args.run_id else None
        return self.warehouse.run(job, *args, step=step, **kwargs)


Handler = Callable[[CommandContext], Counts | None]

_DATE_OPTIONS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_FLAG_OPTIONS = {"action": "store_true"}
_WORD_LIST_OPTIONS = {"nargs": "+", "default": (), "metavar": "WORD"}
_ARGUMENTS: dict[str, dict[str, Any]] = {
    "warehouse": {"help": "the warehouse's root folder"},
    "location": {"help": "a warehouse, or a folder of <table>.parquet"},
    "path": {"help": "a delivered file, or a folder of them"},
    "feeds": {"help": "a folder that holds the five feeds as <feed>.parquet"},
    "name": {"help": "see the command 'list'"},
    "statement": {"help": "a Spark SQL query"},
    "stream": {"choices": sorted(STREAMS)},
    "checkpoint": {"help": "a shared folder for the stream's progress"},
    "first": {**_DATE_OPTIONS, "metavar": "first", "help": "the first day"},
    "last": {**_DATE_OPTIONS, "metavar": "last", "help": "the last day"},
    "--source": {
        "help": "a warehouse or folder whose dimensions and facts to bring in"
    },
    "--namespace": {"default": catalog.DEFAULT_NAMESPACE},
    "--format": {"choices": sorted(FORMAT_OPTIONS), "default": "parquet"},
    "--start": {**_DATE_OPTIONS, "help": "the first order date to load"},
    "--end": {**_DATE_OPTIONS, "help": "the last order date to load"},
    "--strict": {
        **_FLAG_OPTIONS,
        "help": "fail on an invalid line instead of quarantining it",
    },
    "--recompute-profit": {
        **_FLAG_OPTIONS,
        "help": "let a correction also replace cost and profit",
    },
    "--null-safe": {**_FLAG_OPTIONS, "help": "count a change to or from null"},
    "--admit-new": {
        **_FLAG_OPTIONS,
        "help": "open a first version for an unknown customer",
    },
    "--carry-forward": {
        **_FLAG_OPTIONS,
        "help": "copy untracked attributes into new versions",
    },
    "--day": {**_DATE_OPTIONS, "help": "replace only this day"},
    "--fiscal-start-month": {
        "type": int,
        "default": 1,
        "choices": range(1, 13),
        "metavar": "1-12",
    },
    "--holiday": {**_DATE_OPTIONS, "action": "append", "default": []},
    "--table": {
        "action": "append",
        "choices": sorted(t.TABLES),
        "metavar": "TABLE",
        "required": True,
    },
    "--every": {
        "help": "keep running and look for files at this interval, such as '1 minute'"
    },
    "--files-per-batch": {"type": int},
    "--all-of": {**_WORD_LIST_OPTIONS, "help": "words that must all occur"},
    "--any-of": {**_WORD_LIST_OPTIONS, "help": "words of which one must occur"},
    "--none-of": {**_WORD_LIST_OPTIONS, "help": "words that must not occur"},
    "--min-length": {
        "type": int,
        "default": SearchQuery.min_length,
        "help": "shorter words are never found",
    },
    "--output": {
        "help": "write the whole result to this new Parquet folder instead of showing its top"
    },
    "--master": {"help": "the Spark master, unless spark-submit sets it"},
    "--now": {
        "type": datetime.fromisoformat,
        "help": "the run's time, in UTC unless it has an offset",
    },
    "--user": {"help": "the user in audit records, instead of the session's"},
    "--run-id": {
        "help": "repeating a command with the same id skips what it has finished"
    },
}
_COMMON_ARGUMENTS = ("--master", "--now", "--user", "--run-id")
_COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def _command(name: str, *arguments: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, arguments
        return handler

    return register


@_command("install", "warehouse", "--source", "--namespace")
def _install(call: CommandContext) -> Counts:
    """Create a warehouse, or overwrite all data in an existing one."""
    source = open_tables(call.spark, call.args.source) if call.args.source else None
    return {
        "version": install(
            call.spark, call.args.warehouse, source, call.args.namespace
        ).version
    }


@_command("register-tables", "warehouse", "--namespace")
def _register_tables(call: CommandContext) -> Counts:
    """Register the warehouse's tables in another catalog or namespace."""
    catalog.register_tables(call.warehouse.tables(), call.args.namespace)
    return {"version": call.warehouse.version}


@_command(
    "extend-calendar", "warehouse", "first", "last", "--fiscal-start-month", "--holiday"
)
def _extend_calendar(call: CommandContext) -> Counts:
    """Add the missing dates in a range to the date dimension."""
    args = call.args
    return call.job(
        extend_calendar, args.first, args.last, args.fiscal_start_month, args.holiday
    )


@_command(
    "load-sales",
    "warehouse",
    "path",
    "--format",
    "--start",
    "--end",
    "--strict",
    "--recompute-profit",
)
def _load_sales(call: CommandContext) -> Counts:
    """Validate staged sales lines and upsert them into the fact table."""
    staged_sales = call.delivery(t.STG_SALES)
    args = call.args
    options = {"strict": args.strict, "recompute_profit": args.recompute_profit}
    return call.job(
        sales.load_sales, staged_sales, call.run, args.start, args.end, **options
    )


@_command("load-inventory", "warehouse", "path", "--format")
def _load_inventory(call: CommandContext) -> Counts:
    """Load staged stock counts as inventory snapshots."""
    return call.job(inventory.load_inventory, call.delivery(t.STG_INVENTORY), call.run)


@_command("load-events", "warehouse", "path", "--format")
def _load_events(call: CommandContext) -> Counts:
    """Deduplicate and load staged clickstream events."""
    return call.job(web_events.load_events, call.delivery(t.STG_WEB_EVENTS), call.run)


@_command(
    "change-customers",
    "warehouse",
    "path",
    "--format",
    "--null-safe",
    "--admit-new",
    "--carry-forward",
)
def _apply_customer_changes(call: CommandContext) -> Counts:
    """Apply customer changes as new versions (SCD Type 2)."""
    rules = Scd2Rules(call.args.null_safe, call.args.admit_new, call.args.carry_forward)
    return call.job(
        apply_customer_changes, call.delivery(t.STG_CUSTOMER_CHANGES), call.run, rules
    )


@_command("correct-customers", "warehouse", "path", "--format")
def _correct_customers(call: CommandContext) -> Counts:
    """Apply customer changes in place, without new versions (SCD Type 1)."""
    return call.job(
        customers.correct_customers, call.delivery(t.STG_CUSTOMER_CHANGES), call.run
    )


@_command("register-customers", "warehouse", "path", "--format")
def _register_customers(call: CommandContext) -> Counts:
    """Insert customers from the change feed that are missing from the customer dimension."""
    return call.job(
        customers.register_customers, call.delivery(t.STG_CUSTOMER_CHANGES), call.run
    )


@_command("add-products", "warehouse", "path", "--format")
def _add_products(call: CommandContext) -> Counts:
    """Insert staged products that are missing from the product dimension."""
    return call.job(
        members.add_members, t.DIM_PRODUCT, call.delivery(t.STG_NEW_PRODUCTS), call.run
    )


@_command("add-locations", "warehouse", "path", "--format")
def _add_locations(call: CommandContext) -> Counts:
    """Insert staged stores, warehouses and offices that are missing from the location dimension."""
    return call.job(
        members.add_members,
        t.DIM_LOCATION,
        call.delivery(t.STG_NEW_LOCATIONS),
        call.run,
    )


@_command("update-products", "warehouse", "path", "--format")
def _update_products(call: CommandContext) -> Counts:
    """Apply product updates and deactivate any updated products that are discontinued."""
    return call.job(
        products.update_products, call.delivery(t.STG_PRODUCT_UPDATES), call.run
    )


@_command("refresh-lifetime-values", "warehouse")
def _refresh_lifetime_values(call: CommandContext) -> Counts:
    """Recompute the lifetime value of every current customer."""
    return call.job(customers.refresh_lifetime_values, call.run)


@_command("refresh-aggregates", "warehouse", "--day")
def _refresh_aggregates(call: CommandContext) -> Counts:
    """Recompute stale daily aggregates, or the aggregates for a single day."""
    day = call.args.day
    return (
        call.job(aggregates.refresh_day, day)
        if day
        else call.job(aggregates.refresh_stale_days)
    )


@_command("backfill-aggregates", "warehouse")
def _backfill_aggregates(call: CommandContext) -> Counts:
    """Rebuild the daily aggregates for the full history."""
    return call.job(aggregates.backfill)


@_command("restate-profit", "warehouse")
def _restate_profit(call: CommandContext) -> Counts:
    """Recompute missing or stale cost and profit on sales lines."""
    return call.job(sales.restate_profit)


@_command("compact", "warehouse", "--table")
def _compact(call: CommandContext) -> Counts:
    """Compact the small files left in a table by repeated loads."""
    return call.job(compact, {t.TABLES[name] for name in call.args.table})


@_command("unused-folders", "warehouse")
def _list_unused_folders(call: CommandContext) -> None:
    """List folders that the current tables do not reference. Nothing is deleted."""
    for folder in call.warehouse.unused_folders():
        print(folder)


@_command("close-day", "warehouse", "path", "--format", "--start")
def _close_day(call: CommandContext) -> Counts:
    """Load sales, then refresh lifetime values and daily aggregates."""
    staged_sales = call.delivery(t.STG_SALES)
    return runs.close_day(
        call.warehouse, staged_sales, call.run, call.args.start, call.args.run_id
    )


@_command("refresh-all", "warehouse", "feeds")
def _refresh_all(call: CommandContext) -> Counts:
    """Ingest all feeds, refresh derived data, and store check results and reports."""
    feeds = open_tables(call.spark, call.args.feeds)
    return runs.refresh_all(call.warehouse, feeds, call.run, call.args.run_id)


@_command(
    "stream",
    "stream",
    "warehouse",
    "path",
    "checkpoint",
    "--format",
    "--every",
    "--files-per-batch",
)
def _stream(call: CommandContext) -> Counts:
    """Ingest files as they arrive in a folder."""
    args = call.args
    stream = STREAMS[call.args.stream]
    stream.prepare(call.warehouse)
    start_version = call.warehouse.version
    stream.watch(
        call.warehouse,
        args.path,
        args.checkpoint,
        file_format=args.format,
        files_per_batch=args.files_per_batch,
        every=args.every,
        clock=lambda: call.run if args.now else Run.starting_now(args.user),
    ).awaitTermination()
    return {"batches": call.warehouse.version - start_version}


@_command("list")
def _list_queries(call: CommandContext) -> None:
    """List the named queries."""
    for name, query in named_queries().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


@_command("query", "name", "location", "--output")
def _run_query(call: CommandContext) -> None:
    """Run a named query without modifying the source tables."""
    query = named_queries().get(call.args.name)
    if query is None:
        raise UsageError(
            f"There is no query named {call.args.name}; see the command 'list'"
        )
    run_kwargs = {"run": call.run, "as_of": call.run.today}
    query_kwargs = {
        name: value
        for name, value in run_kwargs.items()
        if name in inspect.signature(query).parameters
    }
    _write_or_show(
        query(call.spark, call.args.location, **query_kwargs), call.args.output
    )


@_command(
    "search",
    "location",
    "--all-of",
    "--any-of",
    "--none-of",
    "--min-length",
    "--output",
)
def _search_products(call: CommandContext) -> None:
    """Find products by whole words in their name or description."""
    args = call.args
    try:
        search_query = SearchQuery(
            args.all_of, args.any_of, args.none_of, args.min_length
        )
    except ValueError as error:
        raise UsageError(error) from error
    _write_or_show(
        product_boolean_search(call.spark, args.location, {1: search_query}).drop(
            "search_id"
        ),
        args.output,
    )


@_command("sql", "location", "statement", "--output")
def _run_sql(call: CommandContext) -> None:
    """Run SQL with access to the tables, the five report views, and the tier, trend and JSON functions."""
    views.register_all(open_tables(call.spark, call.args.location), call.run.today)
    _write_or_show(call.spark.sql(call.args.statement), call.args.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(40, truncate=40)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="starmart", description="A retail star-schema warehouse on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in (*arguments, *_COMMON_ARGUMENTS):
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    handler, _ = _COMMANDS[args.command]
    try:
        counts = handler(CommandContext(args))
    except (
        UsageError,
        sales.LoadRejectedError,
        DuplicateIngestSeqError,
        ConcurrentWriteError,
    ) as error:
        print(f"starmart {args.command}: {error}", file=sys.stderr)
        return 1
    if counts is not None:
        print(json.dumps(counts))
    return 0
