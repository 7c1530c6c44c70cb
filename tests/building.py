"""Helpers for building small test tables from rows that specify only the relevant columns."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starmart import Run
from starmart.schemas import INPUT_TABLES
from starmart.table import Field, Table

RUN = Run(datetime(2025, 5, 31, 23, tzinfo=UTC), user="tester")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_calendar(
    start_date: date = date(2023, 1, 1), end_date: date = date(2025, 12, 31)
) -> list[dict]:
    days = (
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    )
    return [
        {
            "date_key": int(f"{day:%Y%m%d}"),
            "date": day,
            "year": day.year,
            "quarter": (day.month + 2) // 3,
            "month": day.month,
            "month_name": f"{day:%B}",
            "week": day.isocalendar().week,
            "day_of_month": day.day,
            "day_of_week": day.isoweekday() % 7 + 1,
            "day_name": f"{day:%A}",
            "is_weekend": day.isoweekday() > 5,
            "is_holiday": False,
            "fiscal_year": day.year + (day.month > 1),
            "fiscal_quarter": (day.month - 2) % 12 // 3 + 1,
        }
        for day in days
    ]


def customer(key: int, customer_id: str | None = None, **values) -> dict:
    row = {
        "customer_key": key,
        "customer_id": customer_id or f"C{key}",
        "name": f"Name {key}",
    }
    return (
        row
        | {"effective_date": "2023-01-01", "is_current": True, "version": 1}
        | values
    )


def product(key: int, **values) -> dict:
    row = {
        "product_key": key,
        "product_id": f"P{key}",
        "sku": f"SKU{key}",
        "name": f"Product {key}",
    }
    return row | {"is_active": True} | values


def location(key: int, **values) -> dict:
    return {
        "location_key": key,
        "location_id": f"L{key}",
        "location_name": f"Store {key}",
    } | values


def make_sale(key: int, **values) -> dict:
    row = {"sales_key": key, "transaction_id": f"T{key}", "date_key": 20250415}
    row |= {"customer_key": 1, "product_key": 1, "location_key": 1}
    return row | {"quantity": 1, "unit_price": 10, "total_amount": 10} | values


def make_staged_sale(seq: int, transaction_id: str | None, **values) -> dict:
    row = {
        "ingest_seq": seq,
        "transaction_id": transaction_id,
        "order_date": "2025-05-20",
    }
    row |= {"customer_id": "C1", "product_id": "P1", "location_id": "L1"}
    return row | {"quantity": 1, "unit_price": 10, "total_amount": 10} | values


def make_inventory_snapshot(key: int, **values) -> dict:
    row = {
        "inventory_key": key,
        "snapshot_date_key": 20250531,
        "product_key": 1,
        "location_key": 1,
    }
    return row | {"quantity_on_hand": 5, "quantity_reserved": 0} | values


def make_stock_count(seq: int, **values) -> dict:
    row = {
        "ingest_seq": seq,
        "snapshot_date": "2025-05-31",
        "product_id": "P1",
        "location_id": "L1",
    }
    return row | {"quantity_on_hand": 5} | values


def make_customer_change(seq: int, customer_id: str | None = "C1", **values) -> dict:
    return {"ingest_seq": seq, "customer_id": customer_id, "name": "Name 1"} | values


def make_web_event(seq: int, **values) -> dict:
    row = {"ingest_seq": seq, "event_id": f"E{seq}", "event_type": "page_view"}
    return row | {"event_timestamp": "2025-05-20T10:00:00Z"} | values


def to_arrow(table: Table, rows: Iterable[dict]) -> pa.Table:
    """Convert rows to an Arrow table. Decimals may be numbers or strings; dates and timestamps may be ISO strings."""
    rows, fields = list(rows), [field for field in table.fields if not field.derived]
    unknown_columns = {name for row in rows for name in row} - {
        field.name for field in fields
    }
    assert not unknown_columns, f"{table.name} has no columns {unknown_columns}"
    return pa.table(
        {
            field.name: _to_arrow_array(field, [row.get(field.name) for row in rows])
            for field in fields
        }
    )


def make_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow(table, rows))


def write_tables(directory: Path, **rows: list[dict]) -> str:
    """Write every input table as Parquet. By default, ``dim_date`` covers 2023 to 2025 and the others are empty."""
    rows.setdefault("dim_date", make_calendar())
    for table in INPUT_TABLES:
        pq.write_table(
            to_arrow(table, rows.pop(table.name, [])),
            directory / f"{table.name}.parquet",
        )
    assert not rows, f"There are no tables {set(rows)}"
    return str(directory)


def collect_sorted(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns or SQL expressions as tuples, sorted with nulls first."""
    selected_df = rows.selectExpr(*(columns or rows.columns))
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def contents(rows: DataFrame) -> Counter:
    """Collect all rows as a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect()))


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def _to_arrow_array(field: Field, values: list) -> pa.Array:
    if field.type.startswith("decimal"):
        precision, scale = map(
            int, field.type.removeprefix("decimal(").removesuffix(")").split(",")
        )
        decimals = [None if value is None else Decimal(str(value)) for value in values]
        return pa.array(decimals, pa.decimal128(precision, scale))
    parse = {"date": date.fromisoformat, "timestamp": datetime.fromisoformat}.get(
        field.type, str
    )
    return pa.array(
        [parse(v) if isinstance(v, str) else v for v in values],
        _ARROW_TYPES[field.type],
    )
