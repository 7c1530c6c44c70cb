"""Catalog views for querying a warehouse with SQL. They reflect each job as soon as it commits.

Each table is exposed as a view over an external table that lists one snapshot's directories. After a
job, a new external table is created and the view is switched to it atomically, so the view always exists
and never exposes partial writes. Session-scoped objects are recreated; see `register_refresh_callback`.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.stack import union_by_name
from starmart.schemas import STAR_SCHEMA
from starmart.sources.files import HadoopDirectory
from starmart.sources.tables import TableStorage, Tables, get_partition_period
from starmart.table import Table

DEFAULT_NAMESPACE = "starmart"

# Namespaces for team-owned objects, created alongside the warehouse namespace.
TEAM_NAMESPACES = ("staging", "facts", "dimensions", "aggregates")

_NAMESPACES_DIR = "_namespaces"

# Suffix of the companion namespace that holds the external tables backing the views.
_FILES = "_files"

# Maps (session, callback) to (tracked warehouse, extra callback arguments).
_REFRESH_CALLBACKS: dict[
    tuple[SparkSession, Callable[..., None]], tuple[str | None, tuple]
] = {}


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(namespace)} LOCATION {_quote_literal(location)}"
    )


def register_tables(tables: Tables, namespace: str = DEFAULT_NAMESPACE) -> None:
    """Register a warehouse's star schema in the catalog. Filters on ``year_month`` prune partitions."""
    for name in (*TEAM_NAMESPACES, namespace, namespace + _FILES):
        create_namespace(
            tables.spark, name, f"{tables.warehouse}/{_NAMESPACES_DIR}/{name}"
        )
    external_tables = _list_external_tables(tables.spark, namespace)
    for table in STAR_SCHEMA:
        _point(tables, namespace, table, external_tables)


def register_refresh_callback(
    tables: Tables, callback: Callable[..., None], *args: object
) -> None:
    """Call ``callback(tables, *args)`` now and after each job this application runs on the same warehouse."""
    callback(tables, *args)
    _REFRESH_CALLBACKS[tables.spark, callback] = tables.warehouse, args


def follow(tables: Tables) -> None:
    """Update a warehouse's catalog views to the newly committed ``tables`` and run its refresh callbacks."""
    for dir_name in HadoopDirectory(tables.spark, tables.warehouse).names_in(
        _NAMESPACES_DIR
    ):
        namespace = dir_name.removesuffix(_FILES)
        if namespace != dir_name and tables.spark.catalog.databaseExists(
            _quote_identifier(dir_name)
        ):
            external_tables = _list_external_tables(tables.spark, namespace)
            for table in STAR_SCHEMA:
                latest = max(_external_tables_for(table, external_tables), default="")
                if (
                    f"__{_short_hash(tables.warehouse)}__" in latest
                    and not latest.endswith(_storage_fingerprint(tables, table))
                ):
                    _point(tables, namespace, table, external_tables)
    for (spark, callback), (warehouse, args) in list(_REFRESH_CALLBACKS.items()):
        if (
            warehouse == tables.warehouse
            and spark.sparkContext is tables.spark.sparkContext
        ):
            callback(Tables(spark, tables.storage, warehouse), *args)


def describe_table_sizes(
    spark: SparkSession, namespace: str, tables: Iterable[Table]
) -> DataFrame:
    """Return row and column counts for tables registered in the catalog, excluding partition columns."""

    def describe(table: Table) -> DataFrame:
        df = spark.table(f"{_quote_identifier(namespace)}.{table.name}").drop(
            *_partition_columns(table)
        )
        return df.agg(
            F.lit(table.name).alias("table_name"),
            F.lit(len(df.columns)).alias("column_count"),
            F.count("*").alias("row_count"),
        )

    return union_by_name(map(describe, tables))


def create_external_table(
    spark: SparkSession, name: str, table: Table, storage: TableStorage, location: str
) -> None:
    """Create external table ``name`` over the directories in ``storage``. Dropping it does not delete any files."""
    HadoopDirectory(spark, location).make()
    columns_ddl = ", ".join(
        f"`{field.name}` {field.type}" for field in table.fields if not field.hidden
    )
    layout_ddl = f"PARTITIONED BY ({', '.join(f'{column} int' for column in _partition_columns(table))})"
    if storage.buckets:
        layout_ddl += (
            f" CLUSTERED BY ({table.columns[0]}) INTO {storage.buckets} BUCKETS"
        )
    spark.sql(
        f"CREATE TABLE {name} ({columns_ddl}) USING parquet {layout_ddl} LOCATION {_quote_literal(location)}"
    )
    partition_clauses = []
    for index, (partition, path) in enumerate(storage.folders):
        period_spec = (
            f"{table.layout.folder} = {get_partition_period(partition)}, "
            if table.layout
            else ""
        )
        partition_clauses.append(
            f"PARTITION ({period_spec}folder_number = {index}) LOCATION {_quote_literal(path)}"
        )
    if partition_clauses:
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(partition_clauses)}")


def _point(
    tables: Tables, namespace: str, table: Table, external_tables: list[str]
) -> None:
    """Point a table's view at the current snapshot, retaining the previous external table for in-flight queries."""
    spark = tables.spark
    view_name = f"{_quote_identifier(namespace)}.{table.name}"
    files_namespace = _quote_identifier(namespace + _FILES)
    if tables.storage_of(table).source:
        raise ValueError(
            f"{table.name} is attached, not stored; install the warehouse first"
        )
    exists = spark.catalog.tableExists(view_name)
    if exists and spark.catalog.getTable(view_name).tableType != "VIEW":
        raise ValueError(
            f"{view_name} exists and is no view; replacing it could delete its rows"
        )

    previous_tables = _external_tables_for(table, external_tables)
    generation = int(previous_tables[-1].split("__")[1]) + 1 if previous_tables else 0
    new_table = f"{table.name}__{generation:010d}__{_short_hash(tables.warehouse)}__{_storage_fingerprint(tables, table)}"
    location = f"{tables.warehouse}/{_NAMESPACES_DIR}/{namespace}{_FILES}/{table.name}"
    create_external_table(
        spark,
        f"{files_namespace}.{new_table}",
        table,
        tables.storage_of(table),
        location,
    )
    spark.sql(
        f"{'ALTER' if exists else 'CREATE'} VIEW {view_name} AS SELECT * EXCEPT (folder_number) FROM {files_namespace}.{new_table}"
    )
    for stale_table in previous_tables[:-1]:
        spark.sql(f"DROP TABLE {files_namespace}.{stale_table}")


def _list_external_tables(spark: SparkSession, namespace: str) -> list[str]:
    return [
        row["tableName"]
        for row in spark.sql(
            f"SHOW TABLES IN {_quote_identifier(namespace + _FILES)}"
        ).collect()
    ]


def _external_tables_for(table: Table, external_tables: list[str]) -> list[str]:
    """Return the external tables for ``table``, oldest first. Names encode the generation, warehouse and snapshot."""
    return sorted(
        name
        for name in external_tables
        if re.fullmatch(rf"{table.name}__\d{{10}}__\w+", name)
    )


def _storage_fingerprint(tables: Tables, table: Table) -> str:
    return _short_hash(" ".join(path for _, path in tables.storage_of(table).folders))


def _short_hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:12]


def _partition_columns(table: Table) -> list[str]:
    """Return the partition columns. A catalog partition has one location, so each directory gets a folder number."""
    return [table.layout.folder, "folder_number"] if table.layout else ["folder_number"]


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
