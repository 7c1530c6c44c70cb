"""Index tables of every ID ever loaded, used to detect duplicates no matter how late they arrive.

The tables are narrow, store IDs already normalized for comparison, and are bucketed and sorted by ID.
Each batch is repartitioned to match the buckets, so stored IDs are never shuffled, regardless of batch size.
Spark only supports bucketing through the catalog, so each read or write registers a temporary table there.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from starmart.session import get_shuffle_partitions
from starmart.sources import catalog, scratch
from starmart.sources.tables import TableStorage, Tables
from starmart.sources.transaction import Transaction, conform_to_schema
from starmart.table import Table

ID_MATCH_COLUMN = "id_match"

_NAMESPACE = "starmart_work"


def add(tx: Transaction, table: Table, df: DataFrame) -> None:
    """Append IDs, which must not already be in ``table``. The first write creates one bucket per shuffle partition."""
    storage = tx.storage_of(table)
    path = tx.new_folder(table)
    num_buckets = storage.buckets or get_shuffle_partitions(tx.spark)
    with _temp_table_name(tx.spark) as name:
        writer = (
            conform_to_schema(df, table)
            .repartition(num_buckets, ID_MATCH_COLUMN)
            .write.bucketBy(num_buckets, ID_MATCH_COLUMN)
            .sortBy(ID_MATCH_COLUMN)
        )
        writer.saveAsTable(name, format="parquet", path=path)
    columns = {field.name: field.type for field in table.fields}
    tx.storage[table.name] = TableStorage(
        folders=[*storage.folders, (0, path)], columns=columns, buckets=num_buckets
    )


def find(
    tables: Tables, table: Table, ids_df: DataFrame, **figures: Column
) -> scratch.MaterializedResult:
    """Materialize the rows of ``table`` whose ID appears in the single-column DataFrame ``ids_df``."""
    if tables.is_empty(table):
        return scratch.save(tables.read(table), **figures)
    batch_df = (
        ids_df.toDF(ID_MATCH_COLUMN)
        .distinct()
        .repartition(tables.storage_of(table).buckets, ID_MATCH_COLUMN)
    )
    with _open_bucketed_table(tables, table) as index_df:
        return scratch.save(
            index_df.join(batch_df.hint("shuffle_hash"), ID_MATCH_COLUMN, "left_semi"),
            **figures,
        )


def rebuild_index(tx: Transaction, table: Table) -> int:
    """Compact the files from all loads, rebucketing to the session's current shuffle partition count."""
    df = tx.read(table)
    tx.storage.pop(table.name, None)
    add(tx, table, df)
    return df.count()


@contextmanager
def _open_bucketed_table(tables: Tables, table: Table) -> Iterator[DataFrame]:
    spark = tables.spark
    with _temp_table_name(spark) as name:
        catalog.create_external_table(
            spark, name, table, tables.storage_of(table), scratch.new_folder(spark)
        )
        yield spark.table(name).select(*table.columns)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    catalog.create_namespace(
        spark, _NAMESPACE, f"{scratch.get_checkpoint_dir(spark)}/{_NAMESPACE}"
    )
    name = f"{_NAMESPACE}.ids_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
